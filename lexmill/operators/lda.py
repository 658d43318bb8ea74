"""Latent Dirichlet allocation with MLlib, fitted on the full document-term matrix.

Documents stay distributed, as does the topic-term matrix while fitting a large corpus. The
vocabulary is never truncated: fitting raises an error if the final matrix would not fit in memory.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypedDict

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexmill.operators.distribution import (
    ROWS_PER_PARTITION,
    join_summary,
    skew_join_summary,
)
from lexmill.operators.matrix import build_vocabulary, build_count_vectors
from lexmill.operators.sharded_lda import fit_in_shards, infer_in_batches
from lexmill.operators.topics import compute_perplexities
from lexmill.sources.filesystem import Location
from lexmill.sources.workspace import checkpointed, write_table

SEED = 1234
ITERATIONS = 15

# Partitioning affects the fit, so the partition count is derived from the data, not the cluster.
MIN_PARTITIONS = 8
# Up to this many non-zero cells, MLlib's optimizer is faster and sends little data to the driver.
SMALL_CELLS = 2**20
# The optimizer keeps about this many copies of the matrix, each within the JVM array size limit.
MATRIX_COPIES = 10
MAX_MATRIX_BYTES = 2**31


class FitOptions(TypedDict, total=False):
    """Keyword arguments that jobs forward to ``TrainingSet.fit``."""

    seed: int
    iterations: int
    starts: int


class TopicTables(NamedTuple):
    """A model in long format: P(word | topic) and P(topic | document)."""

    beta: DataFrame
    gamma: DataFrame


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model and its vocabulary.

    ``terms`` has one row per ``word``, with its ``term_id``, its count ``corpus_n`` and ``beta``,
    the array of its per-topic probabilities. ``fitted`` is the MLlib model, or None if the training
    set was empty.
    """

    topics: int
    terms: DataFrame
    fitted: LocalLDAModel | None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TopicModel":
        """Load a model written by ``save``."""
        terms = spark.read.parquet(f"{folder}/terms")
        model_dir = Location(spark, folder) / "fitted"
        fitted = LocalLDAModel.load(model_dir.path) if model_dir.exists() else None
        return cls(terms.schema["beta"].metadata["topics"], terms, fitted)

    def save(self, folder: str) -> None:
        """Save the model and its vocabulary to a folder."""
        if self.fitted is not None:
            self.fitted.save(f"{folder}/fitted")
        self.terms.withMetadata("beta", {"topics": self.topics}).write.parquet(
            f"{folder}/terms"
        )

    def beta(self) -> DataFrame:
        """Return one row per ``topic`` (1-based) and ``word``, with ``beta`` and ``corpus_n``."""
        return _explode_by_topic(self.terms.drop("term_id"), "beta")

    def infer(self, counts: DataFrame, doc_cols: Sequence[str]) -> "DocumentTopics":
        """Infer topic mixtures for new documents, ignoring out-of-vocabulary words."""
        term_ids = self.terms.select("word", "term_id")
        indexed = join_summary(
            counts.select(*doc_cols, "word", "n"), term_ids, ["word"]
        )
        in_vocab = checkpointed(indexed.dropna(subset="term_id"))
        vocab_size = self.fitted.vocabSize() if self.fitted else 0
        vectors = build_count_vectors(
            in_vocab, doc_cols, vocab_size, _num_partitions(in_vocab.count())
        )
        return DocumentTopics(
            self, doc_cols, in_vocab.drop("term_id"), self.mixtures(vectors)
        )

    def complete(
        self, counts: DataFrame, doc_cols: Sequence[str], order_col: str
    ) -> "DocumentTopics":
        """Run document completion: split new documents and infer each half's mixture from the other.

        In-vocabulary words are assigned alternately to each ``half``, ordered by ``order_col``. If
        the other half is empty, the mixture is uniform. Every word is held out from the mixture
        that scores it, so the resulting perplexity does not favour models with more topics.
        """
        in_vocab = counts.join(self.terms, "word", "left_semi")
        # Each window partition is bounded by the vocabulary size, which is validated at fit time.
        row_number = F.row_number().over(
            Window.partitionBy(*doc_cols).orderBy(order_col)
        )
        half_keys = [*doc_cols, "half"]
        halves = self.infer(in_vocab.withColumn("half", row_number % 2), half_keys)
        mixtures = checkpointed(halves.mixtures)
        other_half = mixtures.select(
            *doc_cols, (1 - F.col("half")).alias("half"), "gamma"
        )
        gamma = F.coalesce("gamma", F.lit([1 / self.topics] * self.topics))
        swapped = join_summary(
            mixtures.drop("gamma"), other_half, half_keys
        ).withColumn("gamma", gamma)
        return DocumentTopics(self, half_keys, halves.cells, swapped)

    def mixtures(self, vectors: DataFrame) -> DataFrame:
        """Replace each document's ``features`` with ``gamma``, its topic probabilities."""
        passthrough_cols = vectors.drop("features").columns
        if self.fitted is None:
            return vectors.select(
                *passthrough_cols, F.lit(None).cast("array<double>").alias("gamma")
            )
        gamma = vector_to_array(F.col(self.fitted.getTopicDistributionCol())).alias(
            "gamma"
        )
        return self.fitted.transform(vectors).select(*passthrough_cols, gamma)


@dataclass(frozen=True)
class DocumentTopics:
    """Per-document word counts and topic mixtures under a model.

    ``cells`` holds the counts of in-vocabulary words. ``mixtures`` has one row per document in
    ``cells``, with its total count ``words`` and its topic probabilities ``gamma``.
    """

    model: TopicModel
    document: Sequence[str]
    cells: DataFrame
    mixtures: DataFrame

    def gamma(self) -> DataFrame:
        """Return one row per document and ``topic`` (1-based), with ``words`` and ``gamma``."""
        return _explode_by_topic(self.mixtures, "gamma")

    def write_tables(self, folder: str) -> TopicTables:
        """Write the ``beta`` and ``gamma`` tables to a folder and return the saved tables."""
        beta = write_table(self.model.beta(), f"{folder}/beta")
        return TopicTables(beta, write_table(self.gamma(), f"{folder}/gamma"))

    def perplexity(self) -> DataFrame:
        """Return one row with ``words``, ``perplexity`` and the unigram baseline perplexity."""
        cells = join_summary(
            join_summary(self.cells, self.model.terms, ["word"]),
            self.mixtures,
            self.document,
        )
        return compute_perplexities(
            cells, self.model.terms.agg(F.sum("corpus_n")).scalar()
        )


class TrainingSet:
    """Vectorized word counts that can be reused to fit several models.

    ``counts`` has one row per document and ``word``, with a positive count ``n``. ``vectors`` is
    the optimizer's input. The counts are checkpointed unless ``stored`` marks them as materialized.
    """

    def __init__(
        self, counts: DataFrame, doc_cols: Sequence[str], stored: bool = False
    ):
        self._document = doc_cols
        counts = counts.select(*doc_cols, "word", "n")
        self._cells = counts if stored else checkpointed(counts)
        vocabulary = checkpointed(build_vocabulary(self._cells))
        self._width, num_cells = vocabulary.agg(
            F.count("*"), F.zeroifnull(F.sum("documents"))
        ).first()
        self._small = num_cells <= SMALL_CELLS
        self._terms = vocabulary.drop("documents").toDF("word", "term_id", "corpus_n")
        term_ids = vocabulary.select(
            F.col("term").alias("word"), "term_id", "documents"
        )
        row_share = F.col("documents") / max(num_cells, 1)
        indexed = skew_join_summary(self._cells, term_ids, "word", row_share)
        self.vectors = build_count_vectors(
            indexed, doc_cols, self._width, _num_partitions(num_cells)
        )

    def fit(
        self,
        topics: int,
        seed: int = SEED,
        iterations: int = ITERATIONS,
        starts: int = 1,
    ) -> DocumentTopics:
        """Fit LDA with full-batch iterations. The same seed reproduces the fit on any cluster.

        A fit can reach a local optimum that merges two themes into one topic. Multiple ``starts``
        use consecutive seeds and keep the model with the highest word-topic mutual information.
        """

        def fit_once(seed_offset: int) -> LocalLDAModel:
            # The default learning offset (1024) downweights early updates so much that short runs
            # stall, and optimizing the document prior lets initially strong topics dominate.
            lda = LDA(
                k=topics,
                seed=seed + seed_offset,
                maxIter=iterations,
                subsamplingRate=1.0,
                learningOffset=1.0,
                optimizeDocConcentration=False,
            )
            return (
                lda.fit(self.vectors)
                if self._small
                else fit_in_shards(lda, self.vectors)
            )

        spark = self.vectors.sparkSession
        fitted, weights = None, np.empty((0, topics))
        if self._width:
            _check_matrix_fits_memory(spark, topics, self._width)
            candidates = map(fit_once, range(starts))
            fitted = (
                max(candidates, key=_topic_mutual_information)
                if starts > 1
                else next(candidates)
            )
            weights = fitted.topicsMatrix().toArray()
        offsets = np.arange(self._width + 1) * topics
        beta = pa.ListArray.from_arrays(
            offsets, (weights / weights.sum(axis=0)).ravel()
        )
        beta_df = spark.createDataFrame(
            pa.table({"term_id": np.arange(self._width), "beta": beta})
        )
        model = TopicModel(topics, self._terms.join(beta_df, "term_id"), fitted)
        if self._small:
            mixtures = model.mixtures(self.vectors)
        else:
            mixtures = infer_in_batches(fitted, weights, self.vectors)
        return DocumentTopics(model, self._document, self._cells, mixtures)


def _topic_mutual_information(fitted: LocalLDAModel) -> float:
    """Compute the mutual information of words and topics without scanning the corpus."""
    joint = fitted.topicsMatrix().toArray()
    joint = joint / joint.sum()
    return float(
        (joint * np.log(joint / np.outer(joint.sum(axis=1), joint.sum(axis=0)))).sum()
    )


def _num_partitions(num_cells: int) -> int:
    return max(math.ceil(num_cells / ROWS_PER_PARTITION), MIN_PARTITIONS)


def _check_matrix_fits_memory(spark: SparkSession, topics: int, terms: int) -> None:
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    required_bytes = 8 * topics * terms
    max_bytes = min(heap_bytes // MATRIX_COPIES, MAX_MATRIX_BYTES)
    if required_bytes > max_bytes:
        raise ValueError(
            f"{topics} topics over {terms:,} words need a matrix of {required_bytes:,} bytes, and there is "
            f"room for {max_bytes:,}: give Spark more memory, fit fewer topics or filter the counts"
        )


def _explode_by_topic(rows: DataFrame, array_col: str) -> DataFrame:
    passthrough_cols = [column for column in rows.columns if column != array_col]
    exploded = rows.select(
        *passthrough_cols, F.posexplode_outer(array_col).alias("topic", array_col)
    )
    return exploded.withColumn("topic", F.col("topic") + 1)
