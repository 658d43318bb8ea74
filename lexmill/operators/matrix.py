"""Sparse document-term matrices and conversions to and from count tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lexmill.functions.numeric import bucket
from lexmill.operators.distribution import join_summary
from lexmill.operators.ordering import number_rows
from lexmill.operators.tokens import count_by
from lexmill.sources.workspace import checkpointed, scratch_folder, write_table

TERMS_PER_PART = 2**20
# Exclusive upper bound on array length.
MAX_POSITIONS = 2**31


def build_vocabulary(counts: DataFrame, term_col: str = "word") -> DataFrame:
    """Return each ``term`` with its ``term_id``, count ``n`` and document frequency ``documents``.

    Ids are assigned from 0 in code point order, so they depend only on the set of terms.
    """
    grouped = counts.groupBy(F.col(term_col).alias("term"))
    term_stats = grouped.agg(F.sum("n").alias("n"), F.count("*").alias("documents"))
    numbered = number_rows(term_stats, ["term"], "_place")
    return numbered.select(
        "term", (F.col("_place") - 1).alias("term_id"), "n", "documents"
    )


@dataclass(frozen=True)
class TermMatrix:
    """A sparse document-term matrix.

    ``rows`` is keyed by the document columns and ``part``, and has ``cells``, a sorted array of
    ``term_id`` and ``n``. A part is a fixed range of term ids, numbered from 0, which bounds row
    size for any vocabulary. If all terms fit in the first part, each document has one row.
    """

    rows: DataFrame
    vocabulary: DataFrame

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        doc_cols: Sequence[str],
        term_col: str = "word",
        part_terms: int = TERMS_PER_PART,
    ) -> "TermMatrix":
        """Build a matrix from a table with one row per document and term."""
        counts = checkpointed(
            counts.select(*doc_cols, F.col(term_col).alias("term"), "n")
        )
        vocabulary = build_vocabulary(counts, "term")
        rows = (
            join_summary(counts, vocabulary.select("term", "term_id"), ["term"])
            .groupBy(*doc_cols, bucket(F.col("term_id"), part_terms).alias("part"))
            .agg(F.sort_array(F.collect_list(F.struct("term_id", "n"))).alias("cells"))
        )
        return cls(rows, vocabulary)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TermMatrix":
        """Load a matrix written by ``save``."""
        return cls(
            spark.read.parquet(f"{folder}/rows"),
            spark.read.parquet(f"{folder}/vocabulary"),
        )

    def save(self, folder: str) -> "TermMatrix":
        """Write the ``rows`` and ``vocabulary`` tables to a folder and return the saved matrix."""
        return TermMatrix(
            write_table(self.rows, f"{folder}/rows"),
            write_table(self.vocabulary, f"{folder}/vocabulary"),
        )

    def to_table(self) -> DataFrame:
        """Return one row per non-zero cell: document columns, ``term_id``, ``term`` and ``n``."""
        doc_cols = self.rows.drop("part", "cells").columns
        cells = self.rows.select(*doc_cols, F.inline("cells"))
        with_terms = join_summary(
            cells, self.vocabulary.select("term_id", "term"), ["term_id"]
        )
        return with_terms.select(*doc_cols, "term_id", "term", "n")


def build_count_vectors(
    cells: DataFrame, doc_cols: Sequence[str], width: int, partitions: int
) -> DataFrame:
    """Return each document's total ``words`` and a sparse ``features`` vector of size ``width``.

    ``term_id`` must be below ``width``, which therefore bounds the size of a row. The vectors are
    written in their Parquet layout and read back as vectors, so no row passes through Python.
    The result is checkpointed with a partitioning and sort order determined by the document key.
    """
    # Repartition first: partial aggregation would build one list per cell and require a sort on
    # both sides of the shuffle.
    partitioned = cells.select(*doc_cols, "term_id", "n").repartition(
        partitions, *doc_cols
    )
    aggregated = partitioned.groupBy(*doc_cols).agg(
        F.sum("n").alias("words"),
        F.collect_list(F.col("term_id").cast("int")).alias("_ids"),
        F.collect_list(F.zeroifnull("n").cast("double")).alias("_counts"),
    )
    # Integers sort much faster than structs, so pack the term id and array index into one sort key.
    sort_keys = F.transform(
        "_ids", lambda term_id, index: term_id * F.lit(MAX_POSITIONS) + index
    )
    counts = F.transform(
        F.sort_array(sort_keys), lambda key: F.get("_counts", key % MAX_POSITIONS)
    )
    sparse_vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(width).alias("size"),
        F.sort_array("_ids").alias("indices"),
        counts.alias("values"),
    )
    rows = aggregated.select(*doc_cols, "words", sparse_vector.alias("features"))
    schema = StructType(
        [*rows.drop("features").schema, StructField("features", VectorUDT())]
    )
    with scratch_folder(cells.sparkSession, "vectors") as folder:
        rows.write.parquet(f"{folder}/rows")
        vectors = cells.sparkSession.read.schema(schema).parquet(f"{folder}/rows")
        partitioned_vectors = vectors.repartition(partitions, *doc_cols)
        return checkpointed(partitioned_vectors.sortWithinPartitions(*doc_cols))


def rank_terms(counts: DataFrame, doc_cols: Sequence[str]) -> DataFrame:
    """Rename ``word`` to ``term`` and add ``place``, its rank in the document by descending count.

    Each document is ranked in a single task, which is fine for a matrix with a fixed vocabulary.
    """
    rank = F.row_number().over(
        Window.partitionBy(*doc_cols).orderBy(F.desc("n"), "word")
    )
    return counts.withColumn("place", rank.cast("bigint")).withColumnRenamed(
        "word", "term"
    )


def summarize_matrix(
    counts: DataFrame, doc_cols: Sequence[str], term_col: str = "word"
) -> DataFrame:
    """Return one row: ``documents``, ``terms``, non-zero ``cells``, ``sparsity``, ``longest_term``."""
    nonzero_count = F.count_if(F.col("n") > 0)
    doc_stats = count_by(counts, doc_cols, "n").agg(nonzero_count.alias("documents"))
    doc_frequencies = (
        counts.groupBy(term_col).agg(nonzero_count.alias("n")).filter(F.col("n") > 0)
    )
    vocab_stats = doc_frequencies.agg(
        F.count("*").alias("terms"),
        F.zeroifnull(F.sum("n")).alias("cells"),
        F.max(F.length(term_col)).alias("longest_term"),
    )
    sparsity = 1 - F.try_divide(
        "cells", F.col("documents").cast("double") * F.col("terms")
    )
    return join_summary(vocab_stats, doc_stats).select(
        "documents", "terms", "cells", sparsity.alias("sparsity"), "longest_term"
    )
