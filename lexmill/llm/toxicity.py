"""Toxicity scoring with a bidirectional recurrent network over sliding windows of text.

Windows overlap so that a phrase cut by one window is intact in another. A document's score is its
maximum window score, so one abusive passage is not diluted by a long text. Words are runs of ASCII
letters, digits and non-ASCII characters, with A-Z lowercased. Scores depend only on the text.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexmill.functions.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from lexmill.llm import gru
from lexmill.llm.arrays import hash_rows, chunk_sequences
from lexmill.llm.columns import as_text, with_struct_fields
from lexmill.llm.tasks import Batches, map_batches, struct_array, text_udf, chunk_texts
from lexmill.llm.weights import (
    ARRAY_SCHEMA,
    arrays_from_rows,
    arrays_to_table,
    read_arrays,
    write_arrays,
)
from lexmill.llm.words import PUNCTUATION_TABLE, Words

THRESHOLD = 0.7
WINDOW_WORDS = 48
WINDOW_STRIDE = 36
NGRAM_BYTES = (4, 6)

# Words and n-grams are each hashed to this many embeddings, which fixes the model size at 8 MB.
NUM_EMBEDDINGS = 2**18
EMBEDDING_DIM = 4
HIDDEN_UNITS = 8

MAX_EXAMPLES = 3000
MAX_EXAMPLE_BYTES = 6 * 2**20
EXAMPLE_CHUNK_BYTES = 2**19
EPOCHS = 3
STEPS_PER_EPOCH = 50
# Number of (clean, toxic) windows per training step.
BATCH_WINDOWS = (72, 24)
LEARNING_RATE = 0.15
LABEL_NOISE = 0.1

# A word is initialized as neutral unless it is this many times as frequent in toxic texts as in
# clean ones, even after both counts are shrunk towards each other by this many standard deviations.
EVIDENCE_RATIO_THRESHOLD = 2
EVIDENCE_SHRINKAGE = 1.5

SCORE_TYPE = pa.struct(
    {"score": pa.float64(), "n_windows": pa.int64(), "worst_word": pa.int64()}
)


def select_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> DataFrame:
    """Sample untruncated training texts, up to ``max_examples`` and ``max_bytes`` per label.

    Sampling uses a hash of the key, so it is independent of partitioning. Null labels and labels
    with no key or no matching document are ignored. A key with conflicting labels counts as toxic.
    Texts are deduplicated within each label.
    """
    texts = documents.select(F.col(key).alias("key"), as_text(text).alias("text"))
    raw_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("boolean").alias("toxic")
    )
    resolved_labels = (
        raw_labels.dropna().groupBy("key").agg(F.max("toxic").alias("toxic"))
    )
    by_label = Window.partitionBy("toxic")
    samples = [
        resolved_labels.filter(F.col("toxic") == toxic)
        .join(texts, "key", "left_semi")
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_examples)
        for toxic in (False, True)
    ]
    size = F.octet_length("text")
    sampled_df = texts.join(F.broadcast(samples[0].union(samples[1])), "key").filter(
        size <= max_bytes
    )
    deduped_df = sampled_df.groupBy("toxic", "text").agg(
        F.min(F.xxhash64("key")).alias("draw")
    )
    cumulative_df = deduped_df.withColumn(
        "filled", F.sum(size).over(by_label.orderBy("draw", "text"))
    )
    return cumulative_df.filter(F.col("filled") <= max_bytes)


def collect_training_examples(
    documents: DataFrame, labels: DataFrame, *args, **options
) -> pa.Table:
    """Collect ``text`` and ``toxic`` from ``select_training_examples``, sorted by sampling hash."""
    return _sort_examples(
        select_training_examples(documents, labels, *args, **options).toArrow()
    )


def _sort_examples(sample: pa.Table) -> pa.Table:
    sort_keys = [(name, "ascending") for name in ("draw", "toxic", "filled")]
    return sample.sort_by(sort_keys).select(["text", "toxic"])


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier."""

    parameters: gru.Parameters

    @classmethod
    def fit(
        cls,
        examples: pa.Table,
        epochs: int = EPOCHS,
        seed: int = 0,
        label_noise: float = LABEL_NOISE,
    ) -> "ToxicityModel":
        """Train on the ``text`` and ``toxic`` columns from ``collect_training_examples``.

        Labels apply to whole texts and do not locate the abuse, so each epoch backpropagates only
        through each example's highest-scoring window. Texts without words are skipped. Unless both
        classes are present, the network stays untrained and scores 0.5.

        Both annotations and window selection can be wrong. ``label_noise`` is the expected fraction
        of incorrect labels, which keeps the network from fitting them by penalizing harmless words.
        """
        if not 0 <= label_noise < 0.5:
            raise ValueError("expected 0 <= label_noise < 0.5")
        rng = np.random.default_rng(seed)
        model = cls(
            gru.initial_parameters(NUM_EMBEDDINGS, EMBEDDING_DIM, HIDDEN_UNITS, rng)
        )
        texts = examples["text"].combine_chunks()
        toxic = examples["toxic"].to_numpy()
        encoded_chunks = [
            _Reading.of(chunk) for chunk in chunk_texts(texts, EXAMPLE_CHUNK_BYTES)
        ]
        labels = toxic[np.concatenate([chunk.counts > 0 for chunk in encoded_chunks])]
        class_indices = [np.flatnonzero(labels == label) for label in (False, True)]
        if not all(map(len, class_indices)):
            return model

        _init_from_log_ratios(model.parameters, encoded_chunks, toxic)
        optimizer = gru.Adam(model.parameters, LEARNING_RATE)
        for epoch in range(epochs):
            score_fn = gru.window_logits if epoch else _max_evidence_per_window
            top_passages = pa.concat_arrays(
                [
                    chunk.worst_passages(score_fn(model.parameters, chunk.windows))
                    for chunk in encoded_chunks
                ]
            )
            for _ in range(STEPS_PER_EPOCH):
                batch = np.concatenate(
                    list(map(rng.choice, class_indices, BATCH_WINDOWS))
                )
                windows = _Reading.of(top_passages.take(batch)).windows
                _, gradient = gru.gradients(
                    model.parameters, windows, labels[batch], label_noise
                )
                optimizer.step(gradient)
        return model

    @classmethod
    def train(cls, examples: DataFrame, **options) -> "ToxicityModel":
        """Run ``fit`` in a single task on the bounded sample from ``select_training_examples``.

        Only the weights are returned to the driver. Training uses many times the sample's size in
        memory, which the process retains long afterwards.
        """

        def fit_partition(batches: Batches) -> Batches:
            if batches := list(batches):
                model = cls.fit(
                    _sort_examples(pa.Table.from_batches(batches)), **options
                )
                yield from arrays_to_table(model.parameters).to_batches()

        if rows := map_batches(
            examples.repartition(1), fit_partition, ARRAY_SCHEMA
        ).collect():
            return cls(arrays_from_rows(rows))
        return cls.fit(_sort_examples(examples.toArrow()), **options)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a path that does not exist yet."""
        write_arrays(spark, self.parameters, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model, which produces exactly the same scores as the original."""
        return cls(read_arrays(spark, path))

    def score_texts(self, texts: pa.Array) -> pa.StructArray:
        """Compute the output fields of ``score`` for an array of non-null texts."""
        encoded = _Reading.of(texts)
        logits = gru.window_logits(self.parameters, encoded.windows)
        top_windows = encoded.worst_windows(logits)
        has_words = encoded.counts > 0
        scores = np.zeros(len(texts))
        starts = np.zeros(len(texts), np.int64)
        scores[has_words] = gru.sigmoid(logits[top_windows].astype(np.float64))
        starts[has_words] = (
            encoded.firsts[top_windows] - encoded.words.edges[:-1][has_words]
        )
        return struct_array(
            SCORE_TYPE, scores, encoded.counts, pa.array(starts, mask=~has_words)
        )

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, from 0 to 1: the maximum over each text's ``n_windows`` windows.

        ``worst_word`` is the zero-based index of that window's first word; ties go to the earliest
        window. Null, empty and wordless texts have no windows and score 0. Texts and words are
        never truncated. Every row gets a result, existing columns with the output names are
        overwritten, and empty input produces empty output. No shuffle is required.
        """
        model = documents.sparkSession.sparkContext.broadcast(self)
        score_udf = text_udf(lambda texts: model.value.score_texts(texts), SCORE_TYPE)
        return with_struct_fields(documents, score_udf(as_text(text)))

    def drop_toxic(
        self, documents: DataFrame, text: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        nested_df = documents.select(
            F.struct("*").alias("row"), F.col(text).alias("text")
        )
        return self.score(nested_df).filter(F.col("score") < threshold).select("row.*")


class _Reading(NamedTuple):
    """Encoded model input: ``counts`` windows per text, spanning words ``firsts`` to ``ends``."""

    words: Words
    distinct: np.ndarray
    windows: gru.WindowBatch
    counts: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Reading":
        words = Words.split(texts, PUNCTUATION_TABLE)
        encoded = pa.array(words.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[word_ids] = np.arange(len(word_ids))

        # The last window ends at the end of the text, so only texts shorter than a window are padded.
        max_starts = np.maximum(words.counts - WINDOW_WORDS, 0)
        counts = -(-max_starts // WINDOW_STRIDE) + (words.counts > 0)
        text_ids = lengths_to_segment_ids(counts)
        starts = words.edges[text_ids] + np.minimum(
            concat_ranges(0, counts) * WINDOW_STRIDE, max_starts[text_ids]
        )
        ends = np.minimum(starts + WINDOW_WORDS, words.edges[text_ids + 1])
        positions = starts + np.arange(WINDOW_WORDS)[:, None]
        window_word_ids = np.where(
            positions < ends, word_ids.take(positions, mode="clip"), -1
        )

        embedding_ids = (encoded.dictionary.to_numpy() % NUM_EMBEDDINGS).astype(np.intp)
        windows = gru.WindowBatch(
            embedding_ids, *_ngram_ids(words, unique_indices), window_word_ids
        )
        return cls(words, word_ids, windows, counts, starts, ends)

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text ID, feature ID) pairs. Words are numbered before n-grams."""
        text_ids = lengths_to_segment_ids(self.words.counts)
        offsets = self.windows.gram_edges
        counts = np.diff(offsets)[self.distinct]
        ngram_ids = (
            NUM_EMBEDDINGS
            + self.windows.grams[concat_ranges(offsets[self.distinct], counts)]
        )
        feature_ids = np.append(self.windows.words[self.distinct], ngram_ids)
        pairs = np.sort(
            np.append(text_ids, text_ids.repeat(counts)) * 2 * NUM_EMBEDDINGS
            + feature_ids
        )
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2 * NUM_EMBEDDINGS)

    def worst_windows(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window of each text that has words."""
        ranked = np.lexsort((-scores, lengths_to_segment_ids(self.counts)))
        return ranked[lengths_to_offsets(self.counts)[:-1][self.counts > 0]]

    def worst_passages(self, scores: np.ndarray) -> pa.Array:
        """Return the text of each window selected by ``worst_windows``."""
        top_windows = self.worst_windows(scores)
        words = self.words
        spans = zip(
            words.starts[self.firsts[top_windows]],
            words.ends[self.ends[top_windows] - 1],
        )
        return pa.array(
            [words.data[start:end].tobytes() for start, end in spans], pa.binary()
        )


def _ngram_ids(words: Words, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram embedding IDs and per-word offsets for the selected words, space-padded."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    counts = np.maximum(ends - starts + 3 - min(NGRAM_BYTES), 1)
    offsets = lengths_to_offsets(counts)
    embedding_ids = np.empty((offsets[-1], len(NGRAM_BYTES)), np.int32)
    for chunk, word_slice, chunk_offsets in chunk_sequences(offsets, gru.GRAMS_AT_ONCE):
        word_ids = word_slice.start + lengths_to_segment_ids(np.diff(chunk_offsets))
        positions, limits = (starts - 1 - offsets[:-1])[word_ids] + np.r_[chunk], ends[
            word_ids
        ]
        byte_columns = [
            words.data[np.minimum(positions + step, limits)]
            for step in range(max(NGRAM_BYTES))
        ]
        for column, length in enumerate(NGRAM_BYTES):
            embedding_ids[chunk, column] = (
                hash_rows(byte_columns[:length]) % NUM_EMBEDDINGS
            )
    return embedding_ids.ravel(), offsets * len(NGRAM_BYTES)


def _init_from_log_ratios(
    parameters: gru.Parameters, encoded_chunks: list[_Reading], toxic: np.ndarray
) -> None:
    """Initialize each embedding's first dimension to a conservative toxic-to-clean log ratio.

    Only a few words among hundreds make a text toxic. Without this initialization, the model
    overfits a small sample before it identifies them.
    """
    doc_freqs = np.zeros((2, 2 * NUM_EMBEDDINGS))
    for offset, chunk in zip(
        lengths_to_offsets([len(c.counts) for c in encoded_chunks]), encoded_chunks
    ):
        text_ids, feature_ids = chunk.features()
        for label, counts in enumerate(doc_freqs):
            counts += np.bincount(
                feature_ids[toxic[offset + text_ids] == label], minlength=len(counts)
            )
    clean_counts, toxic_counts = doc_freqs
    min_toxic_rate = (
        toxic_counts - EVIDENCE_SHRINKAGE * np.sqrt(toxic_counts)
    ) / toxic.sum()
    max_clean_rate = (clean_counts + EVIDENCE_SHRINKAGE * np.sqrt(clean_counts) + 1) / (
        ~toxic
    ).sum()
    evidence = np.log(
        np.maximum(min_toxic_rate / max_clean_rate / EVIDENCE_RATIO_THRESHOLD, 1)
    )
    parameters["words"][:, 0], parameters["grams"][:, 0] = np.split(evidence, 2)


def _max_evidence_per_window(
    parameters: gru.Parameters, windows: gru.WindowBatch
) -> np.ndarray:
    """Return each window's maximum initial word evidence, to rank windows in the first epoch."""
    ngram_evidence = np.add.reduceat(
        parameters["grams"][windows.grams, 0], windows.gram_edges[:-1]
    )
    word_evidence = np.append(parameters["words"][windows.words, 0] + ngram_evidence, 0)
    return word_evidence[windows.places].max(axis=0)
