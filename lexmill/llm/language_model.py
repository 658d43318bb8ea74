"""Train a hidden Markov language model on a full corpus with Baum-Welch, and score texts with it.

Every training word has its own row of emission counts, however rare or long it is. The rows are
partitioned into the vocabulary shards of ``word_blocks``. In each iteration, a block receives the
rows for its words, runs the forward-backward algorithm, and returns its expected counts for
aggregation. Only the start counts, transition counts and per-state totals are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmill.functions.arrays import lengths_to_offsets
from lexmill.llm.arrays import hash_rows
from lexmill.llm.columns import as_text, explode_range, unused_name
from lexmill.llm.hmm import HiddenMarkovModel, initial_transitions
from lexmill.llm.packed import pack, pack_counts, unpack, unpack_counts
from lexmill.llm.tasks import Batches, map_batches, map_each_group, map_cogroups
from lexmill.llm.weights import read_arrays, write_arrays
from lexmill.llm.word_blocks import (
    BLOCK_BYTES,
    build_shard_requests,
    build_word_blocks,
    pack_words,
    unpack_words,
    word_hashes,
)
from lexmill.operators.distribution import full_parallelism
from lexmill.sources.workspace import scratch, staged

STATES = 8
ITERATIONS = 5
SMOOTHING = 0.5
# Target number of word lookups per shard task, summed over all blocks.
SHARD_WORDS = 2**19

# Expected counts are fixed-point integers, so their sums are exact in any order and compress well.
# EMISSION_SCALE applies to each token, and TRANSITION_SCALE to each start or transition.
EMISSION_SCALE = 2**6
TRANSITION_SCALE = 2**16

# Sentinel ids. Chain counts are aggregated like word counts, in the dedicated CHAIN shard. NO_BLOCK
# marks the row that holds a shard's own aggregated counts.
CHAIN = NO_BLOCK = -1

MESSAGE_SCHEMA = "block bigint, shard bigint, slots binary, counts binary"
SHARD_INIT_SCHEMA = (
    f"{MESSAGE_SCHEMA}, words binary, n binary, distinct bigint, tokens bigint"
)
SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
VOCABULARY_SCHEMA = pa.schema(
    {"token": pa.string(), "n": pa.int64(), "emission": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class MarkovChain:
    """The model parameters whose size does not depend on the vocabulary.

    ``counts`` has one column per state. Its rows are the start counts, the transition counts from
    each state, and the emission totals. ``tokens`` and ``distinct`` are the total and distinct
    token counts of the training corpus.
    """

    counts: np.ndarray
    tokens: int
    distinct: int

    @property
    def states(self) -> int:
        """The number of hidden states."""
        return self.counts.shape[1]

    def smoothed(self, counts: np.ndarray) -> np.ndarray:
        """Return additively smoothed token probabilities, reserving mass for one unseen token."""
        return (counts + SMOOTHING) / (self.tokens + SMOOTHING * (self.distinct + 1))

    def over(self, emission_counts: np.ndarray) -> HiddenMarkovModel:
        """Build the HMM for a subset of words from their emission counts.

        Each state's counts are scaled up to the corpus size and then smoothed, so a single-state
        model reduces to the smoothed unigram model. So does a state with no emissions.
        """
        transitions = self.counts[:-1] / TRANSITION_SCALE
        totals = self.counts[-1]
        scaled = emission_counts * (self.tokens / np.maximum(totals, 1))
        if not totals.all():
            scaled[:, totals == 0] = emission_counts.sum(1)[:, None] * (
                self.tokens / max(totals.sum(), 1)
            )
        return HiddenMarkovModel.from_moves(transitions, self.smoothed(scaled))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: its ``chain``, and ``words``, a materialized table with one row per shard."""

    chain: MarkovChain
    words: DataFrame
    shards: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text: str = "text",
        states: int = STATES,
        iterations: int = ITERATIONS,
        seed: int = 0,
        block_bytes: int = BLOCK_BYTES,
        shard_words: int = SHARD_WORDS,
    ) -> "LanguageModel":
        """Train the model, using every token of every row in each iteration.

        Block and shard sizes bound task memory and do not affect the model. Null text is treated as
        empty and has only an end token. Duplicate rows count each time, and no other column is
        read. Empty input produces a model determined by smoothing alone.
        """
        if states < 1 or iterations < 1:
            raise ValueError("expected at least one state and one iteration")
        spark = documents.sparkSession
        with scratch(spark, "language-model") as materialize:
            blocks = materialize(
                build_word_blocks(
                    documents.select(as_text(text).alias("text")), block_bytes
                )
            )
            num_shards = _num_tasks(blocks, shard_words)
            init_fn = partial(_init_shard, states, seed)
            counts_df = materialize(
                map_each_group(
                    build_shard_requests(blocks, num_shards),
                    ["shard"],
                    init_fn,
                    SHARD_INIT_SCHEMA,
                )
            )
            vocab_df = counts_df.filter(F.col("block") == NO_BLOCK)
            corpus_stats = vocab_df.agg(
                *[F.zeroifnull(F.sum(name)) for name in ("tokens", "distinct")]
            ).first()
            initial_counts = [
                initial_transitions(states) * TRANSITION_SCALE**2,
                [corpus_stats[0] * EMISSION_SCALE] * states,
            ]
            chain = MarkovChain(np.vstack(initial_counts), *corpus_stats)

            texts = blocks.select("block", "lengths", "symbols")
            texts = texts.repartition(full_parallelism(spark), "block").persist(
                StorageLevel.DISK_ONLY
            )
            try:
                for _ in range(iterations):
                    counts_df = materialize(_run_em_iteration(texts, counts_df, chain))
                    for row in counts_df.filter(F.col("shard") == CHAIN).collect():
                        chain = MarkovChain(
                            unpack_counts(row.counts).reshape(-1, states), *corpus_stats
                        )
            finally:
                texts.unpersist()
            shard_counts = counts_df.filter(F.col("block") == NO_BLOCK).select(
                "shard", "counts"
            )
            words = vocab_df.select("shard", "words", "n").join(
                shard_counts.hint("merge"), "shard"
            )
            return cls(chain, staged(words, "model-words"), num_shards)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ``words`` and ``chain`` tables under ``path``. Neither may already exist."""
        self.words.write.parquet(f"{path}/words")
        params = vars(self.chain) | {"shards": self.shards}
        arrays = {name: np.asarray(value) for name, value in params.items()}
        write_arrays(spark, arrays, f"{path}/chain")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a saved model, which produces the same scores as the original."""
        arrays = read_arrays(spark, f"{path}/chain")
        num_tokens, vocab_size, num_shards = (
            int(arrays[name]) for name in ("tokens", "distinct", "shards")
        )
        chain = MarkovChain(arrays["counts"], num_tokens, vocab_size)
        return cls(chain, spark.read.parquet(f"{path}/words"), num_shards)

    def vocabulary(self) -> DataFrame:
        """Return each training ``token`` with its count ``n`` and per-state ``emission`` probability."""
        return map_batches(
            self.words, partial(_vocabulary_batches, self.chain), VOCABULARY_SCHEMA
        )

    def score(
        self,
        documents: DataFrame,
        text: str = "text",
        block_bytes: int = BLOCK_BYTES,
        shard_words: int = SHARD_WORDS,
    ) -> DataFrame:
        """Replace each row's text with ``score``, the exact log10 probability of all its tokens.

        ``n_known`` of its ``n_tokens`` were seen in training. ``base_score`` is the log10 probability
        under the smoothed unigram model, a baseline for what the hidden states add. Null and empty
        texts score only their end token. A text of any length is one sequence and cannot underflow.
        Each row gets its own result, overwriting existing columns with these names. Empty input
        returns no rows.
        """
        result_col = unused_name(documents, "_scores")
        nested_df = documents.withColumn(result_col, F.lit(0)).select(
            F.struct("*").alias("row"), text
        )
        input_df = nested_df.select(
            F.col("row").dropFields(text).alias("row"), as_text(text).alias("text")
        )
        with scratch(documents.sparkSession, "scoring") as materialize:
            blocks = materialize(build_word_blocks(input_df, block_bytes))
            # Replicate the shards when the corpus is much larger than the training corpus.
            num_replicas = _num_tasks(blocks, 2 * shard_words * self.shards)
            replica_id = F.pmod(F.xxhash64("block"), num_replicas)
            requests = (
                build_shard_requests(blocks, self.shards)
                .drop("counts")
                .withColumn("copy", replica_id)
            )
            all_shards = documents.sparkSession.range(self.shards).toDF("shard")
            empty_shards = all_shards.join(
                self.words.select("shard"), "shard", "left_anti"
            )
            words = self.words.unionByName(empty_shards, True).withColumn(
                "copy", explode_range(num_replicas)
            )
            schema = StructType.fromDDL("block bigint, shard bigint, counts binary")
            lookup_fn = partial(_look_up, self.chain.states)
            replies = map_cogroups(
                requests, words, ["shard", "copy"], lookup_fn, schema
            )

            texts = blocks.select("block", "lengths", "symbols", "row")
            schema = StructType.fromDDL(SCORE_SCHEMA).add(
                "row", texts.schema["row"].dataType.elementType
            )
            scored_df = map_cogroups(
                texts, replies, ["block"], partial(_score, self.chain), schema
            )
            scored_df = staged(scored_df, "scores")
        score_cols = scored_df.drop("row").columns
        row_with_scores = F.col("row").withField(result_col, F.struct(*score_cols))
        flattened_df = scored_df.withColumn("row", row_with_scores).select("row.*")
        return flattened_df.withColumns(
            {name: F.col(result_col)[name] for name in score_cols}
        ).drop(result_col)


def _num_tasks(blocks: DataFrame, words_per_task: int) -> int:
    return max(
        math.ceil((blocks.agg(F.sum("n_words")).first()[0] or 0) / words_per_task), 1
    )


def _run_em_iteration(
    texts: DataFrame, counts_df: DataFrame, chain: MarkovChain
) -> DataFrame:
    """Compute each block's expected counts from the previous ``counts_df`` and sum them by shard."""
    schema = StructType.fromDDL(MESSAGE_SCHEMA)
    replies = counts_df.filter(F.col("block") != NO_BLOCK).select(schema.names)
    expected_counts = map_cogroups(
        texts, replies, ["block"], partial(_compute_expected_counts, chain), schema
    )
    return map_each_group(
        expected_counts,
        ["shard"],
        partial(_aggregate_shard_counts, chain.states),
        MESSAGE_SCHEMA,
    )


def _init_shard(states: int, seed: int, questions: Sequence[dict]) -> list[dict]:
    """Index a shard's words and initialize their emission counts from hash-perturbed word counts."""
    requested_words = [unpack_words(request["words"]) for request in questions]
    encoded = pa.concat_arrays(requested_words).dictionary_encode()
    slots = encoded.indices.to_numpy()
    words = encoded.dictionary
    word_counts = np.zeros(len(words), np.int64)
    np.add.at(
        word_counts,
        slots,
        np.concatenate([unpack_counts(request["counts"]) for request in questions]),
    )
    hashes = hash_rows(
        [np.array([seed]), word_hashes(words)[:, None], np.arange(states)]
    )
    counts = word_counts[:, None] * (
        EMISSION_SCALE // 2 + EMISSION_SCALE * (hashes >> 63).astype(np.int64)
    )

    replies = [
        request
        | {
            "slots": pack(indices),
            "counts": pack_counts(counts[indices]),
            "words": None,
        }
        for request, indices in zip(
            questions,
            np.split(slots, lengths_to_offsets(list(map(len, requested_words)))[1:]),
        )
    ]
    vocab_fields = {
        "words": pack_words(words),
        "n": pack_counts(word_counts),
        "distinct": len(word_counts),
    }
    return [
        *replies,
        _shard_state_message(questions[0]["shard"], counts)
        | vocab_fields
        | {"tokens": word_counts.sum()},
    ]


def _compute_expected_counts(
    chain: MarkovChain, texts: pa.RecordBatch, replies: pa.RecordBatch
) -> list:
    replies = replies.sort_by("shard")
    shard_counts = [
        unpack_counts(packed).reshape(-1, chain.states)
        for packed in replies["counts"].to_pylist()
    ]
    offsets = lengths_to_offsets(list(map(len, shard_counts)))
    model = chain.over(np.concatenate(shard_counts))
    del shard_counts
    counts = model.expected_counts(*_unpack_sequences(texts), EMISSION_SCALE)
    transitions, emissions = np.split(counts, [1 + chain.states])
    emissions *= EMISSION_SCALE
    chain_counts = np.vstack(
        [np.rint(transitions * TRANSITION_SCALE), emissions.sum(axis=0)]
    )
    return [
        pa.repeat(texts["block"][0], len(replies) + 1),
        [*replies["shard"].to_pylist(), CHAIN],
        [*replies["slots"].to_pylist(), pack(np.arange(len(chain_counts)))],
        [
            pack_counts(chunk)
            for chunk in (*np.split(emissions, offsets[1:-1]), chain_counts)
        ],
    ]


def _aggregate_shard_counts(states: int, messages: Sequence[dict]) -> list[dict]:
    shard = messages[0]["shard"]
    slots = [unpack(message["slots"]) for message in messages]
    counts = np.zeros((max(indices.max() for indices in slots) + 1, states), np.int64)
    for message, indices in zip(messages, slots):
        counts[indices] += unpack_counts(message["counts"]).reshape(-1, states)
    requests = [] if shard == CHAIN else zip(messages, slots)
    replies = [
        message | {"counts": pack_counts(counts[indices])}
        for message, indices in requests
    ]
    return [*replies, _shard_state_message(shard, counts)]


def _shard_state_message(shard: int, counts: np.ndarray) -> dict:
    return {"block": NO_BLOCK, "shard": shard, "counts": pack_counts(counts)}


def _unpack_sequences(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    symbols, lengths = (
        unpack(texts[name][0].as_py()) for name in ("symbols", "lengths")
    )
    return symbols, lengths.astype(np.int64)


def _unpack_shard(states: int, shard: dict) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    if shard["words"] is None:
        return (
            pa.array([], pa.large_string()),
            np.zeros(0, int),
            np.zeros((0, states), int),
        )
    words = unpack_words(shard["words"])
    word_counts = unpack_counts(shard["n"])
    return words, word_counts, unpack_counts(shard["counts"]).reshape(-1, states)


def _look_up(states: int, questions: pa.RecordBatch, shard: pa.RecordBatch) -> list:
    """Look up each requested word's count and emission counts; both are 0 if it is out of vocabulary."""
    words, word_counts, emission_counts = _unpack_shard(states, shard.to_pylist()[0])
    lookup_table = np.pad(
        np.column_stack([word_counts, emission_counts]), [(0, 1), (0, 0)]
    )
    requested_words = [
        unpack_words(packed) for packed in questions["words"].to_pylist()
    ]
    slots = (
        pc.index_in(pa.concat_arrays(requested_words), words).fill_null(-1).to_numpy()
    )
    request_slots = np.split(
        slots, lengths_to_offsets(list(map(len, requested_words)))[1:-1]
    )
    return [
        questions["block"],
        questions["shard"],
        [pack_counts(lookup_table[indices]) for indices in request_slots],
    ]


def _score(chain: MarkovChain, texts: pa.RecordBatch, replies: pa.RecordBatch) -> list:
    packed_counts = replies.sort_by("shard")["counts"].to_pylist()
    counts = np.concatenate(list(map(unpack_counts, packed_counts))).reshape(
        -1, 1 + chain.states
    )
    (symbols, lengths), word_counts = _unpack_sequences(texts), counts[:, 0]
    word_stats = (np.sign(word_counts), np.log10(chain.smoothed(word_counts)))
    num_known, base_scores = (
        np.add.reduceat(stat[symbols], lengths_to_offsets(lengths)[:-1])
        for stat in word_stats
    )
    scores = chain.over(counts[:, 1:]).log10_likelihoods(symbols, lengths)
    return [lengths, num_known, base_scores, scores, texts["row"].flatten()]


def _vocabulary_batches(chain: MarkovChain, batches: Batches) -> Batches:
    for shard in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        words, word_counts, emission_counts = _unpack_shard(chain.states, shard)
        emissions = pa.FixedSizeListArray.from_arrays(
            chain.over(emission_counts).emission.ravel(), chain.states
        )
        yield pa.record_batch(
            [words, word_counts, emissions], VOCABULARY_SCHEMA.names
        ).cast(VOCABULARY_SCHEMA)
