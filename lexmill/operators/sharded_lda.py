"""MLlib's online LDA, with the model kept on the executors between iterations.

MLlib collects several dense topic-term matrices to the driver in every iteration. Here the matrix
is partitioned into term blocks, and the documents stay in their cached shards. Each block sends a
shard the weights of the terms that shard uses, and receives their expected counts. Initialization,
document sampling and updates match MLlib, so the same seed gives the same topics.
"""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.java_gateway import JavaObject
from pyspark import RDD, StorageLevel
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.variational import Documents, digamma
from lexmill.operators.distribution import ship_library
from lexmill.sources.workspace import checkpointed

BLOCK_TERMS = 2**16
# Checkpoint the model after this many iterations, and clean up their shuffle files.
CHECKPOINT_EVERY = 3
# MLlib initializes weights and topic mixtures from a gamma distribution with this shape and mean 1.
START_SHAPE = 100.0
# The low bits of a monotonically increasing id hold the row's index within its partition.
PLACE_BITS = 33


class DocumentShard(NamedTuple):
    """One partition's documents, with their per-iteration sample counts in ``times``."""

    documents: Documents
    times: np.ndarray
    block_edges: np.ndarray


class TermBlock(NamedTuple):
    """Topic ``weights`` for a range of terms; ``asked`` maps each shard to the columns it needs."""

    weights: np.ndarray
    asked: dict[int, np.ndarray]


def fit_in_shards(lda: LDA, vectors: DataFrame) -> LocalLDAModel:
    """Fit the same model as ``lda.fit(vectors)``, keeping the weights on the executors.

    ``vectors`` must be materialized, non-empty vectors of integer counts. ``lda`` must use the
    online optimizer, a subsampling rate of 1 and fixed default priors.
    """
    spark = vectors.sparkSession
    num_topics = lda.getK()
    max_iter = lda.getMaxIter()
    # The initial weights depend on the seed and the vector size, so a single row is enough.
    initial_model = lda.copy({lda.maxIter: 0}).fit(vectors.limit(1))
    if not max_iter:
        return initial_model
    ship_library(spark)
    rng = spark._jvm.java.util.Random(lda.getSeed())
    # The first seed was used for the initial weights; each iteration then consumes two.
    seeds = [rng.nextLong() for _ in range(1 + 2 * max_iter)]
    splits = np.arange(BLOCK_TERMS, initial_model.vocabSize(), BLOCK_TERMS)
    shards = _build_shards(vectors, seeds[1::2], splits).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    blocks = _build_term_blocks(
        shards, np.hsplit(initial_model.topicsMatrix().toArray().T, splits), splits
    )
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    shuffled_rdds = []
    try:
        for step, seed in enumerate(seeds[2::2], start=1):
            initial_gammas = _initial_gammas(
                spark, seed, shards.getNumPartitions(), num_topics
            )
            learning_rate = (lda.getLearningOffset() + step) ** -lda.getLearningDecay()
            shards_with_weights = _colocate_messages(
                shards, blocks.flatMap(_send_term_weights)
            )
            counts = shards_with_weights.mapPartitions(
                partial(_e_step, step - 1, initial_gammas)
            )
            shuffled_rdds.append(_colocate_messages(blocks, counts))
            blocks = shuffled_rdds[-1].mapPartitions(
                partial(_m_step, learning_rate), preservesPartitioning=True
            )
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if step % CHECKPOINT_EVERY == 0 or step == max_iter:
                blocks.checkpoint()
                blocks.count()
                while shuffled_rdds:
                    shuffled_rdds.pop().cleanShuffleDependencies()
                while len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        weights = np.hstack(blocks.values().map(lambda block: block.weights).collect())
    finally:
        for rdd in (shards, *cached_rdds):
            rdd.unpersist()
    return _build_local_model(spark, lda, weights)


def infer_in_batches(
    model: LocalLDAModel, weights: np.ndarray, vectors: DataFrame
) -> DataFrame:
    """Replace ``features`` with the topic distribution ``gamma``, as a batched ``model.transform``.

    ``weights`` is the model's ``topicsMatrix``. The model and vectors must meet the requirements
    of ``fit_in_shards``.
    """
    spark = vectors.sparkSession
    num_topics = weights.shape[1]
    passthrough_df = vectors.drop("features")
    passthrough_cols = passthrough_df.columns
    ship_library(spark)
    (initial_gamma,) = _initial_gammas(
        spark, model._java_obj.oldLocalModel().seed(), 1, num_topics
    )
    broadcast_weights = spark.sparkContext.broadcast(weights)
    log_normalizer = digamma(weights.sum(axis=0))

    def infer_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = _documents(batch)
            beta_by_term = np.exp(
                digamma(broadcast_weights.value[documents.terms]) - log_normalizer
            )
            gamma = documents.mixtures(
                beta_by_term, np.arange(len(batch)), initial_gamma, 1 / num_topics
            )
            probabilities = (gamma / gamma.sum(axis=1, keepdims=True)).ravel()
            distributions = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * num_topics, probabilities
            )
            yield batch.select(passthrough_cols).append_column("gamma", distributions)

    schema = passthrough_df.withColumn(
        "gamma", F.lit(None).cast("array<double>")
    ).schema
    return _with_sparse_arrays(vectors, *passthrough_cols).mapInArrow(
        infer_partition, schema
    )


def _colocate_messages(partitioned_rdd: RDD, messages: RDD) -> RDD:
    """Co-partition keyed messages with ``partitioned_rdd`` without shuffling its records."""
    return partitioned_rdd.union(
        messages.partitionBy(partitioned_rdd.getNumPartitions())
    )


def _opened(records: Iterable[tuple], kind: type) -> Iterator[tuple]:
    """Yield (key, value, messages by sender) for a partition's record of type ``kind``, if any."""
    records = list(records)
    messages = dict(value for _, value in records if not isinstance(value, kind))
    for key, value in records:
        if isinstance(value, kind):
            yield key, value, dict(sorted(messages.items()))


def _with_sparse_arrays(vectors: DataFrame, *kept: str) -> DataFrame:
    """Unwrap sparse vectors into ``_ids`` and ``_counts`` arrays for bulk transfer with Arrow."""
    features = F.unwrap_udt("features")
    return vectors.select(
        *kept, features["indices"].alias("_ids"), features["values"].alias("_counts")
    )


def _documents(rows: pa.Table | pa.RecordBatch) -> Documents:
    """Convert the output rows of ``_with_sparse_arrays`` to ``Documents``."""
    ids, counts = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("_ids", "_counts")
    )
    counts = counts.astype(np.min_scalar_type(int(counts.max())))
    return Documents.of(pc.list_value_length(rows["_ids"]).to_numpy(), ids, counts)


def _build_shards(vectors: DataFrame, seeds: Sequence[int], splits: np.ndarray) -> RDD:
    """Build one ``DocumentShard`` per non-empty partition, keyed by partition index."""

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            documents = _documents(pa.Table.from_batches(batches))
            yield pa.record_batch({"documents": [pickle.dumps(documents)]})

    def deserialize_partition(shard_id: int, rows: Iterable) -> Iterator[tuple]:
        return ((shard_id, pickle.loads(row.documents)) for row in rows)

    def attach_sample_counts(records: Iterable[tuple]) -> Iterator[tuple]:
        for shard_id, documents, counts_by_step in _opened(records, Documents):
            sample_counts = np.zeros((len(seeds), len(documents.edges) - 1), np.uint8)
            for step, step_counts in counts_by_step.items():
                sample_counts[step, : len(step_counts)] = step_counts
            block_edges = np.r_[
                0, np.searchsorted(documents.terms, splits), len(documents.terms)
            ]
            yield shard_id, DocumentShard(documents, sample_counts, block_edges)

    serialized = _with_sparse_arrays(vectors).mapInArrow(
        serialize_partition, "documents binary"
    )
    documents_rdd = serialized.rdd.mapPartitionsWithIndex(deserialize_partition)
    num_partitions = documents_rdd.getNumPartitions()
    row_id = F.col("serial")
    row_ids = checkpointed(
        vectors.select(F.monotonically_increasing_id().alias("serial"))
    )
    samples = [
        row_ids.sample(True, 1.0, seed).withColumn("step", F.lit(step))
        for step, seed in enumerate(seeds)
    ]
    sample_counts_rdd = (
        reduce(DataFrame.union, samples)
        .groupBy(F.shiftright(row_id, PLACE_BITS), "step")
        .agg(F.collect_list((row_id % 2**PLACE_BITS).cast("int")))
        .rdd.map(lambda row: (row[0], (row[1], np.bincount(row[2]).astype(np.uint8))))
    )
    partitioned_rdd = documents_rdd.union(sample_counts_rdd).partitionBy(num_partitions)
    return partitioned_rdd.mapPartitions(
        attach_sample_counts, preservesPartitioning=True
    )


def _build_term_blocks(
    shards: RDD, weights: Sequence[np.ndarray], splits: np.ndarray
) -> RDD:
    """Build one ``TermBlock`` of initial weights per term range, keyed by block index."""

    def request_columns(record: tuple[int, DocumentShard]) -> Iterator[tuple]:
        shard_id, shard = record
        terms_by_block = np.split(shard.documents.terms, shard.block_edges[1:-1])
        for block_id, (terms, offset) in enumerate(
            zip(terms_by_block, [0, *splits.tolist()])
        ):
            yield block_id, (shard_id, terms - offset)

    def attach_requests(records: Iterable[tuple]) -> Iterator[tuple]:
        return (
            (block_id, TermBlock(*fields))
            for block_id, *fields in _opened(records, np.ndarray)
        )

    weights_rdd = shards.context.parallelize(list(enumerate(weights)), len(weights))
    partitioned_rdd = weights_rdd.union(shards.flatMap(request_columns)).partitionBy(
        len(weights)
    )
    return partitioned_rdd.mapPartitions(attach_requests, preservesPartitioning=True)


def _initial_gammas(
    spark: SparkSession, seed: int, shards: int, topics: int
) -> np.ndarray:
    """Sample one iteration's initial gamma for each shard, shared by all of its documents."""
    distributions = spark._jvm.breeze.stats.distributions
    gamma_cls = distributions.Gamma
    rand_basis_cls = distributions.RandBasis
    samplers = (
        gamma_cls(
            START_SHAPE,
            1 / START_SHAPE,
            rand_basis_cls(_create_rng(spark, seed + shard_id)),
        ).draw
        for shard_id in range(shards)
    )
    return np.array([[sampler() for _ in range(topics)] for sampler in samplers])


def _create_rng(spark: SparkSession, seed: int) -> JavaObject:
    """Create the random number generator that MLlib uses for a 64-bit seed."""
    # Py4J would pass a small scalar seed as an int, which produces a different sequence.
    seed_halves = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed_halves[0], seed_halves[1] = np.frombuffer(
        (seed % 2**64).to_bytes(8), ">i4"
    ).tolist()
    return spark._jvm.org.apache.commons.math3.random.MersenneTwister(seed_halves)


def _send_term_weights(record: tuple[int, TermBlock]) -> Iterator[tuple]:
    """Send each shard its unnormalized term probabilities and this block's normalization sums."""
    block_id, block = record
    unnormalized = np.exp(digamma(block.weights))
    topic_sums = block.weights.sum(axis=1)
    for shard_id, columns in block.asked.items():
        yield shard_id, (block_id, (unnormalized[:, columns], topic_sums))


def _e_step(step: int, starts: np.ndarray, records: Iterable[tuple]) -> Iterator[tuple]:
    """Send each block the expected counts of its terms in a shard's sampled documents."""
    for shard_id, shard, weights_by_block in _opened(records, DocumentShard):
        unnormalized, topic_sums = zip(*weights_by_block.values())
        beta = np.hstack(unnormalized) / np.exp(digamma(sum(topic_sums)))[:, None]
        sample_counts = shard.times[step]
        prior = 1 / len(beta)
        counts = shard.documents.expected_counts(
            beta, sample_counts, starts[shard_id], prior
        )
        for block_id, block_counts in enumerate(
            np.hsplit(counts, shard.block_edges[1:-1])
        ):
            yield block_id, (shard_id, block_counts)


def _m_step(rate: float, records: Iterable[tuple]) -> Iterator[tuple]:
    """Update a block's weights towards the prior plus the expected counts from all shards."""
    for block_id, block, counts_by_shard in _opened(records, TermBlock):
        target = np.full(block.weights.shape, 1 / len(block.weights))
        for shard_id, shard_counts in counts_by_shard.items():
            target[:, block.asked[shard_id]] += shard_counts
        yield block_id, block._replace(
            weights=(1 - rate) * block.weights + rate * target
        )


def _build_local_model(
    spark: SparkSession, lda: LDA, weights: np.ndarray
) -> LocalLDAModel:
    """Wrap the weights in a standard ``LocalLDAModel`` that supports inference and saving."""
    (num_topics, vocab_size), jvm = weights.shape, spark._jvm.org.apache.spark
    matrix = _py2java(
        spark.sparkContext, DenseMatrix(vocab_size, num_topics, weights.ravel())
    )
    prior = _py2java(spark.sparkContext, DenseVector([1 / num_topics] * num_topics))
    mllib_model = jvm.mllib.clustering.LocalLDAModel(
        matrix, prior, 1 / num_topics, START_SHAPE
    )
    java_model = jvm.ml.clustering.LocalLDAModel(
        lda.uid, vocab_size, mllib_model, spark._jsparkSession
    )
    model = lda._copyValues(LocalLDAModel(java_model)._resetUid(lda.uid))
    model._transfer_params_to_java()
    return model
