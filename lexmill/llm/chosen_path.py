"""Chosen Path set similarity join over MinHash sketches (Christiani, Pagh and Sivertsen, "Scalable
and Robust Set Similarity Join", 2018).

Each run starts with all sets in one bucket. A bucket samples 1 / threshold sketch positions on
average and, for each position, partitions its sets by the token at that position. A similar pair is
therefore expected to share one child bucket, while dissimilar pairs are separated. Once a bucket is
small enough, it is searched by brute force. Runs are repeated until the target recall is reached.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.llm.arrays import label_components
from lexmill.llm.shingles import SKETCH_TOKEN_DTYPE, SKETCH_TOKENS
from lexmill.llm.tasks import Batches, map_groups
from lexmill.llm.words import string_bytes
from lexmill.operators.distribution import join_summary
from lexmill.sources.workspace import Store

# Count bucket sizes after every second split, as a single 16-bit token is not selective enough.
SPLITS_PER_PASS = 2
SAMPLED_PAIRS = 2

EDGE_SCHEMA = pa.schema({"src": pa.int64(), "dst": pa.int64()})


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the Chosen Path similarity join.

    A pair with Jaccard similarity exactly ``threshold`` is found with probability at least
    ``recall``, even if its buckets exceed ``bucket_limit`` sets in all ``passes``. The false
    negative rate is much lower for more similar pairs and for pairs whose buckets shrink earlier.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_limit: int = 256
    passes: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.passes > 0):
            raise ValueError(
                "expected 0 < threshold <= 1, 0 < recall < 1 and at least one pass"
            )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum matching tokens for a candidate pair; uses 0.1% of the false negative budget."""
        cdf = np.cumsum(self._agreement_odds())
        return max(int(np.searchsorted(cdf, (1 - self.recall) / 1000)), 1)

    @cached_property
    def runs(self) -> int:
        """Number of runs needed to reach the target recall."""
        if self.recall_of(math.inf) <= self.recall:
            raise ValueError(
                "the sketches are too short for this recall at so low a threshold"
            )
        num_runs = 1
        while self.recall_of(num_runs) < self.recall:
            num_runs += 1
        return num_runs

    def recall_of(self, num_runs: float) -> float:
        """Return the probability that a threshold pair shares a full-depth path in some run."""
        match_rate = np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS
        extra_sample_prob, base_samples = math.modf(1 / self.threshold)
        survival_prob = np.ones_like(match_rate)
        # The root's random draw is shared by all pairs, so do not rely on its extra sample.
        for extra_prob in [
            *[extra_sample_prob] * (SPLITS_PER_PASS * self.passes - 1),
            0,
        ]:
            child_prob = match_rate * survival_prob
            survival_prob = 1 - (1 - child_prob) ** base_samples * (
                1 - extra_prob * child_prob
            )
        detection_prob = self._agreement_odds() * (1 - (1 - survival_prob) ** num_runs)
        return float(detection_prob[self.least_agreement :].sum())

    def _agreement_odds(self) -> np.ndarray:
        n, p = SKETCH_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


def find_candidate_edges(
    df: DataFrame, config: ChosenPathConfig, store: Store
) -> DataFrame:
    """Return ``src``, ``dst`` edges between similar sets in a DataFrame of ``id`` and ``sketch``.

    A bucket emits at most one edge per member: each connected component becomes a star with its
    minimum id as ``dst``. Sampling cannot split a large bucket of mostly similar sets, so all its
    members are connected and left for exact verification. The same applies to a bucket that is
    still large after the last pass. All runs share the same passes; no task loads a large bucket.
    """
    root_buckets = F.explode(F.sequence(F.lit(1), F.lit(config.runs)))
    sketches = df.select("id", "sketch")
    # The first split leaves most sets in singleton buckets. Drop those before shuffling sketches.
    paths = _split(sketches.withColumn("bucket", root_buckets), config).drop("sketch")
    with_counts = join_summary(
        paths, paths.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    members = with_counts.dropna().drop("count").join(sketches, "id")

    leaves = []
    for passes_left in reversed(range(config.passes)):
        buckets = _summarize_buckets(members, config, may_split=passes_left > 0)
        bucketed = store(join_summary(members, buckets, ["bucket"]).dropna())
        leaves.append(bucketed.filter(~F.col("split")))
        if bucketed.filter("split").isEmpty():
            break
        members = _split(bucketed.filter("split"), config)

    leaf_members = reduce(DataFrame.unionByName, leaves)
    small_buckets = leaf_members.filter("small").select("bucket", "id", "sketch")
    compare = partial(_brute_force, config.least_agreement)
    star_edges = leaf_members.filter(~F.col("small")).select("id", "anchor")
    return (
        map_groups(small_buckets, ["bucket"], "id", compare, EDGE_SCHEMA)
        .union(star_edges)
        .distinct()
    )


def _sketch_token_at(sketch: Column, position: Column) -> Column:
    return sketch.substr(
        position * SKETCH_TOKEN_DTYPE.itemsize + 1, F.lit(SKETCH_TOKEN_DTYPE.itemsize)
    )


def _split(members: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Assign each set to child buckets. The bucket id determines which positions are sampled."""

    def hash_mod(salt: Column, modulus: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(config.seed), "bucket", salt), modulus).cast(
            "int"
        )

    extra_sample_prob, base_samples = math.modf(1 / config.threshold)
    num_samples = int(base_samples) + (
        hash_mod(F.lit(0), 2**30) < extra_sample_prob * 2**30
    ).cast("int")
    token = _sketch_token_at(F.col("sketch"), hash_mod(F.col("sample"), SKETCH_TOKENS))
    child_bucket = F.xxhash64("bucket", "sample", token).alias("bucket")
    for _ in range(SPLITS_PER_PASS):
        sampled = members.withColumn(
            "sample", F.explode(F.sequence(F.lit(1), num_samples))
        )
        members = sampled.select("id", "sketch", child_bucket)
    return members


def _summarize_buckets(
    members: DataFrame, config: ChosenPathConfig, may_split: bool
) -> DataFrame:
    """Return each non-singleton ``bucket`` with its ``anchor`` and ``small``/``split`` flags."""

    def count_matches(pair: Column) -> Column:
        positions = F.sequence(F.lit(0), F.lit(SKETCH_TOKENS - 1))
        return F.array_size(
            F.filter(
                positions,
                lambda i: _sketch_token_at(pair[0], i) == _sketch_token_at(pair[1], i),
            )
        )

    sort_keys = [
        F.xxhash64("sketch", "bucket", F.lit(salt)) for salt in range(SAMPLED_PAIRS)
    ]
    pairs = [
        F.array(F.min_by("sketch", key), F.max_by("sketch", key)) for key in sort_keys
    ]
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("id").alias("anchor"),
        F.array(*pairs).alias("pairs"),
    )
    is_small = F.col("size") <= config.bucket_limit
    has_dissimilar_pair = F.exists(
        "pairs", lambda pair: count_matches(pair) < config.threshold * SKETCH_TOKENS
    )
    should_split = F.lit(may_split) & ~is_small & has_dissimilar_pair
    non_singletons = buckets.filter(F.col("size") > 1)
    return non_singletons.select(
        "bucket", "anchor", is_small.alias("small"), should_split.alias("split")
    )


def _brute_force(
    least_agreement: int, batch: pa.RecordBatch, edges: np.ndarray
) -> Batches:
    """Compare all pairs of sketches within each bucket, in order of increasing row distance."""
    data, offsets = string_bytes(batch["sketch"])
    sketches = (
        data[offsets[0] : offsets[-1]].view(SKETCH_TOKEN_DTYPE).reshape(len(batch), -1)
    )
    rows = np.arange(len(batch))
    bucket_ends = np.repeat(edges[1:], np.diff(edges))
    left, right = [rows[:0]], [rows[:0]]
    for distance in range(1, np.diff(edges).max()):
        rows = rows[rows + distance < bucket_ends[rows]]
        match_counts = (sketches[rows] == sketches[rows + distance]).sum(
            axis=1, dtype=np.uint8
        )
        left.append(rows[match_counts >= least_agreement])
        right.append(left[-1] + distance)
    ids = batch["id"].to_numpy()
    roots = ids[
        label_components(len(batch), np.concatenate(left), np.concatenate(right))
    ]
    yield pa.record_batch([ids[ids != roots], roots[ids != roots]], EDGE_SCHEMA)
