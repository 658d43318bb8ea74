"""Self-join documents on the Jaccard similarity of their word shingles.

Exact duplicates are collapsed into one shingle set first. Chosen Path search then connects
candidate sets into groups, and the full texts are compared exactly within each group. There are no
false positives, and each match is counted once no matter how many paths found it. No stage
materialises all the pairs in a group.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmill.llm.arrays import label_components
from lexmill.llm.chosen_path import ChosenPathConfig, find_candidate_edges
from lexmill.llm.columns import as_text, with_struct_fields
from lexmill.llm.prefix_filter import split_groups
from lexmill.llm.shingles import Shingles, intersection_sizes
from lexmill.llm.tasks import Batches, map_groups, struct_array, text_udf
from lexmill.operators.distribution import join_summary, broadcast_if_small
from lexmill.operators.graphs import cluster_members
from lexmill.sources.workspace import Store, scratch, staged

SHINGLE_WORDS = 5

# Approximate limits on sets and shingles per block. Each task compares two blocks of a group.
BLOCK_SETS = 512
BLOCK_SHINGLES = 2**18
CENTRE_SAMPLE_SIZE = 16

SUMMARY_TYPE = pa.struct(
    {"digest": pa.binary(), "shingles": pa.int64(), "sketch": pa.binary()}
)
MATCH_COUNT_SCHEMA = pa.schema(
    {"id": pa.int64(), "links": pa.int64(), "partner": pa.int64()}
)


def jaccard_join(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = SHINGLE_WORDS,
    search: ChosenPathConfig = ChosenPathConfig(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``key``, ``class_id``, ``n_links``, ``n_copies`` and ``class_size`` per input row.

    Two rows match if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``search.threshold``. ``n_links`` counts a row's matches, of which ``n_copies`` have identical
    words. A cluster is a connected component of the matches, and ``class_id`` is its smallest key.

    A text shorter than one shingle matches only its exact duplicates. Null, empty and blank texts
    are duplicates of each other, as are repeated rows. ``class_id`` is null only if every key in
    the cluster is null. Rows with duplicate keys are compared like any others, and texts are never
    truncated. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    clusters = _cluster_documents(documents, key, text, width, search, block_sets)
    id_cols = [F.col("row.key").alias(key), F.col("first.key").alias("class_id")]
    return clusters.select(*id_cols, "n_links", "n_copies", "class_size")


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = SHINGLE_WORDS,
    search: ChosenPathConfig = ChosenPathConfig(),
) -> DataFrame:
    """Keep exactly one row with the smallest key from each ``jaccard_join`` cluster, unchanged."""
    clusters = _cluster_documents(documents, key, text, width, search, BLOCK_SETS)
    canonical = clusters.filter(F.col("row") == F.col("first")).select("row")
    # Cast to the stored key's exact type so that the join reuses the dropDuplicates shuffle.
    row_id = (
        _row_identifier(key, text).cast(canonical.schema["row"].dataType).alias("row")
    )
    rows = documents.select(row_id, F.struct("*").alias("document"))
    return (
        rows.dropDuplicates(["row"])
        .join(canonical, "row", "left_semi")
        .select("document.*")
    )


def _row_identifier(key: str, text: str) -> Column:
    """Build a row ID that tolerates null or duplicate keys and sorts by key with nulls last."""
    fields = {
        "unnamed": F.isnull(key),
        "key": F.col(key),
        "hash": F.xxhash64(as_text(text)),
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()]).alias("row")


def _cluster_documents(
    documents: DataFrame,
    key: str,
    text: str,
    width: int,
    search: ChosenPathConfig,
    block_sets: int,
) -> DataFrame:
    def summarize(batch: pa.Array) -> pa.Array:
        ngrams = Shingles.of(batch, width)
        return struct_array(
            SUMMARY_TYPE, ngrams.digests(), np.diff(ngrams.edges), ngrams.sketches()
        )

    texts = documents.select(_row_identifier(key, text), as_text(text).alias("text"))
    with scratch(documents.sparkSession, "jaccard") as store:
        rows = store(
            with_struct_fields(texts, text_udf(summarize, SUMMARY_TYPE)("text")).drop(
                "text"
            )
        )
        deduplicated = rows.groupBy(*SUMMARY_TYPE.names).agg(
            F.min("row").alias("row"), F.count("*").alias("copies")
        )
        sets = store(deduplicated.withColumn("id", F.monotonically_increasing_id()))

        candidates = store(find_candidate_edges(sets, search, store))
        groups = cluster_members(candidates, store).toDF("id", "group")
        members = store(sets.drop("digest", "sketch").join(groups, "id"))
        verifier = _ExactVerifier(width, search.threshold, block_sets)
        matches = store(verifier.tally(members, candidates, texts, store))

        edges = matches.select("id", "partner").toDF("src", "dst").distinct()
        components = cluster_members(edges, store).toDF("id", "class")
        counts = components.join(
            matches.groupBy("id").agg(F.sum("links").alias("links")), "id"
        )
        labelled = sets.join(counts, "id", "left").withColumn(
            "class", F.coalesce("class", "id")
        )
        clusters = labelled.groupBy("class").agg(
            F.min("row").alias("first"), F.sum("copies").alias("class_size")
        )
        n_copies = F.col("copies") - 1
        set_stats = join_summary(labelled, clusters, ["class"]).select(
            "digest",
            "first",
            "class_size",
            n_copies.alias("n_copies"),
            (n_copies + F.zeroifnull("links")).alias("n_links"),
        )
        return staged(
            join_summary(rows.select("row", "digest"), set_stats, ["digest"]), "classes"
        )


class _ExactVerifier:
    """Verify the candidates in each group using exact Jaccard similarity.

    Each group is partitioned into blocks, so every pair of sets belongs to one block pair. Three
    optimisations keep the work linear in common cases:

    - Long chains of texts, each similar to the next: a set is sent only to the block pairs that
      contain one of its candidates.
    - Many slight variants of one text: the core of a large group (sets so close to its centroid
      that any two must match) is counted rather than compared.
    - Many texts that only share a template: if the non-core ("rim") sets exceed one block, the
      prefix filter splits the group first.
    """

    def __init__(self, width: int, threshold: float, block_sets: int):
        self._width, self._block_sets = width, block_sets
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._sets = text_udf(partial(_shingle_sets, width), pa.list_(pa.int64()))

    def tally(
        self, members: DataFrame, candidates: DataFrame, texts: DataFrame, store: Store
    ) -> DataFrame:
        """Return rows of set ``id``, partial match count ``links`` and same-cluster ``partner``."""
        member_keys = broadcast_if_small(members.select("row", "id", "group"))
        texts = store(texts.join(member_keys, "row").drop("row").dropDuplicates(["id"]))
        core_ids = self._cores(texts).withColumn("core", F.lit(True))
        members = store(
            members.drop("row").join(core_ids, "id", "left").fillna({"core": False})
        )
        members = self._split_crowds(members, texts, store)

        is_core = F.col("core")
        weight = F.greatest(
            F.col("shingles") / BLOCK_SHINGLES, F.lit(1 / self._block_sets)
        )
        group_stats = members.groupBy("group").agg(
            *[
                F.ceil(
                    F.sum(F.when(cond, F.least(weight, F.lit(0.5))).otherwise(0))
                ).alias(name)
                for name, cond in (("rim_blocks", ~is_core), ("core_blocks", is_core))
            ],
            F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
            F.min(F.when(is_core, F.col("id"))).alias("core_anchor"),
        )
        enriched = join_summary(members, store(group_stats), ["group"])
        core_matches = enriched.filter(is_core).select(
            "id", F.col("core_copies") - F.col("copies"), "core_anchor"
        )
        assigned = _assign_block_pairs(enriched, candidates).join(
            texts.drop("group"), "id"
        )
        compare = partial(_compare_blocks, self._width, self._threshold)
        verified = map_groups(
            assigned, ["group", "low", "high"], "id", compare, MATCH_COUNT_SCHEMA
        )
        return verified.union(core_matches)

    def _split_crowds(
        self, members: DataFrame, texts: DataFrame, store: Store
    ) -> DataFrame:
        rim_sizes = (
            members.filter(~F.col("core"))
            .groupBy("group")
            .agg(F.count("*").alias("rim"))
        )
        oversized = store(rim_sizes.filter(F.col("rim") > self._block_sets))
        if oversized.isEmpty():
            return members
        oversized = broadcast_if_small(oversized)
        sets = (
            join_summary(texts, oversized, ["group"])
            .dropna()
            .withColumn("elements", self._sets("text"))
        )
        regrouped = members.drop("group").join(
            split_groups(sets, self._threshold, store), "id"
        )
        unsplit = (
            join_summary(members, oversized, ["group"])
            .filter(F.isnull("rim"))
            .drop("rim")
        )
        return store(unsplit.unionByName(regrouped))

    def _cores(self, texts: DataFrame) -> DataFrame:
        """Return the ``id`` of each core set in groups larger than one block.

        Given a centroid of c shingles, two sets with m missing and e extra shingles in total have
        an intersection of at least c - m and a union of at most c + e. Each set may use half of the
        deviation the threshold allows. The bound holds for any centroid, so estimating it by
        majority vote over a sample affects only performance.
        """
        sizes = texts.groupBy("group").count().filter(F.col("count") > self._block_sets)
        large_groups = join_summary(texts, sizes, ["group"]).dropna()
        sample = large_groups.filter(
            F.pmod(F.xxhash64("id"), F.col("count")) < CENTRE_SAMPLE_SIZE
        )
        centroids = (
            sample.withColumn("voters", F.count("*").over(Window.partitionBy("group")))
            .select(
                "group", "voters", F.explode_outer(self._sets("text")).alias("shingle")
            )
            .groupBy("group", "voters", "shingle")
            .count()
            .filter(2 * F.col("count") > F.col("voters"))
            .groupBy("group")
            .agg(F.collect_list("shingle").alias("centre"))
        )
        with_centroids = join_summary(texts, centroids, ["group"]).dropna()
        n_set = F.array_size("own").cast("bigint")
        n_centroid = F.array_size("centre").cast("bigint")
        n_shared = F.array_size(F.array_intersect("own", "centre"))
        numerator, denominator = self._threshold.as_integer_ratio()
        deviation = denominator * (n_centroid - n_shared) + numerator * (
            n_set - n_shared
        )
        shingled = with_struct_fields(
            with_centroids, F.struct(self._sets("text").alias("own"))
        )
        return shingled.filter(
            2 * deviation <= (denominator - numerator) * n_centroid
        ).select("id")


def _assign_block_pairs(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Replicate each set to every block pair (``low``, ``high``) that needs it.

    Sets found similar in a bucket form a star of candidate edges, so each set is paired with the
    blocks in its stars. Non-core blocks are numbered first, and two core blocks are never paired.
    """
    is_core = F.col("core")
    rim_blocks = F.col("rim_blocks")
    id_hash = F.xxhash64("id")
    core_block = F.when(is_core, rim_blocks + F.pmod(id_hash, F.col("core_blocks")))
    block = core_block.otherwise(F.pmod(id_hash, rim_blocks))
    assigned = members.filter(rim_blocks > 0).withColumn("block", block)

    endpoints = F.explode(F.array("src", "dst")).alias("id")
    stars = candidates.select(F.col("dst").alias("star"), endpoints).distinct()
    probes = assigned.filter(rim_blocks + F.col("core_blocks") > 1).join(stars, "id")
    core_key = F.explode(
        F.when(is_core, F.lit([False])).otherwise(F.lit([False, True]))
    )
    targets = probes.select(
        "group", "star", F.col("block").alias("other"), core_key.alias("core")
    )

    cols = ["group", "block", "id", "copies"]
    star_pairs = probes.join(targets.distinct(), ["group", "star", "core"]).select(
        *cols, "other"
    )
    self_pairs = assigned.filter(~is_core).select(*cols, F.col("block").alias("other"))
    pair_cols = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    return star_pairs.union(self_pairs).distinct().withColumns(pair_cols).drop("other")


def _shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    sets = [hashes.view(np.int64) for hashes in Shingles.of(texts, width).sets()]
    return pa.array(sets, pa.list_(pa.int64()))


def _compare_blocks(
    width: int, threshold: Fraction, batch: pa.RecordBatch, edges: np.ndarray
) -> Batches:
    ids, copies, blocks, low, high = (
        batch[name].to_numpy() for name in ("id", "copies", "block", "low", "high")
    )
    counts = np.zeros(len(batch), np.int64)
    partners = ids.copy()
    for rows in (slice(start, end) for start, end in pairwise(edges)):
        left, right = (
            np.flatnonzero(blocks[rows] == side[rows]) for side in (low, high)
        )
        sets = Shingles.of(batch["text"][rows], width).sets()
        sizes = np.array([len(s) for s in sets])
        n_shared = intersection_sizes(sets, left, right)
        n_union = sizes[left, None] + sizes[right] - n_shared
        is_match = n_shared * threshold.denominator >= n_union * threshold.numerator
        is_match &= left[:, None] != right
        counts[rows][left] = is_match @ copies[rows][right]
        counts[rows][right] = copies[rows][left] @ is_match
        left_idx, right_idx = np.nonzero(is_match)
        partners[rows] = ids[rows][
            label_components(len(sets), left[left_idx], right[right_idx])
        ]
    yield pa.record_batch([ids, counts, partners], MATCH_COUNT_SCHEMA).filter(
        pa.array(counts > 0)
    )
