"""Three strategies for finding items that co-occur in groups, without a self-join.

``generate_tiled_pairs`` lists every co-occurrence, ``count_shared_groups`` counts them per pair,
and ``find_frequent_pairs`` returns only the pairs above a threshold.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmill.functions.arrays import (
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    find_run_offsets,
)
from lexmill.operators.distribution import join_summary, full_parallelism, ship_library
from lexmill.sources.workspace import checkpointed

TILE_ITEMS = 256
# The number of co-occurrences a task aggregates per chunk, and the size of a shard's id2 range.
COMBINED_MEETINGS = 2_000_000
SHARD_IDS = 2**16
# Target number of co-occurrences per tile pair, which determines a work's tile count.
TILE_MEETINGS = 2_000_000
# Maximum number of multi-tile works to broadcast; a larger table is shuffled instead.
BROADCAST_WORKS = 50_000
PAIRS_PER_BATCH = 2**16


def pair_sort_key(item: str) -> Column:
    """Return the ascending sort key that orders the items of a pair in ``generate_tiled_pairs``."""
    return F.struct(_hash_item(item).alias("hash"), F.col(item).alias("item"))


def _hash_item(item: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(item), 33)


def generate_tiled_pairs(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Generate each item pair once per group, with its two items ordered by ``pair_sort_key``.

    ``members`` has one row per group and ``item``. Its other columns are returned for both items,
    suffixed 1 and 2. Each group is split into tiles of about ``TILE_ITEMS`` items, with one row per
    tile pair, so pair generation for a large group is distributed across the cluster.
    """
    extra_cols = [
        column for column in members.columns if column not in (*group_cols, "item")
    ]
    tile_counts = members.groupBy(*group_cols).agg(
        F.ceil(F.count("item") / TILE_ITEMS).alias("_tiles")
    )
    # Tiles are ranges of item hashes, so any two items have the same order in every group.
    item_hash = _hash_item("item")
    tiles = (
        join_summary(members, tile_counts.filter(F.col("_tiles") > 1), group_cols)
        .fillna({"_tiles": 1})
        .groupBy(
            *group_cols,
            "_tiles",
            F.shiftright(item_hash * F.col("_tiles"), 31).alias("_tile"),
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct(item_hash, "item", *extra_cols))
            ).alias("_items")
        )
    )
    tile_pairs = (
        tiles.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
        .withColumn("_meeting", F.sort_array(F.array("_tile", "_other")))
        .repartition(full_parallelism(members.sparkSession), *group_cols, "_meeting")
        .groupBy(*group_cols, "_meeting")
        .agg(F.sort_array(F.collect_list("_items")).alias("_sides"))
    )
    left = F.get("_sides", 0)
    right = F.get("_sides", 1)
    is_same_tile = F.get("_meeting", 0) == F.get("_meeting", 1)
    paired_items = F.when(
        is_same_tile, F.slice(left, F.col("_place") + 2, F.size(left))
    ).otherwise(right)
    pair_cols = [
        F.col(f"_member{side}")[name].alias(f"{name}{side}")
        for side in (1, 2)
        for name in ("item", *extra_cols)
    ]
    return (
        tile_pairs.select("*", F.posexplode(left).alias("_place", "_member1"))
        .select(*group_cols, "_member1", F.explode(paired_items).alias("_member2"))
        .select(*group_cols, *pair_cols)
    )


def count_shared_groups(groups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the groups ``n`` shared by each co-occurring item pair of a work, in both directions.

    ``groups`` is a materialized table with one row per group: its work and its distinct ``items``.

    Item pairs are never shuffled. A work's items are hashed into tiles, and each group's item lists
    are partitioned by tile pair, so a single task counts all co-occurrences of a tile pair. Larger
    works get more tiles, which bounds the pairs a task holds in memory; most works need only one.
    """
    chunk_size = COMBINED_MEETINGS
    batch_rows = PAIRS_PER_BATCH
    num_tiles = F.ceil(F.sqrt(F.sum(F.size("items") ** 2) / TILE_MEETINGS))
    tile_counts = checkpointed(
        groups.groupBy(*by).agg(num_tiles.alias("_tiles")).filter(F.col("_tiles") > 1)
    )
    # Without the hint, Spark shuffles all groups before it detects that this table is small.
    if by and tile_counts.count() <= BROADCAST_WORKS:
        tile_counts = F.broadcast(tile_counts)

    def get_tile_id(item: Column) -> Column:
        return F.pmod(F.xxhash64(item), F.coalesce("_tiles", F.lit(1)))

    def build_tile(tile_id: Column) -> Column:
        tile_items = F.filter("items", lambda item: get_tile_id(item) == tile_id)
        return F.struct(tile_id.alias("tile"), tile_items.alias("items"))

    tiles = F.transform(
        F.sort_array(F.array_distinct(F.transform("items", get_tile_id))), build_tile
    )
    remaining_tiles = F.slice("_parts", F.col("_place") + 1, F.size("_parts"))
    is_cross_tile = F.col("_own.tile") != F.col("_other.tile")
    tile_pairs = (
        join_summary(groups.filter(F.size("items") > 1), tile_counts, by)
        .select(*by, tiles.alias("_parts"))
        .select("*", F.posexplode("_parts").alias("_place", "_own"))
        .select(*by, "_own", F.explode(remaining_tiles).alias("_other"))
        .select(
            *by,
            F.col("_own.tile").alias("_tile1"),
            F.col("_other.tile").alias("_tile2"),
            F.col("_own.items").alias("_items1"),
            F.when(is_cross_tile, F.col("_other.items")).alias("_items2"),
        )
    )

    def count_pairs(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        *work_key, tile1, tile2 = key
        items, codes, n = _count_cooccurrences(batches, tile1 == tile2, chunk_size)
        for start in range(0, len(n), batch_rows):
            batch_codes, batch_counts = (
                codes[start : start + batch_rows],
                n[start : start + batch_rows],
            )
            columns = [pa.repeat(value, len(batch_codes)) for value in work_key]
            columns += [
                items.take(batch_codes >> 32),
                items.take(batch_codes & 0xFFFFFFFF),
                batch_counts,
            ]
            yield pa.record_batch(columns, [*by, "item1", "item2", "n"])

    ship_library(groups.sparkSession)
    item_type = groups.schema["items"].dataType.elementType
    keys = [*by, "_tile1", "_tile2"]
    schema = StructType([groups.schema[name] for name in by])
    schema = schema.add("item1", item_type).add("item2", item_type).add("n", "long")
    partitioned = tile_pairs.repartition(full_parallelism(groups.sparkSession), *keys)
    return partitioned.groupBy(*keys).applyInArrow(count_pairs, schema)


def _count_cooccurrences(
    batches: Iterator[pa.RecordBatch], is_same_tile: bool, chunk_size: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a tile pair's distinct items, sorted pair codes and co-occurrence counts.

    A pair code packs two item indices into its upper and lower 32 bits.
    """
    items, codes, n = None, np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        item_lists = (
            [batch["_items1"]] if is_same_tile else [batch["_items1"], batch["_items2"]]
        )
        flat_items = [side.flatten() for side in item_lists]
        items = pc.unique(
            pa.concat_arrays(flat_items if items is None else [items, *flat_items])
        )
        ids = [
            pc.index_in(side, items).to_numpy().astype(np.int64) for side in flat_items
        ]
        lengths = [
            side.value_lengths().to_numpy().astype(np.int64) for side in item_lists
        ]
        starts = np.repeat(lengths_to_offsets(lengths[-1])[:-1], lengths[0])
        fanout = np.repeat(lengths[-1], lengths[0])
        for chunk in chunk_slices(fanout, chunk_size):
            left = np.repeat(ids[0][chunk], fanout[chunk])
            right = ids[-1][concat_ranges(starts[chunk], fanout[chunk])]
            new_codes = left << 32 | right
            new_codes = (
                new_codes[left != right]
                if is_same_tile
                else np.concatenate([new_codes, right << 32 | left])
            )
            codes, n = _merge_pair_counts(
                codes, n, *np.unique(new_codes, return_counts=True)
            )
    return items, codes, n


def _merge_pair_counts(
    codes: np.ndarray, n: np.ndarray, new_codes: np.ndarray, new_n: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if not len(codes):
        return new_codes, new_n
    codes = np.concatenate([codes, new_codes])
    n = np.concatenate([n, new_n])
    order = np.argsort(codes, kind="stable")
    starts = find_run_offsets(codes[order])[:-1]
    return codes[order[starts]], np.add.reduceat(n[order], starts)


def find_frequent_pairs(groups: DataFrame, share: float, ratio: float) -> DataFrame:
    """Find pairs ``id1`` < ``id2`` whose count ``n`` exceeds ``share`` of the groups of ``id1``.

    ``groups`` has one row per group, with its item ``ids`` in ascending order and a parallel array
    of ``frequencies``: the number of groups containing each item. A pair is pruned before any
    shuffle if ``id1`` is less than ``ratio`` times as frequent as ``id2``.

    Tasks pre-aggregate co-occurrences and emit them as stripes: one ``id1`` with its counts for one
    shard of ``id2`` values. All partial counts of a pair therefore land in the same partition at
    any data size, and the threshold is applied there, directly after the only shuffle.
    """
    shard_size = SHARD_IDS
    chunk_size = COMBINED_MEETINGS

    def build_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["ids"].value_lengths().to_numpy()
            ids, first_positions, item_indices = np.unique(
                batch["ids"].flatten(), True, True
            )
            frequencies = batch["frequencies"].flatten().to_numpy()[first_positions]
            # ``item_indices`` concatenates all groups. Pair each item with later ones in its group.
            next_positions = np.arange(1, len(item_indices) + 1)
            fanout = (
                np.repeat(lengths_to_offsets(lengths)[1:], lengths) - next_positions
            )
            for chunk in chunk_slices(fanout, chunk_size):
                left = np.repeat(item_indices[chunk], fanout[chunk])
                right = item_indices[
                    concat_ranges(next_positions[chunk], fanout[chunk])
                ]
                is_candidate = frequencies[left] >= ratio * frequencies[right]
                codes, n = np.unique(
                    (left * len(ids) + right)[is_candidate], return_counts=True
                )
                left, right = np.divmod(codes, len(ids))
                shards = ids[right] // shard_size
                starts = np.flatnonzero(
                    np.diff(left, prepend=-1) | np.diff(shards, prepend=-1)
                )
                offsets, stripe_items = np.append(starts, len(n)), left[starts]
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, values)
                    for values in (ids[right], n)
                ]
                columns = [
                    ids[stripe_items],
                    frequencies[stripe_items],
                    shards[starts],
                    *list_arrays,
                ]
                yield pa.record_batch(
                    columns, ["id1", "frequency", "shard", "id2", "n"]
                )

    ship_library(groups.sparkSession)
    schema = (
        "id1 bigint, frequency bigint, shard bigint, id2 array<bigint>, n array<bigint>"
    )
    return (
        groups.select("ids", "frequencies")
        .mapInArrow(build_stripes, schema)
        .repartition(full_parallelism(groups.sparkSession), "id1", "shard")
        .select(
            "id1", "frequency", "shard", "n", F.posexplode("id2").alias("_place", "id2")
        )
        .groupBy("id1", "frequency", "shard", "id2")
        .agg(F.sum(F.get("n", F.col("_place"))).alias("n"))
        .filter(F.col("n") > F.floor(F.col("frequency") * share))
        .select("id1", "id2", "n")
    )
