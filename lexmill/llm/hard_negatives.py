"""Mine hard negatives for contrastive training: rows with other labels that score near a positive.

Every anchor is scored exactly against every row using the ``four_russians`` lookup tables. Anchors
are randomly partitioned into bounded blocks and rows into bounded shards, so frequent labels or
vectors cause no skew. Each tile (one block paired with one shard) emits only its top-k rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmill.llm.columns import copied, floor_divide
from lexmill.llm.four_russians import PlaneLayout, SubsetSums
from lexmill.llm.tasks import list_udf, map_cogroups
from lexmill.sources.workspace import scratch, staged

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# Negative score range, in percent of the positive's score. Rows above it are likely mislabelled.
BAND = (50, 95)

# Approximate limits on the row count and packed vector bytes for each side of a tile.
TILE_ROWS = 2**16
TILE_BYTES = 16 * 2**20
# Anchor and candidate batch sizes for scoring within a tile.
STEP_ANCHORS = 64
STEP_ROWS = 4096

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


def quantize(vector: Column | str, scale: float = SCALE) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null or non-finite."""
    values = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    all_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: float = SCALE,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    band: tuple[int, int] = BAND,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (anchor, positive, hard negative) triplets.

    A row's score is the inner product of its quantized vector with the anchor's. Rows are ranked
    by descending score, then by ascending key. An anchor's positives are the top ``positives``
    other rows with the same label. Each positive's negatives are the top ``negatives`` rows with a
    different label that score within ``band``, a percentage range of the positive's score. Output
    columns are ``anchor_id``, ``positive_id``, ``rank`` (one-based), ``negative_id``,
    ``positive_score`` and ``negative_score``. Unrelated input columns are ignored, whatever their names.

    Rows with a null key, label or vector, or a null or non-finite component, are excluded. Shorter
    and empty vectors are zero-padded. Duplicate rows are kept and count as positives for each
    other. Empty input produces empty output. Raises ``ValueError`` if components are large enough
    that a score could overflow int64.
    """
    if positives < 1 or negatives < 1:
        raise ValueError("ask for at least one positive and one negative")
    columns = [F.col(key), F.col(label), is_anchor, quantize(vector, scale)]
    projected = rows.select(*columns).toDF("key", "label", "is_anchor", "vector")
    valid_rows = projected.dropna(subset=["key", "label", "vector"])
    tiling = _Tiling.plan(valid_rows, max(100, *map(abs, band)), tile_rows)
    planes = list_udf(tiling.layout.pack, pa.binary())("vector")
    packed = valid_rows.withColumns(
        {"planes": planes, "serial": F.monotonically_increasing_id()}
    )

    with scratch(rows.sparkSession, "negatives") as store:
        candidates = store(packed.drop("vector"))
        anchors = candidates.filter("is_anchor").withColumnRenamed("serial", "anchor")
        unbounded = anchors.withColumns(
            {"lows": F.lit([-HIGHEST]), "highs": F.lit([HIGHEST])}
        )
        top_positives = tiling.best(unbounded, candidates, positives, same_label=True)
        positive_list = F.sort_array(
            F.collect_list(F.struct("rank", "key", "score"))
        ).alias("positives")
        with_positives = store(
            anchors.join(top_positives.groupBy("anchor").agg(positive_list), "anchor")
        )

        bounds = {
            "lows": F.transform(
                "positives.score", lambda s: -floor_divide(-band[0] * s, 100)
            ),
            "highs": F.transform(
                "positives.score", lambda s: floor_divide(band[1] * s, 100)
            ),
        }
        top_negatives = tiling.best(
            with_positives.withColumns(bounds), candidates, negatives, same_label=False
        )
        anchor_lookup = with_positives.select(
            "anchor", F.col("key").alias("anchor_id"), "positives"
        )
        positive = F.get("positives", F.col("band"))
        triplets = top_negatives.join(anchor_lookup, "anchor").select(
            "anchor_id",
            positive["key"].alias("positive_id"),
            "rank",
            F.col("key").alias("negative_id"),
            positive["score"].alias("positive_score"),
            F.col("score").alias("negative_score"),
        )
        return staged(triplets, "hard-negatives")


@dataclass(frozen=True)
class _Tiling:
    """Partitioning plan: the vector layout and counts of anchor ``blocks`` and row ``shards``."""

    layout: PlaneLayout
    blocks: int
    shards: int

    @classmethod
    def plan(cls, rows: DataFrame, factor: int, tile_rows: int) -> "_Tiling":
        """Choose tile sizes and validate that ``factor`` times any score fits in int64."""
        stat_exprs = [F.max(F.size("vector")), F.min(F.array_min("vector"))]
        stat_exprs.append(F.max(F.array_max("vector")))
        stats = rows.agg(
            F.count("*"), F.count_if("is_anchor"), *map(F.zeroifnull, stat_exprs)
        )
        num_rows, num_anchors, dimensions, min_value, max_value = stats.first()
        magnitude = max(-min_value, max_value)
        if 2 * factor * dimensions * magnitude**2 > HIGHEST:
            raise ValueError(
                f"components of {magnitude} overflow the scores: lower the scale"
            )

        layout = PlaneLayout.holding(dimensions, magnitude)
        tile_size = min(tile_rows, math.ceil(TILE_BYTES / layout.size))
        num_blocks = max(math.ceil(num_anchors / tile_size), 1)
        # Each shard emits its own top-k rows, so use only as many as size and parallelism require.
        cores = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            layout,
            num_blocks,
            max(math.ceil(num_rows / tile_size), math.ceil(cores / num_blocks)),
        )

    def best(
        self, anchors: DataFrame, rows: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        """Return ``key``, ``score`` and ``rank`` of the top ``k`` rows per ``anchor`` and ``band``.

        An anchor's score bands are bounded by its ``lows`` and ``highs`` and indexed from 0.
        """
        block = F.pmod(F.xxhash64("anchor"), self.blocks).alias("block")
        shard = F.pmod(F.xxhash64("serial"), self.shards).alias("shard")
        queries = anchors.select("anchor", "label", "planes", "lows", "highs", block)
        candidates = rows.select("serial", "key", "label", "planes", shard)
        query_replicas = copied(queries, "shard", self.shards)
        candidate_replicas = copied(candidates, "block", self.blocks)
        schema = StructType.fromDDL("anchor bigint, band int, score bigint").add(
            rows.schema["key"]
        )
        search = partial(_search_tile, self.layout, k, same_label)
        matches = map_cogroups(
            query_replicas, candidate_replicas, ["block", "shard"], search, schema
        )
        rank_window = Window.partitionBy("anchor", "band").orderBy(
            F.desc("score"), "key"
        )
        return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )


def _search_tile(
    layout: PlaneLayout,
    k: int,
    same_label: bool,
    anchors: pa.RecordBatch,
    rows: pa.RecordBatch,
) -> list:
    anchors = anchors.sort_by("label")
    rows = rows.sort_by("key")
    labels = pc.unique(anchors["label"])
    row_labels = pc.index_in(rows["label"], labels).fill_null(-1).to_numpy()
    planes = layout.planes(rows["planes"])
    row_ids = rows["serial"].to_numpy()

    def iter_scores(
        anchor_batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        tables = SubsetSums(layout.unpack(layout.planes(anchor_batch["planes"])))
        anchor_labels = pc.index_in(anchor_batch["label"], labels).to_numpy()
        # Anchors are sorted by label, so the search for positives can skip most rows.
        candidate_indices = np.flatnonzero(
            np.isin(row_labels, anchor_labels) | (not same_label)
        )
        for start in range(0, len(candidate_indices), STEP_ROWS):
            indices = candidate_indices[start : start + STEP_ROWS]
            is_eligible = (anchor_labels[:, None] == row_labels[indices]) == same_label
            is_eligible &= (
                anchor_batch["anchor"].to_numpy()[:, None] != row_ids[indices]
            )
            yield indices, np.where(
                is_eligible, tables.inner_products(planes[indices]), LOWEST
            )

    results = []
    for start in range(0, len(anchors), STEP_ANCHORS):
        anchor_batch = anchors[start : start + STEP_ANCHORS]
        anchor_indices = anchor_batch["lows"].value_parent_indices().to_numpy()
        lows, highs = (
            anchor_batch[name].flatten().to_numpy() for name in ("lows", "highs")
        )
        scores, indices = _top_k_per_band(
            iter_scores(anchor_batch), anchor_indices, lows, highs, k
        )
        bands, ranks = np.nonzero(scores > LOWEST)
        band_numbers = bands - np.searchsorted(anchor_indices, anchor_indices[bands])
        anchor_ids = anchor_batch["anchor"].to_numpy()[anchor_indices[bands]]
        results.append(
            (anchor_ids, band_numbers, scores[bands, ranks], indices[bands, ranks])
        )
    *columns, indices = map(np.concatenate, zip(*results))
    return [*columns, rows["key"].take(indices)]


def _top_k_per_band(
    score_batches: Iterator[tuple[np.ndarray, np.ndarray]],
    anchor_indices: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each band's top ``k`` scores and their row indices; ``LOWEST`` marks an empty slot.

    Batches hold ascending row indices and each anchor's scores for them. Ties go to earlier rows.
    """
    top_scores = np.full((len(anchor_indices), k), LOWEST)
    top_indices = np.zeros((len(anchor_indices), k), np.int64)
    for indices, scores in score_batches:
        for band, anchor_index in enumerate(anchor_indices):
            anchor_scores = scores[anchor_index]
            min_score = max(lows[band], top_scores[band, -1] + 1)
            candidates = np.flatnonzero(
                (anchor_scores >= min_score) & (anchor_scores <= highs[band])
            )
            if len(candidates):
                merged_scores = np.append(top_scores[band], anchor_scores[candidates])
                top_k = np.argsort(~merged_scores, kind="stable")[:k]
                top_indices[band] = np.append(top_indices[band], indices[candidates])[
                    top_k
                ]
                top_scores[band] = merged_scores[top_k]
    return top_scores, top_indices
