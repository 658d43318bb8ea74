"""Incremental indexes that support document upserts and deletes through named loads.

Each load is written as a segment, a small standalone index, so its cost scales with the load rather
than the corpus. A segment also stores tombstones that hide overridden documents in older segments.
Segments of similar size are compacted from their stored tables, without rereading the source text.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, fields
from functools import reduce
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession

from lexmill.operators.distribution import broadcast_if_small, estimate_size_bytes
from lexmill.operators.structure import BOOK_KEY
from lexmill.search.gram_index import GramIndex
from lexmill.search.shards import ShardedTable, estimate_shard_count
from lexmill.search.word_index import WordIndex
from lexmill.sources.filesystem import Location
from lexmill.sources.load_log import LoadLog
from lexmill.sources.tables import InputError

# A segment is not compacted while it exceeds this multiple of the total size of all newer segments.
# This keeps both the segment count and the number of rewrites per row logarithmic.
SIZE_RATIO = 2
# An index built directly in the root folder is treated as the first segment.
BASE_SEGMENT = ""

Index = TypeVar("Index", WordIndex, GramIndex)


@dataclass(frozen=True)
class LayeredTable:
    """A view of one table across segments, with the same read interface as ``ShardedTable``.

    ``hidden`` holds each layer's tombstones, if any. Tables without document keys are not filtered:
    their counts are upper bounds and their postings are candidates, which is sufficient for search.
    """

    layers: Sequence[ShardedTable]
    hidden: Sequence[DataFrame | None]

    @property
    def key(self) -> Sequence[str]:
        """The shard key columns shared by all layers."""
        return self.layers[0].key

    @property
    def rows(self) -> DataFrame:
        """All visible rows, each with the ``shard`` ID from its source layer."""
        return self._visible(lambda layer: layer.rows)

    def in_shards(self, shards: Collection[int]) -> DataFrame:
        """Return the visible rows in the given shards across all layers."""
        return self._visible(lambda layer: layer.in_shards(shards))

    def with_values(self, values: Collection[str]) -> DataFrame:
        """Return the visible rows whose key is in ``values``."""
        return self._visible(lambda layer: layer.with_values(values))

    def around(self, keys: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Return a superset of the visible rows matching the materialized ``keys`` table."""
        return self._visible(lambda layer: layer.around(keys, order))

    def _visible(self, read_layer: Callable[[ShardedTable], DataFrame]) -> DataFrame:
        def apply_tombstones(df: DataFrame, tombstones: DataFrame | None) -> DataFrame:
            if tombstones is None or not set(tombstones.columns) <= set(df.columns):
                return df
            return df.join(
                broadcast_if_small(tombstones), tombstones.columns, "anti"
            ).select(df.columns)

        return reduce(
            DataFrame.unionByName,
            map(apply_tombstones, map(read_layer, self.layers), self.hidden),
        )


class SegmentedIndex(Generic[Index]):
    """A ``WordIndex`` or ``GramIndex`` that applies each load atomically and exactly once.

    The folder may be new or contain an existing index created by ``kind.build``.
    """

    def __init__(self, spark: SparkSession, folder: str, kind: type[Index]):
        self._spark = spark
        self._kind = kind
        self._log = LoadLog(spark, folder)
        self._tables = [field.name for field in fields(kind)]

    @property
    def segments(self) -> list[str]:
        """The names of the current segments, oldest first."""
        if self._log.loads:
            return self._log.parts
        base_table_path = (
            Location(self._spark, self._log.path(BASE_SEGMENT)) / self._tables[0]
        )
        return [BASE_SEGMENT] if base_table_path.exists() else []

    def current(self) -> Index:
        """Return the current index snapshot, whose search results match those of a full rebuild."""
        if not self.segments:
            raise InputError(f"{self._log.path(BASE_SEGMENT)} holds no index")
        return self._layered(self.segments)

    def apply(
        self,
        load_id: str,
        lines: DataFrame,
        deleted_keys: DataFrame | None = None,
        by: Sequence[str] = BOOK_KEY,
        size_ratio: float = SIZE_RATIO,
        **options: object,
    ) -> None:
        """Delete the documents in ``deleted_keys`` and upsert the documents in ``lines``.

        ``lines`` must contain complete documents. ``by`` and ``options`` are passed to the index's
        ``build`` and must be the same for every load. Replaying a committed ``load_id`` is a no-op.
        """
        if self._log.has(load_id):
            return
        existing_segments = self.segments
        segment = self._log.new_part()
        self._kind.build(lines, self._log.path(segment), by, **options)
        if existing_segments:
            tombstones = [
                df.select(*by) for df in (lines, deleted_keys) if df is not None
            ]
            self._write_overrides(reduce(DataFrame.union, tombstones), segment)
        self._log.commit(load_id, [*existing_segments, segment])

        sizes = [
            estimate_size_bytes(self._open(name).content.rows) for name in self.segments
        ]
        num_retained = len(existing_segments)
        while num_retained and sizes[num_retained - 1] <= size_ratio * sum(
            sizes[num_retained:]
        ):
            num_retained -= 1
        self.compact(num_retained)

    def compact(self, num_retained: int = 0) -> None:
        """Merge all but the oldest ``num_retained`` segments, dropping tombstoned documents."""
        retained = self.segments[:num_retained]
        to_merge = self.segments[num_retained:]
        if len(to_merge) < 2:
            return
        merged = self._log.new_part()
        content = self._layered(to_merge).content
        shards = estimate_shard_count(
            reduce(DataFrame.unionByName, [layer.rows for layer in content.layers])
        )
        visible_rows = content.rows.drop("shard")
        self._kind.from_content(
            visible_rows, self._log.path(merged), content.key, shards
        )
        if retained:
            self._write_overrides(self._overrides(to_merge), merged)
        self._log.commit(f"merge into {merged}", [*retained, merged])

    def superseded_paths(self) -> list[str]:
        """Return the paths superseded by compaction, for a retention job to delete."""
        names = [
            segment
            for segment in self._log.superseded_parts()
            if segment != BASE_SEGMENT
        ]
        paths = map(
            self._log.path,
            names if BASE_SEGMENT in self.segments else [*self._tables, *names],
        )
        return [path for path in paths if Location(self._spark, path).exists()]

    def _layered(self, segments: Sequence[str]) -> Index:
        indexes = list(map(self._open, segments))
        if len(indexes) == 1:
            return indexes[0]
        tombstones = [
            *(self._overrides(segments[i:]) for i in range(1, len(segments))),
            None,
        ]
        table_layers = (
            [getattr(index, name) for index in indexes] for name in self._tables
        )
        return self._kind(
            *[LayeredTable(layers, tombstones) for layers in table_layers]
        )

    def _open(self, segment: str) -> Index:
        return self._kind.open(self._spark, self._log.path(segment))

    def _overrides(self, segments: Sequence[str]) -> DataFrame:
        return self._spark.read.parquet(
            *[f"{self._log.path(name)}/overrides" for name in segments]
        )

    def _write_overrides(self, tombstones: DataFrame, segment: str) -> None:
        tombstones.distinct().write.parquet(f"{self._log.path(segment)}/overrides")
