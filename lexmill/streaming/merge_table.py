"""A merge-on-read Parquet table that applies each named load exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.sources.load_log import LoadLog

Merge = Callable[[DataFrame], DataFrame]

FAN_IN = 4


class MergeTable:
    """A table stored as parts, which ``merge`` combines into one row per key.

    Each load writes one part and commits it to a ``LoadLog``. Compaction is tiered: every 4th load
    compacts the last 4 loads into its part, every 16th the last 16, and so on. This keeps both
    write amplification and the number of parts read logarithmic in the number of loads.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, merge: Merge):
        self._spark = spark
        self._log = LoadLog(spark, folder)
        self._schema = schema
        self._merge = merge

    def has(self, load: str) -> bool:
        """Return whether a load with this name has been committed."""
        return self._log.has(load)

    def apply(self, load: str, changes: DataFrame) -> None:
        """Merge a load's changes into the table, skipping loads that are already committed."""
        if self.has(load):
            return
        parts = self._log.parts
        new_part = self._log.new_part()
        n_retained = len(parts) - _count_parts_to_compact(self._log.loads + 1)
        df = (
            self._scan(parts[n_retained:]).unionByName(changes)
            if parts[n_retained:]
            else changes
        )
        self._merge(df).write.parquet(self._log.path(new_part))
        self._log.commit(load, [*parts[:n_retained], new_part])

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        parts = self._log.parts
        return self._merge(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def superseded_parts(self) -> list[str]:
        """Return the paths of parts replaced by compaction, for a retention job to delete."""
        return list(map(self._log.path, self._log.superseded_parts()))

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *map(self._log.path, parts)
        )


def _count_parts_to_compact(load_num: int) -> int:
    """Count the parts to compact: one tier for each time ``FAN_IN`` divides ``load_num``."""
    return (
        0
        if load_num % FAN_IN
        else FAN_IN - 1 + _count_parts_to_compact(load_num // FAN_IN)
    )


def sum_by(*keys: str) -> Merge:
    """Return a merge function that sums non-key columns per key and drops all-zero rows."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [column for column in df.columns if column not in keys]
        sums = df.groupBy(*keys).agg(
            *[F.sum(column).alias(column) for column in value_cols]
        )
        return sums.filter(sum(F.abs(column) for column in value_cols) != 0)

    return merge
