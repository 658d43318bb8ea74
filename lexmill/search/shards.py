"""Parquet tables hash-partitioned by key, so that lookups scan only a few files."""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmill.functions.conditions import MAX_PREDICATES, any_of
from lexmill.operators.distribution import estimate_size_bytes
from lexmill.sources.filesystem import Location
from lexmill.sources.tables import InputError

SHARD_BYTES = 64 * 2**20
MIN_SHARDS = 16
MAX_SHARDS = 2**16

# Parquet v2 pages delta-encode ascending integers. A page is the smallest unit a lookup can
# read, so the page row limit is a tenth of the default.
PARQUET_PAGE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.page.row.count.limit": "2000",
}


def estimate_shard_count(rows: DataFrame) -> int:
    """Estimate how many shards an index needs from the size of a materialized table."""
    return min(
        max(math.ceil(estimate_size_bytes(rows) / SHARD_BYTES), MIN_SHARDS), MAX_SHARDS
    )


@dataclass(frozen=True)
class ShardedTable:
    """A Parquet table whose ``rows`` are partitioned by ``shard``, a hash bucket of ``key``."""

    rows: DataFrame
    key: Sequence[str]
    shards: int

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        path: str,
        key: Sequence[str],
        shards: int,
        sort_cols: Sequence[str] = (),
        in_place: bool = False,
        unpacked: Mapping[str, Column] | None = None,
        expand: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "ShardedTable":
        """Write rows with a single shuffle, sorting each file by ``key`` and ``sort_cols``.

        The shuffle is a rebalance, which splits a skewed shard across tasks and files. Set
        ``in_place`` to skip it when each task already holds few keys. The ``unpacked`` columns are
        computed afterwards, so rows can be shuffled in a more compact form than they are stored in.
        Rows sharing a key can also be shuffled as one row, which ``expand`` explodes before sorting.
        """
        spark = rows.sparkSession
        sharded_df = rows.withColumn("shard", _shard_id(key, shards))
        partitioned_df = (
            sharded_df if in_place else sharded_df.hint("rebalance", "shard")
        )
        partitioned_df = expand(partitioned_df) if expand else partitioned_df
        sorted_df = partitioned_df.sortWithinPartitions(
            "shard", *key, *sort_cols
        ).withColumns(unpacked or {})
        sorted_df.write.options(**PARQUET_PAGE_OPTIONS).partitionBy("shard").parquet(
            path
        )
        layout = {
            "key": list(key),
            "shards": shards,
            "schema": sorted_df.schema.jsonValue(),
        }
        (Location(spark, path) / "_layout.json").write_json(layout)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ShardedTable":
        """Open a table created by ``write``. Raise ``InputError`` if missing or incomplete."""
        layout_file = Location(spark, path) / "_layout.json"
        if not layout_file.exists():
            raise InputError(f"{path} is no finished table of an index")
        layout = layout_file.read_json()
        rows = spark.read.schema(StructType.fromJson(layout["schema"])).parquet(path)
        return cls(rows, layout["key"], layout["shards"])

    def in_shards(self, shards: Collection[int | Column]) -> DataFrame:
        """Return the rows in the given shards, pruning all other partitions."""
        return self.rows.filter(F.col("shard").isin(*shards)).drop("shard")

    def with_values(self, values: Collection[str]) -> DataFrame:
        """Return the rows whose key is in ``values``. The key must be a single string column."""
        (key,) = map(F.col, self.key)
        rows = self.in_shards(
            [_shard_id([F.lit(value)], self.shards) for value in values]
        )
        within_limit = len(values) <= MAX_PREDICATES
        return rows.filter(
            any_of([key == value for value in values])
            if within_limit
            else key.isin(*values)
        )

    def around(self, keys_df: DataFrame, sort_cols: Sequence[str] = ()) -> DataFrame:
        """Prefilter for a join with the materialized ``keys_df``, returning a superset of matches.

        Only matching shards are scanned and, when there are few keys, only their matching pages.
        ``sort_cols`` names additional join columns that the files are sorted by.
        """
        join_cols = [*self.key, *sort_cols]
        sharded_keys = keys_df.select(
            _shard_id(self.key, self.shards).alias("shard"), *join_cols
        ).distinct()
        key_rows = sharded_keys.take(MAX_PREDICATES + 1)
        if len(key_rows) > MAX_PREDICATES:
            shards = sharded_keys.select("shard").distinct().collect()
            return self.in_shards([row.shard for row in shards])
        predicates = [
            reduce(and_, [F.col(name) == row[name] for name in join_cols])
            for row in key_rows
        ]
        return self.in_shards({row.shard for row in key_rows}).filter(
            any_of(predicates)
        )


def _shard_id(key: Sequence[Column | str], shards: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(shards)).cast("int")
