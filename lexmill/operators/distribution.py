"""Data distribution utilities: partitioning, size-checked broadcasts and skew-tolerant joins."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Lock
from typing import TypeVar
from urllib.parse import unquote
from zipfile import ZipFile

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.sources.filesystem import Location
from lexmill.sources.workspace import checkpointed

BROADCAST_BYTES = 8 * 2**20
BROADCAST_KEYS = 50_000
# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20
ROWS_PER_PARTITION = 2_000_000
# A key is hot if it covers at least this fraction of a table, so there are at most 2^20 hot keys.
COMMON_SHARE = 2**-20
CONCURRENT_CALLS = 4
CODE_ARCHIVE = "lexmill-code.zip"
_SHIPPING = Lock()

Argument = TypeVar("Argument")
Result = TypeVar("Result")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate: file size for stored tables, or a huge value if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast a materialized lookup table if it is small; larger tables use a shuffle join."""
    return F.broadcast(rows) if estimate_size_bytes(rows) <= BROADCAST_BYTES else rows


def hint_hash_join(rows: DataFrame) -> DataFrame:
    """Hint a hash join on a materialized table with unique keys to avoid sorting the probe side."""
    return rows.hint(
        "broadcast" if estimate_size_bytes(rows) <= BROADCAST_BYTES else "shuffle_hash"
    )


def full_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a stage that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Return the partition count for narrow rows that an iterative job scans repeatedly."""
    return max(
        math.ceil(rows / ROWS_PER_PARTITION), spark.sparkContext.defaultParallelism
    )


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a Parquet table across all cores if its scan would leave most of them idle.

    Rows with equal ``keys`` share a partition. Other tables are returned without a shuffle.
    """
    # Leave the file list in the JVM, which already has it; only its length and one path are needed.
    spark = rows.sparkSession
    files = rows._jdf.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not files or 2 * len(files) > cores:
        return rows
    row_groups = len(files) * Location(spark, unquote(files[0])).row_groups()
    scan_tasks = min(row_groups, estimate_size_bytes(rows) / MIN_SPLIT_BYTES)
    return (
        rows if 2 * scan_tasks > cores else rows.repartition(cores, F.xxhash64(*keys))
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join ``rows`` to a summary table with one row per join key.

    Null keys match each other, as in ``groupBy``. The null-safe condition also gives each side its
    own shuffle, which adaptive query execution needs in order to split a hot key across tasks; it
    cannot split a plain join with an aggregate, or a window. If ``keys`` is empty, the summary's
    single row is added to every row through a scalar subquery.
    """
    if not keys:
        summary_struct = summary.select(F.struct(*summary.columns)).scalar()
        return rows.withColumn("_whole", summary_struct).select(
            *rows.columns, "_whole.*"
        )
    aliases = {key: f"_summary_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(summary.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def skew_join_summary(
    rows: DataFrame,
    summary: DataFrame,
    key: str,
    share: Column,
    pre_join: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Apply ``join_summary`` to materialized inputs, shuffling only the rows with infrequent keys.

    ``share`` is each key's relative frequency, such as a word's in a text. Hot keys cover most rows
    and are few regardless of the summary's size, so they are broadcast. ``pre_join`` is a transform
    that adds columns before the join widens the rows.
    """
    is_hot_key = F.coalesce((share >= COMMON_SHARE) & F.isnotnull(key), F.lit(False))
    hot_summary = summary.filter(is_hot_key).withColumnRenamed(key, "_common")
    condition = F.col(key) == F.col("_common")
    hot_rows = pre_join(rows).join(F.broadcast(hot_summary), condition).drop("_common")
    cold_rows = rows.join(
        F.broadcast(hot_summary.select("_common")), condition, "left_anti"
    )
    return hot_rows.unionByName(
        join_summary(pre_join(cold_rows), summary.filter(~is_hot_key), [key])
    )


def split_by_key_uniqueness(
    rows: DataFrame, keys: Sequence[str], among: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split materialized rows into those with a known unique key and possible duplicates.

    Keys, including nulls, are counted in ``among``, which defaults to ``rows``. Only keys are
    shuffled. Duplicate keys are broadcast; if there are too many, all rows are possible duplicates.
    """
    key_counts = (
        (rows if among is None else among)
        .groupBy(*keys)
        .agg(F.count("*").alias("_copies"))
    )
    duplicate_keys = checkpointed(key_counts.filter(F.col("_copies") > 1))
    if duplicate_keys.count() > BROADCAST_KEYS:
        return rows.limit(0), rows
    joined = join_summary(rows, F.broadcast(duplicate_keys), keys)
    is_unique = F.isnull("_copies")
    return joined.filter(is_unique).drop("_copies"), joined.filter(~is_unique).drop(
        "_copies"
    )


def run_concurrently(
    spark: SparkSession,
    function: Callable[[Argument], Result],
    arguments: Iterable[Argument],
) -> list[Result]:
    """Run independent calls in a thread pool so their Spark jobs overlap and use idle cores."""
    with ThreadPoolExecutor(CONCURRENT_CALLS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), arg)
            for arg in arguments
        ]
        return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Distribute this library's code to all executors, including those added later."""
    # Prevent concurrent callers from writing the archive at the same time.
    with _SHIPPING:
        _ship_once(spark.sparkContext)


def _ship_once(sc: SparkContext) -> None:
    if any(name.endswith(CODE_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # The library was loaded from an archive, which spark-submit already distributes.
        return
    archive_path = Path(SparkFiles.getRootDirectory(), "lexmill-code", CODE_ARCHIVE)
    archive_path.parent.mkdir(exist_ok=True)
    with ZipFile(archive_path, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    sc.addPyFile(str(archive_path))
