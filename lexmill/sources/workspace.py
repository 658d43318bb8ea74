"""Shared storage for intermediate results that must survive executor loss.

All data is written under the shared directory set by ``spark.checkpoint.dir``. Only local-mode
sessions may leave it unset; they use a temporary directory that is deleted on process exit.
"""

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lexmill.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting up checkpointing on first use."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir and not sc.master.startswith("local"):
        check_shared(spark, configured_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _local_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


@cache
def check_shared(spark: SparkSession, folder: str) -> None:
    """Raise if a ``file:`` directory is on node-local disk rather than a shared mount."""
    location = Location(spark, folder)
    if not location.qualified().startswith("file:"):
        return
    tasks = spark.sparkContext.defaultParallelism
    with location.temporary_child("probe") as probe:
        n_rows = write_table(
            spark.range(tasks, numPartitions=tasks), f"{probe.path}/rows"
        ).count()
    if n_rows != tasks:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} names {folder}, which the executors do not share"
        )


def _local_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="lexmill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that later steps can reuse it without recomputation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet so that the optimizer sees its actual size.

    By contrast, ``checkpointed`` inherits a size estimate, which iterative joins make unreliable.
    """
    return write_table(rows, new_folder(rows.sparkSession, purpose))


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory in shared storage and delete it on exit."""
    with Location(spark, shared_folder(spark)).temporary_child(purpose) as folder:
        yield folder.path


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames like ``staged``; delete its output on exit."""
    with scratch_folder(spark, purpose) as folder:
        yield lambda rows: write_table(rows, f"{folder}/{uuid4().hex}")


@contextmanager
def staged_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield a DataFrame staged in temporary Parquet files that are deleted on exit."""
    with scratch(rows.sparkSession, purpose) as stage:
        yield stage(rows)
