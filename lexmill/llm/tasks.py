"""Helpers for running NumPy and Arrow functions on bounded chunks of data inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from lexmill.functions.arrays import chunk_slices
from lexmill.operators.distribution import full_parallelism, ship_library

CHUNK_BYTES = 2 * 2**20
CHUNK_ELEMENTS = 2**19

Batches = Iterable[pa.RecordBatch]


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split a batch into chunks of about ``limit`` bytes, keeping each text whole."""
    return (
        texts[chunk]
        for chunk in chunk_slices(pc.binary_length(texts).to_numpy(), limit)
    )


def text_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType, limit: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create a UDF from a function on Arrow arrays whose first argument holds non-null texts.

    ``func`` receives about ``limit`` bytes of text per call, regardless of the session's batch
    size, and each result is yielded immediately.
    """
    return _chunked_udf(func, return_type, limit, pc.binary_length)


def list_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType, limit: int = CHUNK_ELEMENTS
) -> Callable[..., Column]:
    """Like ``text_udf``, but for non-null lists, in chunks of about ``limit`` elements."""
    return _chunked_udf(func, return_type, limit, pc.list_value_length)


def _chunked_udf(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    limit: int,
    get_sizes: Callable[[pa.Array], pa.Array],
) -> Callable[..., Column]:
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in chunk_slices(get_sizes(columns[0]).to_numpy(), limit):
                yield func(*[column[chunk] for column in columns])

    ship_library(SparkSession.active())
    return F.arrow_udf(apply, from_arrow_type(return_type))


def struct_array(dtype: pa.StructType, *columns: Iterable) -> pa.StructArray:
    """Build a struct array from one column of values per field."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, dtype, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(dtype))


def batch_rows(
    sized_rows: Iterable[tuple[dict, int]], schema: pa.Schema, limit: int
) -> Batches:
    """Buffer ``(row, size)`` pairs into batches, flushing when the total size reaches ``limit``."""
    rows, total_size = [], 0
    for row, size in sized_rows:
        rows.append(row)
        total_size += size
        if total_size >= limit:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, total_size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to groups of bounded size, each sorted by ``order_by``.

    ``func`` receives a batch of complete groups and their offsets. This avoids the per-group
    overhead of ``applyInArrow``, which is costly for small groups. The keys must not be null.
    """

    def apply_to_groups(batches: Batches) -> Batches:
        pending = []
        for incoming in batches:
            batch = pa.concat_batches([*pending, incoming])
            key_changed = [
                np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
                for key in keys
            ]
            offsets = np.append(0, np.flatnonzero(np.any(key_changed, axis=0)) + 1)
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    partitioned = df.repartition(full_parallelism(df.sparkSession), *keys)
    return map_batches(
        partitioned.sortWithinPartitions(*keys, order_by), apply_to_groups, schema
    )


def map_each_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[dict]], list[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each bounded group of a few large rows; omitted output fields are null."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(func(group.to_pylist()), arrow_schema)

    ship_library(df.sparkSession)
    grouped = df.repartition(full_parallelism(df.sparkSession), *keys).groupBy(*keys)
    return grouped.applyInArrow(apply, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Sequence],
    schema: StructType,
) -> DataFrame:
    """Cogroup two DataFrames by ``keys`` and apply ``func`` to each pair of bounded-size groups.

    ``func`` returns the columns of ``schema``. Keys present on only one side are skipped.
    """
    arrow_schema = to_arrow_schema(schema)
    num_partitions = full_parallelism(left.sparkSession)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not (len(left_group) and len(right_group)):
            return arrow_schema.empty_table()
        batches = (
            pa.concat_batches(group.to_batches()) for group in (left_group, right_group)
        )
        return pa.table(list(func(*batches)), arrow_schema.names).cast(arrow_schema)

    ship_library(left.sparkSession)
    lhs, rhs = (
        df.repartition(num_partitions, *keys).groupBy(*keys) for df in (left, right)
    )
    return lhs.cogroup(rhs).applyInArrow(apply, schema)
