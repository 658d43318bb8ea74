"""Helpers for adding result columns to a caller's DataFrame without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.operators.distribution import join_summary, full_parallelism

FAN_OUT = 256


def as_text(col_name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Compute the exact floor division of an integer by a positive integer."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def explode_range(count: int) -> Column:
    """Return a generator expression that emits one row per value in ``range(count)``."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))


def copied(
    df: DataFrame, index_col: str, count: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Replicate each row ``count`` times, with the zero-based replica index in ``index_col``.

    A task creates at most ``fan_out`` replicas of a row. Larger counts are produced in stages
    separated by shuffles, so a single task does not have to send a few rows to very many shards.
    """
    if count <= fan_out:
        return df.withColumn(index_col, explode_range(count))
    replicas = copied(df, index_col, -(-count // fan_out), fan_out)
    repartitioned = replicas.repartition(
        full_parallelism(df.sparkSession), F.xxhash64(*replicas.columns)
    )
    first = F.col(index_col) * fan_out
    last = F.least(first + fan_out, F.lit(count)) - 1
    return repartitioned.withColumn(index_col, F.explode(F.sequence(first, last)))


def unused_name(df: DataFrame, name: str) -> str:
    """Append underscores to a lowercase name until no existing column name contains it."""
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns with the same names.

    Wrapping the struct in a generator stops the optimizer from inlining its expression into
    downstream filters and projections, so it is evaluated only once per row.
    """
    temp_col = unused_name(df, "_fields")
    with_struct = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Join a key-value lookup table with unique keys; return the result and value column name."""
    key_col = unused_name(df, "_key")
    value_col = unused_name(df, "_value")
    joined = join_summary(
        df.withColumn(key_col, join_key), lookup_df.toDF(key_col, value_col), [key_col]
    )
    return joined.drop(key_col), value_col
