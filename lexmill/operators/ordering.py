"""Row numbers and running totals in groups of any size.

A plain window function processes a whole group in one task. These operators split each group into
blocks, compute within each block, and then add an offset from the group's preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmill.operators.distribution import join_summary, estimate_size_bytes
from lexmill.sources.workspace import checkpointed

BLOCK_BITS = 16
SINGLE_LEVEL_BYTES = 2**30
BROADCAST_SHIFTS = 50_000


def block_index(position: Column | str) -> Column:
    """Return the block index of an integer position; each block covers 65,536 positions."""
    return F.shiftright(position, BLOCK_BITS)


def choose_block_levels(rows: DataFrame) -> int:
    """Return the number of block aggregation levels; small tables have few blocks and need one."""
    return 1 if estimate_size_bytes(rows) < SINGLE_LEVEL_BYTES else 2


def add_running_totals(
    rows: DataFrame, by: Sequence[str], position: str, value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group running total for each named expression, including the current row.

    ``position`` is an integer column that is unique within a group, such as a byte offset. Rows
    are summed in blocks, with a second level of blocks for large tables, so for positions below
    2^48 no window partition exceeds 65,536 rows. The input rows are shuffled once.
    """
    # Project the expressions first, so their source columns need not be shuffled.
    projected = rows.withColumns(
        {f"_own_{name}": expr for name, expr in value_exprs.items()}
    )
    value_cols = {name: F.col(f"_own_{name}") for name in value_exprs}
    summed = _add_exclusive_prefix_sums(
        projected, by, position, value_cols, choose_block_levels(rows)
    )
    return summed.withColumns(
        {name: F.col(name) + value_cols[name] for name in value_cols}
    ).drop(*value_cols.values())


def count_as_of(
    rows: DataFrame,
    places: DataFrame,
    condition: Column,
    by: Sequence[str],
    position: str,
    name: str,
) -> DataFrame:
    """Add the count of the group's ``places`` matching ``condition`` at or before each row.

    ``places`` has one row per group and position; any number of ``rows`` may share a position.
    ``rows`` is evaluated once and shuffled once, into the same blocks as the matching ``places``.
    """
    markers = places.select(
        *by, position, F.when(condition, 1).otherwise(0).alias("_mark")
    )
    block_offsets = _compute_block_offsets(
        markers, by, position, {name: F.col("_mark")}, choose_block_levels(places)
    )
    # The default RANGE frame includes ties, so a row also counts a marker at its own position.
    count_in_block = F.count("_mark").over(
        Window.partitionBy("_block").orderBy(position)
    )
    return (
        rows.unionByName(markers.filter(F.col("_mark") > 0), allowMissingColumns=True)
        .withColumn("_block", F.struct(*by, block_index(position).alias("_index")))
        .withColumn(name, count_in_block)
        .filter(F.isnull("_mark"))
        .join(block_offsets, "_block", "left")
        .withColumn(name, F.col(name) + F.zeroifnull(f"_carry_{name}"))
        .drop("_block", "_mark", f"_carry_{name}")
    )


def _add_exclusive_prefix_sums(
    rows: DataFrame,
    by: Sequence[str],
    position: str,
    value_exprs: Mapping[str, Column],
    levels: int,
) -> DataFrame:
    def build_prefix_sums(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(position)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: F.coalesce(F.sum(expr).over(preceding), F.lit(0))
            for name, expr in value_exprs.items()
        }

    if levels == 0:
        return rows.withColumns(build_prefix_sums(*by))

    return (
        rows.withColumn("_block", F.struct(*by, block_index(position).alias("_index")))
        .withColumns(build_prefix_sums("_block"))
        .join(
            _compute_block_offsets(rows, by, position, value_exprs, levels),
            "_block",
            "left",
        )
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_carry_{name}") for name in value_exprs}
        )
        .drop("_block", *[f"_carry_{name}" for name in value_exprs])
    )


def _compute_block_offsets(
    rows: DataFrame,
    by: Sequence[str],
    position: str,
    value_exprs: Mapping[str, Column],
    levels: int,
) -> DataFrame:
    """Return each ``_block``'s offsets: the sums over the preceding blocks in its group."""
    block = block_index(position).alias("_index")
    sums = [F.sum(expr).alias(f"_sum_{name}") for name, expr in value_exprs.items()]
    offset_exprs = {f"_carry_{name}": F.col(f"_sum_{name}") for name in value_exprs}
    blocks = _add_exclusive_prefix_sums(
        rows.groupBy(*by, block).agg(*sums), by, "_index", offset_exprs, levels - 1
    )
    # Most groups fit in one block and have zero offsets; dropping those keeps this join side small.
    nonzero_offsets = blocks.filter(
        F.exists(F.array(*offset_exprs), lambda offset: offset != 0)
    )
    return nonzero_offsets.select(
        F.struct(*by, "_index").alias("_block"), *offset_exprs
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers in the given sort order, per group or over the whole table.

    Range partitioning spreads a large group over multiple tasks. The sorted rows are checkpointed
    eagerly, because their partition and order must not change between being counted and being read.
    """
    sorted_df = rows.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return number_runs(
        checkpointed(sorted_df.withColumns(id_cols)), by, "_range", "_serial", name
    )


def number_runs(
    rows: DataFrame, by: Sequence[str], run_col: str, serial: str, name: str
) -> DataFrame:
    """Replace ``run_col`` and ``serial`` with a 1-based row number within each group.

    A run is the output of one task. ``serial`` must be consecutive within each group and run, and
    ``rows`` must be materialized. Rows are never sorted, and those in long runs are not shuffled.
    """
    runs = rows.groupBy(*by, run_col).agg(
        F.max(serial).alias("_last"), F.count("*").alias("_rows")
    )
    cumulative_rows = F.sum("_rows").over(Window.partitionBy(*by).orderBy(run_col))
    join_keys = [*by, run_col]
    offset = (cumulative_rows - F.col("_last")).alias("_shift")
    offsets = checkpointed(runs.select(*join_keys, "_rows", offset))
    num_runs, total_rows = offsets.agg(F.count("*"), F.sum("_rows")).first()
    if num_runs <= BROADCAST_SHIFTS:
        with_offsets = join_summary(rows, F.broadcast(offsets), join_keys)
    else:
        is_long_run = F.col("_rows") * BROADCAST_SHIFTS >= total_rows
        broadcast_joined = join_summary(
            rows, F.broadcast(offsets.filter(is_long_run)), join_keys
        )
        unmatched = broadcast_joined.filter(F.isnull("_shift")).drop("_rows", "_shift")
        shuffle_joined = join_summary(
            unmatched, offsets.filter(~is_long_run).hint("shuffle_hash"), join_keys
        )
        with_offsets = broadcast_joined.filter(F.isnotnull("_shift")).unionByName(
            shuffle_joined
        )
    numbered = with_offsets.withColumn(name, F.col(serial) + F.col("_shift"))
    return numbered.drop(run_col, serial, "_rows", "_shift")
