"""Reshaping between long, wide and nested tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numeric import bucket
from lexmill.operators.distribution import join_summary, full_parallelism
from lexmill.operators.ordering import number_rows

PAGE_ROWS = 1_000
PAGE_COLUMNS = 128


def unite(
    rows: DataFrame, name: str, columns: Sequence[str], separator: str = "_"
) -> DataFrame:
    """Concatenate ``columns`` into a new column, which is null if any input is null."""
    parts = [part for column in columns for part in (F.lit(separator), F.col(column))]
    return rows.withColumn(name, F.concat(*[part.cast("string") for part in parts[1:]]))


def separate(
    rows: DataFrame, column: str, output_types: Mapping[str, str], separator: str = "_"
) -> DataFrame:
    """Split a column into named, typed columns; parts that are missing or fail to cast are null.

    Extra separators stay in the first part, so titles containing one round-trip through ``unite``.
    """
    parts = F.split(column, rf"\Q{separator}\E")
    num_extra = F.greatest(F.array_size(parts) - len(output_types), F.lit(0))
    values = [F.array_join(F.slice(parts, 1, num_extra + 1), separator)]
    values += [F.get(parts, num_extra + index) for index in range(1, len(output_types))]
    typed_cols = {
        name: value.try_cast(dtype)
        for (name, dtype), value in zip(output_types.items(), values)
    }
    return rows.withColumns(typed_cols)


def pivot_wider(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    labels: Sequence[str | int],
    value: Column | str,
    fill: float | None = None,
) -> DataFrame:
    """Pivot to one row per key and one column per listed label, with summed values or ``fill``.

    Unlike ``pivot``, this needs only a single aggregation.
    """
    value = F.col(value) if isinstance(value, str) else value
    sums = [
        F.coalesce(F.sum(F.when(F.col(label) == name, value)), F.lit(fill)).alias(
            str(name)
        )
        for name in labels
    ]
    return rows.groupBy(*keys).agg(*sums)


def complete(
    cells: DataFrame,
    rows: DataFrame,
    columns: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Densify a sparse matrix, returning every row-column combination per group with its value.

    ``rows`` and ``columns`` list the two axes, with any attributes. Besides ``by``, ``cells``
    shares one join key with each; the column key is never null. Missing cells get a null value.

    Only the sparse cells are shuffled. Each row is joined to pages of columns, and the missing
    cells are generated in the last step, distributed across the cluster.
    """
    keys = set(cells.columns) - set(by)
    (row_key,), (column_key,) = keys.intersection(rows.columns), keys.intersection(
        columns.columns
    )
    page_counts = columns.groupBy(*by).agg(
        F.ceil(F.count("*") / PAGE_COLUMNS).alias("_pages")
    )
    page = F.pmod(F.xxhash64(column_key), F.col("_pages")).alias("_page")
    column_structs = F.collect_list(F.struct(*columns.drop(*by).columns)).alias(
        "_columns"
    )
    paged_columns = (
        join_summary(columns, page_counts, by).groupBy(*by, page).agg(column_structs)
    )
    value_map = F.map_from_entries(
        F.collect_list(F.struct(column_key, value_col))
    ).alias("_values")
    paged_cells = (
        join_summary(cells, page_counts, by).groupBy(*by, row_key, page).agg(value_map)
    )

    partitioned = join_summary(rows, page_counts, by).repartition(
        full_parallelism(rows.sparkSession), *by, row_key
    )
    row_pages = partitioned.withColumn(
        "_page", F.explode(F.sequence(F.lit(0), F.col("_pages") - 1))
    )
    return (
        join_summary(
            join_summary(row_pages, paged_cells, [*by, row_key, "_page"]),
            paged_columns,
            [*by, "_page"],
        )
        .select(*rows.columns, "_values", F.inline("_columns"))
        .withColumn(value_col, F.try_element_at("_values", F.col(column_key)))
        .drop("_values")
    )


def nest(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Collect each group's rows into an ordered array of structs, numbered from 1 as ``pos``.

    A group with more than ``page_rows`` rows is split across output rows, indexed by ``page``.
    """
    fields = [column for column in rows.columns if column not in by]
    return (
        number_rows(rows, order_by, "pos", by)
        .groupBy(*by, bucket(F.col("pos") - 1, page_rows).alias("page"))
        .agg(F.sort_array(F.collect_list(F.struct("pos", *fields))).alias(name))
    )


def unnest(rows: DataFrame, name: str) -> DataFrame:
    """Explode an array of structs into rows; a null or empty array yields a row of null fields."""
    other_cols = [column for column in rows.columns if column != name]
    return rows.select(*other_cols, F.inline_outer(name))
