"""Top-k selection and category ordering for charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmill.operators.distribution import join_summary
from lexmill.operators.ordering import number_rows


def top_k_per_group(
    rows: DataFrame, weight: Column, k: int, by: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``weight``, with their ``rank``.

    Ties are kept and null weights are dropped. Spark also applies the limit before the shuffle
    (for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``), so for a large group only
    each task's top rows are shuffled for the final ranking.
    """
    rank = F.rank().over(Window.partitionBy(*by).orderBy(weight.desc_nulls_last()))
    return rows.withColumn("rank", rank).filter(
        (F.col("rank") <= k) & weight.isNotNull()
    )


def top_k_overall(rows: DataFrame, weight: Column, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``weight``, including ties, using a heap to find the cutoff."""
    top_weights = (
        rows.select(weight.alias("weight"))
        .orderBy(F.desc_nulls_last("weight"))
        .limit(k)
    )
    return rows.filter(weight >= top_weights.agg(F.min("weight")).scalar())


def bottom_k_overall(rows: DataFrame, weight: Column, k: int) -> DataFrame:
    """Return the bottom ``k`` rows by ``weight``, including ties."""
    return top_k_overall(rows, -weight, k)


def first_k_rows(
    rows: DataFrame, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return exactly the first ``k`` rows of a total ordering, numbered from 1 as ``place``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(k).withColumn("place", row_number)


def order_by_statistic(
    rows: DataFrame, category_col: str, statistic: Column, output_col: str
) -> DataFrame:
    """Number the categories from 1 in ascending order of an aggregate, breaking ties by name."""
    categories = rows.groupBy(category_col).agg(statistic.alias("_statistic"))
    numbered = number_rows(categories, ["_statistic", category_col], output_col)
    return join_summary(
        rows,
        numbered.select(category_col, F.col(output_col).cast("int")),
        [category_col],
    )


def order_by_levels(
    rows: DataFrame, category_col: str, levels: Sequence[str], output_col: str
) -> DataFrame:
    """Number the categories from 1 in the order of ``levels``; unlisted categories get null."""
    position = F.array_position(F.lit(list(levels)), F.col(category_col))
    return rows.withColumn(output_col, F.nullifzero(position).cast("int"))
