"""Statistics for common charts: correlation tests, histograms, box plots and trend curves."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.loess import LoessFit, loess
from lexmill.functions.numeric import round_score, pearson, student_p_value
from lexmill.operators.distribution import join_summary, ship_library
from lexmill.operators.ordering import number_rows
from lexmill.sources.workspace import checkpointed

# The standard normal quantile for a two-sided 95% interval.
Z_95 = 1.959964
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def correlation_test(
    rows: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Pearson's correlation test on each group with at least three complete pairs.

    Returns ``n``, ``df``, ``r``, ``t``, the two-sided ``p_value`` and Fisher's 95% confidence
    interval ``ci_low`` to ``ci_high``. The test results are null for a perfect correlation, and
    the interval is null for exactly three pairs.
    """
    groups = rows.dropna(subset=[x, y]).groupBy(*by)
    correlations = groups.agg(F.count("*").alias("n"), pearson(x, y).alias("r")).filter(
        F.col("n") >= 3
    )
    r = F.when(round_score(F.abs("r")) < 1, F.col("r"))
    degrees_of_freedom = F.col("n") - 2
    t = r * F.sqrt(degrees_of_freedom / (1 - r * r))
    margin = F.try_divide(F.lit(Z_95), F.sqrt(F.col("n") - 3))
    return correlations.select(
        *by,
        "n",
        degrees_of_freedom.alias("df"),
        "r",
        t.alias("t"),
        student_p_value(t, degrees_of_freedom).alias("p_value"),
        F.tanh(F.atanh(r) - margin).alias("ci_low"),
        F.tanh(F.atanh(r) + margin).alias("ci_high"),
    )


def histogram(
    rows: DataFrame, value: str, upper: float, bins: int = 30, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's non-empty bins: 1-based ``bin``, edges ``low`` and ``high``, and ``n``.

    All groups share equal-width bins from the minimum to ``upper``; larger values are excluded.
    Each bin includes its lower edge, and the last bin also includes its upper edge.
    """
    lower = F.col("_lower")
    width = (upper - lower) / bins
    bin_index = F.floor(round_score(F.try_divide(F.col(value) - lower, width)))
    return (
        join_summary(rows, rows.agg(F.min(value).alias("_lower")))
        .filter(F.col(value) <= upper)
        .groupBy(
            *by, F.least(bin_index + 1, F.lit(bins)).cast("int").alias("bin"), "_lower"
        )
        .agg(F.count("*").alias("n"))
        .select(
            *by,
            "bin",
            (lower + (F.col("bin") - 1) * width).alias("low"),
            (lower + F.col("bin") * width).alias("high"),
            "n",
        )
    )


def boxplot(rows: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n``, exact quartiles, whisker ends ``low`` and ``high``, and ``outliers`` per group.

    Spark's exact ``percentile`` collects a group's values in one task. Here they are ranked with a
    distributed sort, and each quartile is interpolated between the two closest ranks.
    """
    values = checkpointed(rows.select(*by, value).dropna(subset=[value]))
    group_sizes = values.groupBy(*by).agg(F.count("*").alias("n"))
    ranked = join_summary(number_rows(values, [value], "_place", by), group_sizes, by)
    x = F.col(value)

    def interpolate_quantile(probability: float) -> Column:
        rank = 1 + probability * (F.col("n") - 1)
        lower = F.max(F.when(F.col("_place") == F.floor(rank), x))
        upper = F.max(F.when(F.col("_place") == F.ceil(rank), x))
        return lower + (upper - lower) * (rank - F.floor(rank))

    quartiles = ranked.groupBy(*by, "n").agg(
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ]
    )
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = x.between(
        F.col("q1") - max_whisker_length, F.col("q3") + max_whisker_length
    )
    return (
        join_summary(values, quartiles, by)
        .groupBy(*quartiles.columns)
        .agg(
            F.min(F.when(is_inlier, x)).alias("low"),
            F.max(F.when(is_inlier, x)).alias("high"),
            F.count_if(~is_inlier).alias("outliers"),
        )
        .select(*by, "n", "low", *QUARTILES, "high", "outliers")
    )


def smooth_series(
    series: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    span: float = 0.75,
    level: float = 0.95,
) -> DataFrame:
    """Return each series' points with ``fitted``, a quadratic LOESS fit with tricube weights.

    Each local fit uses the nearest ``span`` fraction of the points and is null if fewer than three
    have nonzero weight. ``se`` is its standard error, with ``df`` degrees of freedom, and ``low``
    to ``high`` is its confidence band at the given ``level``; these require at least
    ``MIN_BAND_POINTS`` points and a fit at every point.

    Each series is fitted in a single task. It is an aggregate with one row per period, so its size
    depends on the date range rather than the volume of text.
    """

    def fit_loess(points: pa.Table) -> pa.Table:
        points = points.sort_by(x)
        curve = loess(
            *(points[name].to_numpy().astype(float) for name in (x, y)), span, level
        )
        for name, values in curve._asdict().items():
            points = points.append_column(name, pa.array(values, from_pandas=True))
        return points

    ship_library(series.sparkSession)
    points = series.select(*by, x, y).dropna(subset=[x, y])
    output_template = points.withColumns(
        dict.fromkeys(LoessFit._fields, F.lit(None).cast("double"))
    )
    return points.groupBy(*by).applyInArrow(fit_loess, output_template.schema)
