"""Check correlation tests, histograms, box plots and LOESS against known values and NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexmill.functions.loess import student_critical_value
from lexmill.functions.numeric import student_p_value
from lexmill.operators import statistics
from lexmill.plans import frequency, speeches, speeches_sql
from lexmill.plans.shared_sql import TOKENS_CTE
from tests.awkward import write_tables
from tests.support import bag, box_plot_stats, run_sql, table


def loess(xs, ys, span=0.75):
    fitted = []
    for x0 in xs:
        distance = np.abs(xs - x0)
        weight = (
            np.clip(
                1 - (distance / sorted(distance)[int(span * len(xs)) - 1]) ** 3, 0, 1
            )
            ** 3
        )
        fitted.append(np.polyfit(xs - x0, ys, 2, w=np.sqrt(weight))[-1])
    return fitted


def integrated_p_value(t, dof):
    def tail_integral(angle):
        angles = np.linspace(angle, math.pi / 2, 100_001)
        return np.trapezoid(np.cos(angles) ** (dof - 1), angles)

    return tail_integral(math.atan(abs(t) / math.sqrt(dof))) / tail_integral(0)


def test_correlation_test(spark):
    groups = {
        "usual": [2, 1, 4, 3, 5, None],
        "constant": [0.1] * 6,
        "perfect": [0.3, 0.6, 0.9, 1.2],
        "three": [1, 3, 2],
        "two": [1, 2],
    }
    rows = [(name, x, y) for name, ys in groups.items() for x, y in enumerate(ys)]
    input_df = table(spark, "g string, x int, y double", rows)
    result_df = statistics.correlation_test(input_df, "x", "y", ["g"])
    actual = {row.g: row[1:] for row in result_df.collect()}
    assert actual == {
        "usual": pytest.approx(
            (5, 3, 0.8, 2.309401, 0.104088, -0.279640, 0.986196), abs=1e-6
        ),
        "constant": (6, 4, None, None, None, None, None),
        "perfect": pytest.approx((4, 2, 1, None, None, None, None)),
        "three": pytest.approx((3, 1, 0.5, 1 / math.sqrt(3), 2 / 3, None, None)),
    }


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_author_frequency_correlation(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    sql = f"""WITH {TOKENS_CTE}
        SELECT author, regexp_extract(word, '[a-z'']+') AS cut, count(*) AS n
        FROM content JOIN book_catalog USING (book_id) WHERE author IS NOT NULL GROUP BY ALL"""
    counts = (
        run_sql(sql, input_dir)
        .to_pandas()
        .pivot(index="cut", columns="author", values="n")
    )
    frequencies = counts / counts.sum()
    baseline = frequencies.pop("Vellacourt, Isaudre").dropna()
    frequencies = frequencies.loc[baseline.index].dropna(axis="columns", thresh=3)

    actual = frequency.author_frequency_correlation(spark, input_dir).collect()
    assert sorted(row.author for row in actual) == sorted(frequencies.columns)
    for row in actual:
        author_frequencies = frequencies[row.author].dropna()
        n, expected = len(author_frequencies), [None] * 5
        if author_frequencies.nunique() > 1:
            r = author_frequencies.corr(baseline)
            t = r * math.sqrt((n - 2) / (1 - r * r))
            interval = np.tanh(
                math.atanh(r) + np.array([-1, 1]) * 1.959964 / math.sqrt(n - 3)
            )
            expected = [r, t, integrated_p_value(t, n - 2), *interval]
        assert row[1:] == pytest.approx((n, n - 2, *expected), abs=1e-7)


def test_histogram_bins_include_lower_edge(spark):
    input_df = table(
        spark, "x double", [(x,) for x in (0.1, 0.19, 0.2, 0.3, 0.4, 0.41, None)]
    )
    bins_df = statistics.histogram(input_df, "x", 0.4, 3)
    assert set(bag(bins_df, "bin", "n")) == {(1, 2), (2, 1), (3, 2)}
    assert set(bag(statistics.histogram(input_df, "x", 0.1, 3))) == {(3, 0.1, 0.1, 1)}


def test_boxplot(spark, many_partitions):
    groups = {
        "skewed": np.random.default_rng(7).exponential(size=402).round(1).tolist(),
        "worked": [1, 2, 3, 4, 5, 100],
        None: [7],
    }
    rows = [(name, x) for name, xs in groups.items() for x in [*xs, None]]
    stats_df = statistics.boxplot(table(spark, "g string, x double", rows), "x", ["g"])
    actual = {row.g: row[1:] for row in stats_df.collect()}
    assert actual["worked"] == (6, 1, 2.25, 3.5, 4.75, 5, 1)
    assert actual == {
        name: pytest.approx(box_plot_stats(xs)) for name, xs in groups.items()
    }


def test_smoothing(spark):
    series = {
        "long": [1, 3, 2, 5, 4, 6, 8, 7, 9, 12, 10, 11],
        "short": [1, 2, 4, 3],
        "one": [1],
    }
    rows = [
        (name, x, y) for name, ys in series.items() for x, y in enumerate(ys, start=1)
    ]
    curves_df = statistics.smooth_series(
        table(spark, "g string, x int, y int", rows), "x", "y", ["g"]
    )
    fitted = {(row.g, row.x): row.fitted for row in curves_df.collect()}
    assert (fitted["long", 1], fitted["long", 12]) == pytest.approx(
        (1.317290, 11.013439)
    )
    assert [value for (name, _), value in fitted.items() if name != "long"] == [
        None
    ] * 5


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_speech_trend_curves(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    sort_columns = ["term", "speech_year"]
    trends = (
        run_sql(speeches_sql.SPEECH_TERM_TRENDS, input_dir)
        .to_pandas()
        .sort_values(sort_columns)
    )
    expected = [
        value
        for _, series in trends.groupby("term")
        for value in loess(series.speech_year.to_numpy(float), series.share.to_numpy())
    ]
    curves = (
        speeches.speech_trend_curves(spark, input_dir).orderBy(sort_columns).collect()
    )
    assert [row.share for row in curves] == trends.share.tolist()
    assert [row.fitted for row in curves] == pytest.approx(expected, abs=1e-10)


def test_student_critical_values_match_t_table():
    critical_values = {
        1: 12.706204736175,
        2: 4.302652729749,
        10: 2.228138851986,
        120: 1.979930405082,
    }
    for dof, t in critical_values.items():
        assert student_critical_value(0.95, dof) == pytest.approx(t, rel=1e-10)


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_speech_trend_bands(spark, request, tables):
    bands_df = speeches.speech_trend_bands(spark, request.getfixturevalue(tables))
    t = (F.col("high") - F.col("fitted")) / F.col("se")
    actual = bands_df.withColumn("tails", student_p_value(t, F.col("df"))).toPandas()
    np.testing.assert_allclose(actual.tails, 0.05)
    years = np.unique(actual.speech_year).astype(float)
    smoother = np.array(
        [loess(years, basis_vector) for basis_vector in np.eye(len(years))]
    ).T
    residual = (np.eye(len(years)) - smoother) @ (np.eye(len(years)) - smoother).T
    np.testing.assert_allclose(
        actual.df, np.trace(residual) ** 2 / np.trace(residual @ residual)
    )
    for _, series in actual.sort_values("speech_year").groupby("term"):
        fitted = smoother @ series.share
        variance = ((series.share - fitted) ** 2).sum() / np.trace(residual)
        np.testing.assert_allclose(
            series.se, np.sqrt(variance * np.diag(smoother @ smoother.T))
        )
        for centre in (series.fitted, (series.low + series.high) / 2):
            np.testing.assert_allclose(centre, fitted, atol=1e-10)


def test_confidence_bands_are_null_with_only_seven_years(spark, tmp_path):
    rows = [(f"{1900 + year}-A", "union " + "x " * year) for year in range(7)]
    bands_df = speeches.speech_trend_bands(
        spark, write_tables(tmp_path, {"speeches": rows})
    )
    assert bag(bands_df, "fitted", "se", "df", "low", "high") == {(None,) * 5: 7}
