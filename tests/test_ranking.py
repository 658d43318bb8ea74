"""Tests for top-k ranking and category ordering for charts."""

import pytest
from pyspark.sql import functions as F

from lexmill.operators import ranking
from tests.support import bag, table


@pytest.fixture
def weights(spark):
    rows = [
        ("a", "v", 3),
        ("a", "w", 2),
        ("a", "x", 2),
        ("a", "y", 1),
        ("b", "z", None),
    ]
    return table(spark, "g string, word string, n int", rows)


def test_top_k_and_bottom_k_keep_ties_and_skip_nulls(weights):
    n = F.col("n")
    ranked = ranking.top_k_per_group(weights, n, 2, ["g"])
    assert set(bag(ranked, "word", "rank")) == {("v", 1), ("w", 2), ("x", 2)}
    assert {row.word for row in ranking.top_k_overall(weights, n, 2).collect()} == set(
        "vwx"
    )
    assert {
        row.word for row in ranking.bottom_k_overall(weights, n, 2).collect()
    } == set("wxy")
    assert ranking.top_k_overall(weights, n, 99).count() == 4


def test_first_k_rows_drops_ties_beyond_k(weights):
    result = ranking.first_k_rows(weights, [F.desc("n"), "word"], 2)
    assert set(bag(result, "word", "place")) == {("v", 1), ("w", 2)}


def test_orders_categories_by_statistic_or_levels(weights):
    by_size = ranking.order_by_statistic(weights, "g", F.count("*"), "order")
    assert bag(by_size, "g", "order") == {("b", 1): 1, ("a", 2): 4}
    by_levels = ranking.order_by_levels(weights, "g", ["c", "b"], "order")
    assert bag(by_levels, "g", "order") == {("b", 2): 1, ("a", None): 4}
