"""Tests for reshaping between long, wide and nested tables."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from lexmill.operators import reshape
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


def test_unite_separate_round_trip(spark):
    df = table(
        spark, "title string, chapter int", [("A.B.2", 3), ("", 1), ("Plain", 10)]
    )
    united = reshape.unite(df, "name", df.columns, ".").select("name")
    separated = reshape.separate(united, "name", dict(df.dtypes), ".")
    assert bag(separated, "title", "chapter") == bag(df)


def test_separate_returns_null_for_missing_or_unparseable_parts(spark):
    df = table(spark, "name string", [("alone",), ("a_b",), (None,)])
    separated = reshape.separate(df, "name", {"title": "string", "chapter": "int"})
    assert set(bag(separated, "title", "chapter")) == {
        ("alone", None),
        ("a", None),
        (None, None),
    }


def test_pivot_wider_adds_column_for_missing_label(weights):
    wide = reshape.pivot_wider(weights, ["g"], "word", ["v", "absent"], "n", fill=0)
    assert set(bag(wide)) == {("a", 3, 0), ("b", 0, 0)}


@pytest.mark.parametrize("page_columns", [1, 100])
def test_complete_adds_missing_combinations(spark, monkeypatch, page_columns):
    monkeypatch.setattr(reshape, "PAGE_COLUMNS", page_columns)
    counts = {("x", "a"): 1, ("x", "b"): 2, (None, "b"): 3, ("y", "c"): 4}
    df = table(
        spark,
        "word string, shelf string, n int",
        [(*key, counts[key]) for key in counts],
    )
    dimensions = [df.select(column).distinct() for column in ("word", "shelf")]
    expected = [(*key, counts.get(key)) for key in product(["x", "y", None], "abc")]
    assert bag(reshape.complete(df, *dimensions, "n")) == Counter(expected)


def test_nest_splits_large_group_into_pages(weights):
    nested = reshape.nest(weights, ["g"], ["word"], "rows", page_rows=3)
    assert set(bag(nested, "g", "page", F.size("rows"))) == {
        ("a", 0, 3),
        ("a", 1, 1),
        ("b", 0, 1),
    }
    assert bag(reshape.unnest(nested, "rows"), *weights.columns) == bag(weights)
