"""Tests for row numbering and running totals, checked against plain Python references."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexmill.operators import ordering
from lexmill.operators.structure import collapse_passages, collapse_text
from lexmill.operators.tokens import count_words
from tests.support import bag, configured, table


@pytest.mark.parametrize(
    "single_level_bytes", [0, 2**64], ids=["two levels", "one level"]
)
def test_running_totals_span_block_boundaries(spark, monkeypatch, single_level_bytes):
    monkeypatch.setattr(ordering, "SINGLE_LEVEL_BYTES", single_level_bytes)
    rng = random.Random(1)
    positions = sorted(
        {rng.randint(-(2**bits), 2**bits) for bits in (8, 18, 34, 62) * 40}
    )
    rows = [
        (group, pos, rng.randint(-2, 2)) for group in ("a", None) for pos in positions
    ]
    totals, expected = Counter(), Counter()
    for group, pos, amount in rows:
        totals[group] += amount
        expected[group, pos, amount, totals[group]] += 1
    rng.shuffle(rows)

    df = table(spark, "g string, at long, amount int", rows)
    assert (
        bag(ordering.add_running_totals(df, ["g"], "at", {"total": F.col("amount")}))
        == expected
    )


@pytest.mark.parametrize(
    "single_level_bytes", [0, 2**64], ids=["two levels", "one level"]
)
def test_count_as_of_counts_markers_at_or_before_each_row(
    spark, monkeypatch, single_level_bytes
):
    monkeypatch.setattr(ordering, "SINGLE_LEVEL_BYTES", single_level_bytes)
    rng = random.Random(3)
    positions = sorted(
        {rng.randint(-(2**bits), 2**bits) for bits in (8, 18, 34, 62) * 40}
    )
    markers = [
        (g, pos, rng.choice([True, False, None]))
        for g in ("a", None)
        for pos in positions
    ]
    rows = [(group, pos) for group, pos, _ in markers for _ in range(rng.randint(0, 3))]
    expected = Counter(
        (group, pos, sum(g == group and p <= pos for g, p, marked in markers if marked))
        for group, pos in rows
    )

    df = table(spark, "g string, at long", rows[::-1])
    markers_df = table(spark, "g string, at long, marked boolean", markers)
    assert (
        bag(ordering.count_as_of(df, markers_df, F.col("marked"), ["g"], "at", "n"))
        == expected
    )


@pytest.mark.parametrize("by", [["g"], []])
def test_rows_are_numbered_across_range_partitions(spark, many_partitions, by):
    rng = random.Random(2)
    groups = ["hot"] * 6 + ["cold", None]
    rows = [
        (rng.choice(groups), rng.randint(1, 3), f"word{index}") for index in range(500)
    ]
    row_counts, expected = Counter(), Counter()
    for group, n, word in sorted(rows, key=lambda row: (-row[1], row[2])):
        key = group if by else "all"
        row_counts[key] += 1
        expected[group, n, word, row_counts[key]] += 1

    df = table(spark, "g string, n int, word string", rows)
    assert bag(ordering.number_rows(df, [F.desc("n"), "word"], "place", by)) == expected


def test_large_chapter_is_reconstructed_and_counted_in_bounded_passages(spark):
    columns = [
        "1 AS chapter",
        "9 * id AS byte_offset",
        "1 AS pos",
        "'w' || id % 977 AS word",
    ]
    tokens = spark.range(200_000).selectExpr(*columns).orderBy("word")
    passages = collapse_passages(tokens, ["chapter"])
    sorted_passages = passages.orderBy("start").collect()
    expected_text = " ".join(f"w{i % 977}" for i in range(200_000))
    assert " ".join(passage.text for passage in sorted_passages) == expected_text
    assert collapse_text(tokens, ["chapter"]).first().text == expected_text
    assert max(passage.words for passage in sorted_passages) <= 2**16 / 9 + 1
    assert dict(count_words(passages).collect()) == Counter(expected_text.split())


def test_number_runs_uses_broadcast_and_avoids_sort_merge_join(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BROADCAST_SHIFTS", 4)
    runs = [
        (1, "a", 3),
        (1, "b", 200),
        (1, "c", 2),
        (None, "d", 2),
        (2, "e", 1),
        (3, "f", 4),
    ]
    keys = [(book, run) for book, run, length in runs for _ in range(length)]
    rows = [(book, run, 1000 + i, i) for i, (book, run) in enumerate(keys)]
    lines = table(spark, "book long, run string, serial long, at long", rows)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        numbered = ordering.number_runs(lines, ["book"], "run", "serial", "number")
        plan = numbered._jdf.queryExecution().sparkPlan().toString()
        actual = bag(numbered)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    books = [book for book, _ in keys]
    assert actual == Counter(
        (book, i, books[: i + 1].count(book)) for i, book in enumerate(books)
    )
