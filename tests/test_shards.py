"""Tests for sharded table lookups: correct results, and data skipping for small key sets."""

import pytest
from pyspark.sql import functions as F

from lexmill.search.shards import ShardedTable
from tests.support import scan_metric

ROW_COUNT = 400_000


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    df = spark.range(ROW_COUNT).select(
        F.format_string("%06d", "id").alias("word"), "id"
    )
    return ShardedTable.write(
        df, f"{tmp_path_factory.mktemp('shards')}/rows", ["word"], 2
    )


@pytest.mark.parametrize("count", [0, 20, 1000])
def test_lookup_returns_matching_rows_for_any_key_count(spark, stored, count):
    ids = range(7, 7 + 399 * count, 399)
    keys = spark.range(ids.start, ids.stop, ids.step).selectExpr(
        "printf('%06d', id) AS word"
    )
    by_value = stored.with_values([f"{row_id:06d}" for row_id in ids])
    for result in (by_value, stored.around(keys).join(keys, "word")):
        assert sorted(row.id for row in result.collect()) == list(ids)


def test_small_lookup_skips_most_pages_of_large_shards(spark, stored):
    words = [
        f"{row_id:06d}" for row_id in (*range(10), *range(ROW_COUNT - 10, ROW_COUNT))
    ]
    keys = spark.createDataFrame(zip(words), "word string")
    for result in (stored.with_values(words), stored.around(keys)):
        assert scan_metric(result, "numOutputRows") < ROW_COUNT / 4
