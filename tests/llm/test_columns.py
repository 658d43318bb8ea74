"""Test that rows are replicated to any number of shards, with the work spread across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexmill.llm.columns import copied
from tests.support import bag, table


@pytest.mark.parametrize("count", [1, 3, 4, 9, 10, 28])
def test_replicates_each_row_once_per_shard(spark, count):
    input_df = table(spark, "word string", [("a",), ("a",), (None,)])
    expected = Counter(
        (word, shard) for word in ("a", "a", None) for shard in range(count)
    )
    assert bag(copied(input_df, "shard", count, fan_out=3)) == expected


def test_replicas_of_one_row_are_spread_across_partitions(spark):
    replicated_df = copied(spark.range(1), "shard", 1_000_000)
    partition_sizes = [
        size
        for _, size in replicated_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000 > 4 * max(partition_sizes)
