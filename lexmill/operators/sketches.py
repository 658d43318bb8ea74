"""Single-pass estimates that shuffle a fixed-size sketch per task instead of the vocabulary."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.text import ngram_columns, words
from lexmill.operators.distribution import join_summary
from lexmill.operators.tokens import count_by
from lexmill.sources.workspace import checkpointed

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
SUMMARY_BATCH_ROWS = 500_000


def estimate_distinct_ngrams(
    rows: DataFrame, by: Sequence[str], max_n: int = 3
) -> DataFrame:
    """Return exact ``occurrences`` and a ``distinct_estimate`` per group and ``gram_size``."""
    word_cols = ngram_columns(max_n)
    # Align each word with the following words, which are null past the end of the text.
    shifted_words = [
        F.slice("_words", start, F.array_size("_words")).alias(name)
        for start, name in enumerate(word_cols, start=1)
    ]
    tokenized = rows.select(*by, words("text").alias("_words"))
    ngrams = tokenized.select(*by, F.inline(F.arrays_zip(*shifted_words)))

    def hash_ngram(size: int) -> Column:
        return F.when(
            F.isnotnull(word_cols[size - 1]), F.xxhash64(*word_cols[:size])
        ).alias(f"_gram{size}")

    def aggregate_ngrams(size: int) -> Column:
        sketch = F.hll_sketch_agg(f"_gram{size}", HLL_REGISTER_BITS)
        return F.struct(
            F.lit(size).alias("gram_size"),
            F.count(f"_gram{size}").alias("occurrences"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    sizes = range(1, max_n + 1)
    groups = ngrams.select(*by, *map(hash_ngram, sizes)).groupBy(*by)
    stats = groups.agg(F.array(*map(aggregate_ngrams, sizes)).alias("_sizes"))
    return stats.select(*by, F.inline("_sizes")).filter(F.col("occurrences") > 0)


def frequent_items(rows: DataFrame, item: str, error: float) -> DataFrame:
    """Return a string column's heavy hitters, with ``n_estimate`` and the exact row ``total``.

    Estimates never overcount, and undercount by less than ``error * total``. Every value with at
    least twice that count is reported, and none with less than that count. Each task keeps
    ``1 / error`` counters (Misra and Gries, 1982), so these bounds are deterministic.
    """
    num_counters = math.ceil(1 / error)
    batch_rows = SUMMARY_BATCH_ROWS
    schema = pa.schema([("item", pa.string()), ("n", pa.int64())])

    def merge_and_prune(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("item", use_threads=False)
        counts = groups.aggregate([("n", "sum")])
        n = counts["n_sum"]
        if len(n) > num_counters:
            n = pc.subtract(n, pc.min(n.take(pc.top_k_unstable(n, num_counters + 1))))
        return pa.table([counts["item"], n], schema=schema).filter(pc.greater(n, 0))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [schema.empty_table()], 0
        for batch in batches:
            row_count += len(batch)
            buffer.append(pa.table([batch[0], pa.repeat(1, len(batch))], schema=schema))
            if sum(map(len, buffer)) > num_counters + batch_rows:
                buffer = [merge_and_prune(buffer)]
        yield from merge_and_prune(buffer).to_batches()
        yield pa.record_batch([[None], [row_count]], schema=schema)

    # A sentinel row with a null item holds each task's input row count.
    summaries = (
        rows.select(item)
        .dropna()
        .mapInArrow(summarize_partition, "item string, n bigint")
    )
    counts = checkpointed(count_by(summaries, ["item"], "n"))
    total = counts.filter(F.col("item").isNull()).agg(F.sum("n").alias("total"))
    return (
        join_summary(counts.dropna(), total)
        .filter(F.col("n") >= error * F.col("total"))
        .select(F.col("item").alias(item), F.col("n").alias("n_estimate"), "total")
    )


def estimate_quantiles(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    percentiles: Sequence[int],
    error: float,
) -> DataFrame:
    """Return exact ``n`` and an ``estimate`` within rank ``error`` per group and ``percentile``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    groups = rows.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, probabilities, math.ceil(1 / error)).alias(
            "estimate"
        ),
    )
    estimates = F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "estimate")
    return groups.select(*by, "n", F.inline(estimates))
