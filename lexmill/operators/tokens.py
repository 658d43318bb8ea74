"""Tokenization, word counts and word-list filtering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.text import words
from lexmill.operators.distribution import broadcast_if_small, split_by_key_uniqueness


def tokenize(
    rows: DataFrame,
    text: str = "text",
    position: str | None = None,
    punctuation: bool = False,
) -> DataFrame:
    """Explode the text column into one ``word`` per row, keeping the other columns.

    ``position`` names an optional output column for the word's 1-based position in its text.
    """
    passthrough_cols = [column for column in rows.columns if column != text]
    tokens = words(text, punctuation)
    if position is None:
        return rows.select(*passthrough_cols, F.explode(tokens).alias("word"))
    exploded = rows.select(
        *passthrough_cols, F.posexplode(tokens).alias(position, "word")
    )
    return exploded.withColumn(position, F.col(position) + 1)


def count_by(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return ``n`` per key: the row count, or the sum of the ``weight`` column if given."""
    return rows.groupBy(*keys).agg(
        (F.sum(weight) if weight else F.count("*")).alias("n")
    )


def count_words(
    rows: DataFrame,
    by: Sequence[str] = (),
    text: str = "text",
    punctuation: bool = False,
    whole_documents: bool = False,
) -> DataFrame:
    """Count word occurrences per group, returning the ``by`` columns, ``word`` and ``n``.

    ``whole_documents`` is an optimization for materialized tables in which most groups have one
    row, and does not change the result. Those groups are counted within the row, so their counts
    are neither buffered nor shuffled.
    """
    if whole_documents:
        single_row_groups, multi_row_groups = split_by_key_uniqueness(
            rows.select(*by, text), by
        )
        single_row_counts = _count_within_rows(
            single_row_groups, by, words(text, punctuation)
        )
        return single_row_counts.unionByName(
            count_words(multi_row_groups, by, text, punctuation)
        )
    tokens = tokenize(rows.select(*by, text), text, punctuation=punctuation)
    return count_by(tokens, [*by, "word"])


def _count_within_rows(rows: DataFrame, by: Sequence[str], tokens: Column) -> DataFrame:
    """Count each row's words by sorting and run-length encoding them."""

    def is_run_boundary(index: Column) -> Column:
        return ~F.get("_words", index - 1).eqNullSafe(F.get("_words", index))

    run_boundaries = F.filter(
        F.sequence(F.lit(0), F.array_size("_words")), is_run_boundary
    )
    run_ends = F.slice("_edges", 2, F.array_size("_edges"))
    run_start = F.get("_edges", F.col("_run"))
    run_length = (F.col("_end") - run_start).cast("bigint")
    return (
        rows.select(*by, F.sort_array(tokens).alias("_words"))
        .withColumn("_edges", run_boundaries)
        .select("*", F.posexplode(run_ends).alias("_run", "_end"))
        .select(*by, F.get("_words", run_start).alias("word"), run_length.alias("n"))
    )


def exclude_words(
    rows: DataFrame, word_list: DataFrame, columns: Sequence[str] = ("word",)
) -> DataFrame:
    """Drop rows where any of ``columns`` matches a ``word`` in ``word_list``."""
    lookup = broadcast_if_small(word_list.select(F.col("word").alias("_listed")))
    for column in columns:
        rows = rows.join(lookup, F.col(column) == F.col("_listed"), "left_anti")
    return rows


def keep_words(rows: DataFrame, word_list: DataFrame) -> DataFrame:
    """Keep rows whose ``word`` is in ``word_list``. Duplicate entries do not duplicate rows."""
    return rows.join(broadcast_if_small(word_list.select("word")), "word", "left_semi")


def flag_words(
    rows: DataFrame, word_list: DataFrame, output_col: str, column: str = "word"
) -> DataFrame:
    """Flag rows whose ``column`` is in ``word_list``. Duplicate entries do not duplicate rows."""
    lookup = broadcast_if_small(
        word_list.select(F.col("word").alias("_listed")).distinct()
    )
    return (
        rows.join(lookup, F.col(column) == F.col("_listed"), "left")
        .withColumn(output_col, F.col("_listed").isNotNull())
        .drop("_listed")
    )
