"""Incremental counts over append-only input. Each load is added to the running totals.

There is no watermark, so late rows are always counted. A table directory is bound to its initial
terms or stop words, because counts computed with different lists cannot be combined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.dates import utc_week_start
from lexmill.operators.frequency import count_chosen_terms
from lexmill.operators.graphs import bigram_edges
from lexmill.operators.ngrams import count_ngrams
from lexmill.operators.tokens import count_by, count_words, tokenize, exclude_words
from lexmill.sources.binding import bind
from lexmill.sources.filesystem import Location
from lexmill.streaming.merge_table import MergeTable, sum_by


class IdfTable:
    """Total count (``n``), document frequency (``stories``) and ``idf`` for each word.

    Each story must appear in only one load. Since every load changes every IDF, the table stores
    counts, with the total story count under a null word, and computes IDF on read.
    """

    SCHEMA = "word string, n bigint, stories bigint"

    def __init__(self, spark: SparkSession, folder: str, stop_words: DataFrame):
        bind(Location(spark, folder), "settings", self.SCHEMA, stop_words)
        self.folder = folder
        self._stop_words = stop_words
        self._counts = MergeTable(spark, folder, self.SCHEMA, sum_by("word"))

    def apply(self, load: str, rows: DataFrame) -> None:
        """Add a batch of stories with ``story_id`` and ``text`` columns."""
        term_counts = exclude_words(count_words(rows, ["story_id"]), self._stop_words)
        agg_exprs = [F.sum("n").alias("n"), F.count("*").alias("stories")]
        per_word = term_counts.groupBy("word").agg(*agg_exprs)
        totals = count_by(term_counts, ["story_id"], "n").agg(*agg_exprs)
        self._counts.apply(load, per_word.unionByName(totals, allowMissingColumns=True))

    def read(self) -> DataFrame:
        """Return word counts and IDF across all committed loads."""
        counts = self._counts.read()
        n_stories = counts.filter(F.col("word").isNull()).agg(F.sum("stories")).scalar()
        return counts.dropna(subset="word").withColumn(
            "idf", F.log(n_stories / F.col("stories"))
        )


class WeeklyTrends:
    """Count (``n``) and ``share`` of each tracked term per UTC week with at least one token."""

    SCHEMA = "week_start date, term string, n bigint, week_total bigint"

    def __init__(self, spark: SparkSession, folder: str, terms: Sequence[str]):
        bind(Location(spark, folder), "settings", self.SCHEMA, sorted(set(terms)))
        self.folder = folder
        self._terms = terms
        self._counts = MergeTable(
            spark, folder, self.SCHEMA, sum_by("week_start", "term")
        )

    def apply(self, load: str, rows: DataFrame) -> None:
        """Add a batch of stories with ``published_at`` and ``text`` columns."""
        dated = rows.dropna(subset="published_at")
        tokens = tokenize(
            dated.select(utc_week_start("published_at").alias("week_start"), "text")
        )
        counts = count_chosen_terms(tokens, "week_start", self._terms)
        self._counts.apply(load, counts.withColumnRenamed("total", "week_total"))

    def read(self) -> DataFrame:
        """Return weekly term counts and shares across all committed loads."""
        return self._counts.read().withColumn("share", F.col("n") / F.col("week_total"))


class BigramEdges:
    """Graph edges for bigrams that contain no stop words and occur more than ``above`` times.

    Less frequent bigrams are also stored, since they may exceed the threshold after later loads.
    """

    SCHEMA = "word1 string, word2 string, n bigint"

    def __init__(
        self, spark: SparkSession, folder: str, stop_words: DataFrame, above: int
    ):
        bind(Location(spark, folder), "settings", self.SCHEMA, stop_words)
        self.folder = folder
        self._stop_words = stop_words
        self._above = above
        self._counts = MergeTable(spark, folder, self.SCHEMA, sum_by("word1", "word2"))

    def apply(self, load: str, rows: DataFrame) -> None:
        """Add a batch of lines with a ``text`` column."""
        self._counts.apply(load, count_ngrams(rows, 2, self._stop_words))

    def read(self) -> DataFrame:
        """Return the edges across all committed loads."""
        return bigram_edges(self._counts.read(), self._above)
