"""Incremental tables over company feeds with duplicate, revised and out-of-order articles.

There is no watermark: the most recently fetched version is used, however late it arrives.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.dates import utc_day
from lexmill.functions.numeric import balance
from lexmill.functions.text import has_digit
from lexmill.operators.distribution import broadcast_if_small
from lexmill.operators.reshape import pivot_wider
from lexmill.operators.sentiment import POLARITIES, match_lexicon
from lexmill.operators.tokens import count_by, tokenize
from lexmill.sources.binding import bind
from lexmill.sources.filesystem import Location
from lexmill.sources.news import ARTICLE_KEY, with_feed_key, latest_versions
from lexmill.sources.tables import SCHEMAS
from lexmill.sources.workspace import staged_briefly
from lexmill.streaming.merge_table import MergeTable, sum_by
from lexmill.streaming.versions import signed_changes

DELIVERY_SCHEMA = SCHEMAS["company_articles"]


def _feeds(companies: DataFrame) -> DataFrame:
    return broadcast_if_small(with_feed_key(companies).select("feed_key", "company"))


class ArticleStore:
    """The latest version of each feed's articles. Unmatched deliveries are stored separately.

    Changes to the company list apply only to subsequent loads.
    """

    def __init__(self, spark: SparkSession, folder: str, companies: DataFrame):
        bind(Location(spark, folder), "settings")
        self.folder = folder
        self._feeds = _feeds(companies)
        self._articles = MergeTable(
            spark,
            f"{folder}/articles",
            f"{DELIVERY_SCHEMA}, company string",
            latest_versions,
        )
        self._unmatched = MergeTable(
            spark,
            f"{folder}/unmatched",
            DELIVERY_SCHEMA,
            lambda deliveries: deliveries.distinct(),
        )

    def apply(self, load: str, rows: DataFrame) -> None:
        """Upsert a batch of deliveries."""
        self._unmatched.apply(load, rows.join(self._feeds, "feed_key", "left_anti"))
        self._articles.apply(load, rows.join(self._feeds, "feed_key"))

    def read(self) -> DataFrame:
        """Return the current articles with their ``company``."""
        return self._articles.read()

    def unmatched(self) -> DataFrame:
        """Return the distinct deliveries whose feed matched no company at ingestion time."""
        return self._unmatched.read()


class ArticleCounts(ABC):
    """Base class for counts over current articles, where a revision retracts the previous version.

    The previous version is read from the stream's keyed state, so processing cost scales with batch
    size. Changes to the company list apply only to subsequent loads.
    """

    SCHEMA: str
    KEYS: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        companies: DataFrame,
        *lookups: DataFrame,
    ):
        bind(Location(spark, folder), "settings", self.SCHEMA, *lookups)
        self.folder = folder
        self._feeds = _feeds(companies)
        self._counts = MergeTable(
            spark, f"{folder}/counts", self.SCHEMA, sum_by(*self.KEYS)
        )

    @abstractmethod
    def count(self, revisions: DataFrame) -> DataFrame:
        """Compute count deltas from signed article versions."""

    def changes(self, deliveries: DataFrame) -> DataFrame:
        """Build a stateful changelog of ``company``, publication ``day``, ``text`` and ``sign``.

        Deliveries from unknown feeds are dropped.
        """
        versions = deliveries.join(self._feeds, "feed_key").select(
            *ARTICLE_KEY,
            "fetched_at",
            "company",
            utc_day("published_at").alias("day"),
            "text",
        )
        return signed_changes(versions, ARTICLE_KEY, "fetched_at")

    def apply(self, load: str, rows: DataFrame) -> None:
        """Update the counts with one batch of ``changes``."""
        # Staging evaluates the stateful query exactly once, even for a replayed batch.
        with staged_briefly(rows, "revisions") as revisions:
            self._counts.apply(load, self.count(revisions))

    def read(self) -> DataFrame:
        """Return the counts for the current articles."""
        return self._counts.read()


class CompanyWordCounts(ArticleCounts):
    """Word counts over each company's articles, excluding words that contain digits."""

    SCHEMA = "company string, word string, n bigint"
    KEYS = ("company", "word")

    def count(self, revisions: DataFrame) -> DataFrame:
        """Compute word count deltas per company."""
        tokens = tokenize(revisions.select("company", "sign", "text"))
        return count_by(tokens.filter(~has_digit("word")), self.KEYS, "sign")


class DailyPositivity(ArticleCounts):
    """Article counts, sentiment word counts and net score per company and UTC publication day."""

    SCHEMA = (
        "company string, day date, articles bigint, positive bigint, negative bigint"
    )
    KEYS = ("company", "day")

    def __init__(
        self, spark: SparkSession, folder: str, companies: DataFrame, lexicon: DataFrame
    ):
        self._lexicon = lexicon.filter(F.col("sentiment").isin(*POLARITIES))
        super().__init__(spark, folder, companies, self._lexicon)

    def count(self, revisions: DataFrame) -> DataFrame:
        """Compute daily count deltas per company, skipping versions with no publication date."""
        dated = revisions.dropna(subset="day")
        matched = match_lexicon(tokenize(dated), self._lexicon)
        labels = matched.select(*self.KEYS, "sign", F.col("sentiment").alias("counter"))
        articles = dated.select(*self.KEYS, "sign", F.lit("articles").alias("counter"))
        counters = ("articles", *POLARITIES)
        return pivot_wider(
            articles.union(labels), self.KEYS, "counter", counters, "sign", fill=0
        )

    def read(self) -> DataFrame:
        """Return the daily counts with a sentiment ``score`` between -1 and 1."""
        return (
            super()
            .read()
            .withColumn("score", balance(F.col("positive"), F.col("negative")))
        )
