"""Transformations for the news sources: wire stories, company feeds and archived term counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmill.operators.reshape import PAGE_ROWS, nest

FEED_PREFIX = "MKT:"
ARTICLE_KEY = ("feed_key", "article_id")


def flatten_stories(newswire: DataFrame) -> DataFrame:
    """Flatten each story's ``meta`` struct and join ``places`` into a comma-separated string."""
    places = F.array_join("places", ",").alias("places")
    return newswire.select(
        "story_id", "published_at", "heading", "meta.*", places, "text"
    )


def decode_matrix_cells(cells: DataFrame, terms: DataFrame) -> DataFrame:
    """Decode stored matrix cells into ``doc_id``, ``word`` and ``n``.

    Duplicate cells are summed. Cells without a positive count or a known term are dropped.
    """
    joined = cells.filter(F.col("n") > 0).join(terms, "term_id")
    return joined.groupBy("doc_id", F.col("term").alias("word")).agg(
        F.sum("n").alias("n")
    )


def with_feed_key(companies: DataFrame) -> DataFrame:
    """Add ``feed_key``, the join key between a ticker symbol and its articles."""
    return companies.withColumn("feed_key", F.concat(F.lit(FEED_PREFIX), "symbol"))


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest fetch per feed and article, partially deduplicating before the shuffle."""
    row_num = F.row_number().over(
        Window.partitionBy(*ARTICLE_KEY).orderBy(F.desc("fetched_at"))
    )
    return (
        deliveries.withColumn("_age", row_num).filter(F.col("_age") == 1).drop("_age")
    )


def nest_corpora(
    deliveries: DataFrame, companies: DataFrame, page_size: int = PAGE_ROWS
) -> DataFrame:
    """Nest each ticker's current articles in ``corpus``, newest first (null if there are none).

    Large feeds are paginated across multiple rows, indexed by ``page``.
    """
    articles = latest_versions(deliveries).drop("fetched_at")
    order_by = [F.desc_nulls_last("published_at"), "article_id"]
    corpora = nest(articles, ["feed_key"], order_by, "corpus", page_size)
    company_corpora = with_feed_key(companies).join(corpora, "feed_key", "left")
    return company_corpora.drop("feed_key").fillna({"page": 0})
