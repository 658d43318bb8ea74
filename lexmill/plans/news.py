"""Jobs for newswire stories, their metadata, and the news archive stored as term counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.operators.frequency import distinctive_terms, tf_idf
from lexmill.operators.sentiment import POLARITIES, match_lexicon
from lexmill.operators.tokens import count_by, tokenize, exclude_words
from lexmill.sources.corpus import Corpus, Folder
from lexmill.sources.news import flatten_stories


def newswire_metadata(
    spark: SparkSession, folder: Folder, *, story_id: int | None = None
) -> DataFrame:
    """Flatten stories and their nested metadata to one row each, optionally filtering by ID."""
    stories = flatten_stories(Corpus(spark, folder).table("newswire"))
    return (
        stories if story_id is None else stories.filter(F.col("story_id") == story_id)
    )


def newswire_word_counts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count words across all stories, excluding stop words."""
    corpus = Corpus(spark, folder)
    return corpus.content_counts(corpus.stories())


def newswire_tf_idf(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute tf-idf for each word in each story, excluding stop words."""
    corpus = Corpus(spark, folder)
    scores = tf_idf(corpus.content_counts(corpus.stories(), ["story_id"]), ["story_id"])
    return scores.select("story_id", "word", "n", "corpus_n", "tf", "idf", "tf_idf")


def place_distinctive_words(
    spark: SparkSession, folder: Folder, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` words by tf-idf for the stories about each place."""
    corpus = Corpus(spark, folder)
    places = F.array_distinct(F.array_compact("places")).alias("places")
    tokens = exclude_words(
        tokenize(corpus.stories().select(places, "text")), corpus.stop_words()
    )
    counts = count_by(
        tokens.withColumn("place", F.explode("places")), ["place", "word"]
    )
    return distinctive_terms(tf_idf(counts, ["place"]), ["place"], k)


def news_sentiment_contributions(
    spark: SparkSession, folder: Folder, *, min_count: int = 200
) -> DataFrame:
    """Count the archive's frequent sentiment terms, negating the counts of negative terms."""
    corpus = Corpus(spark, folder)
    totals = count_by(corpus.archive_counts(), ["word"], "n")
    matched = match_lexicon(totals, corpus.labels("binary", POLARITIES))
    frequent_terms = count_by(matched, ["sentiment", "word"], "n").filter(
        F.col("n") >= min_count
    )
    signed_count = F.when(F.col("sentiment") == "negative", -F.col("n")).otherwise(
        F.col("n")
    )
    return frequent_terms.select(
        "sentiment", F.col("word").alias("term"), signed_count.alias("contribution")
    )
