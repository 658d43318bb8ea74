"""Streaming jobs that incrementally update their results as new input files arrive.

Each job processes all available input and returns the stored result. Rerunning with the same
``output`` resumes from the checkpoint, and fails if the terms, word lists or checkpoint
have changed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexmill.plans.phrases import COMMON_ABOVE
from lexmill.sources.corpus import Corpus, Folder
from lexmill.sources.workspace import new_folder
from lexmill.streaming.articles import ArticleStore, CompanyWordCounts, DailyPositivity
from lexmill.streaming.counts import BigramEdges, IdfTable, WeeklyTrends
from lexmill.streaming.revisions import RevisionHistory
from lexmill.streaming.runner import catch_up

WATCHED_TERMS = ("merger", "election", "profit", "loss")


def stream_article_store(
    spark: SparkSession, folder: Folder, *, output: str | None = None
) -> DataFrame:
    """Maintain each feed's latest article versions, handling duplicates, updates and late data."""
    corpus = Corpus(spark, folder)
    companies = corpus.table("companies")
    store = ArticleStore(spark, output or new_folder(spark, "articles"), companies)
    return catch_up(corpus.stream("company_articles"), store).select(
        "feed_key",
        "article_id",
        "company",
        "fetched_at",
        "published_at",
        "heading",
        "text",
    )


def stream_company_word_counts(
    spark: SparkSession, folder: Folder, *, output: str | None = None
) -> DataFrame:
    """Update each company's word counts as new and revised articles arrive."""
    corpus = Corpus(spark, folder)
    companies = corpus.table("companies")
    counts = CompanyWordCounts(
        spark, output or new_folder(spark, "company-words"), companies
    )
    return catch_up(counts.changes(corpus.stream("company_articles")), counts)


def stream_daily_positivity(
    spark: SparkSession, folder: Folder, *, output: str | None = None
) -> DataFrame:
    """Update each company's daily financial positivity score as articles arrive."""
    corpus = Corpus(spark, folder)
    output = output or new_folder(spark, "daily-positivity")
    scores = DailyPositivity(
        spark, output, corpus.table("companies"), corpus.labels("financial")
    )
    return catch_up(scores.changes(corpus.stream("company_articles")), scores)


def stream_article_revisions(
    spark: SparkSession, folder: Folder, *, output: str | None = None
) -> DataFrame:
    """Maintain each article's text history, with the financial sentiment change per revision."""
    corpus = Corpus(spark, folder)
    output = output or new_folder(spark, "revisions")
    lexicon = corpus.values().filter("lexicon = 'financial'")
    history = RevisionHistory(spark, output, corpus.table("companies"), lexicon)
    return catch_up(history.changes(corpus.stream("company_articles")), history)


def stream_term_trends(
    spark: SparkSession,
    folder: Folder,
    *,
    terms: Sequence[str] = WATCHED_TERMS,
    output: str | None = None,
) -> DataFrame:
    """Track each term's weekly relative frequency in the newswire, including zero-count weeks."""
    corpus = Corpus(spark, folder)
    trends = WeeklyTrends(spark, output or new_folder(spark, "weekly-trends"), terms)
    return catch_up(corpus.stream("newswire").select("published_at", "text"), trends)


def stream_idf_table(
    spark: SparkSession, folder: Folder, *, output: str | None = None
) -> DataFrame:
    """Incrementally update newswire word counts and IDF without rereading earlier stories."""
    corpus = Corpus(spark, folder)
    table = IdfTable(spark, output or new_folder(spark, "idf"), corpus.stop_words())
    return catch_up(corpus.stream("newswire").select("story_id", "text"), table)


def stream_bigram_graph(
    spark: SparkSession,
    folder: Folder,
    *,
    above: int = COMMON_ABOVE,
    output: str | None = None,
) -> DataFrame:
    """Update the graph of frequent bigrams as book lines arrive."""
    corpus = Corpus(spark, folder)
    stop_words = corpus.stop_words()
    edges = BigramEdges(
        spark, output or new_folder(spark, "bigram-edges"), stop_words, above
    )
    return catch_up(corpus.stream("book_lines").select("text"), edges)
