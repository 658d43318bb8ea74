"""Distinctive terms per speech and yearly term frequency trends.

Speeches are tokenized into terms, which include words, punctuation marks and symbols.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.text import first_integer
from lexmill.operators.frequency import distinctive_terms, term_trends, tf_idf
from lexmill.operators.statistics import smooth_series
from lexmill.operators.tokens import count_words, tokenize, exclude_words
from lexmill.sources.corpus import Corpus, Folder
from lexmill.sources.word_lists import word_list

# The terms whose trends are reported by default.
TREND_TERMS = ("god", "america", "foreign", "union", "constitution", "freedom")


def speech_distinctive_terms(
    spark: SparkSession,
    folder: Folder,
    *,
    k: int = 10,
    speeches: Sequence[str] | None = None,
) -> DataFrame:
    """Return each speech's top terms by TF-IDF, excluding stop words and dashes after scoring.

    ``speeches`` filters the output by speech name; scores are still computed over all speeches.
    """
    corpus = Corpus(spark, folder)
    counts = count_words(corpus.speeches(), ["speech_name"], punctuation=True)
    excluded_words = corpus.stop_words().union(word_list(spark, ["-"]))
    scores = exclude_words(tf_idf(counts, ["speech_name"]), excluded_words)
    if speeches is not None:
        scores = scores.filter(F.col("speech_name").isin(list(speeches)))
    return distinctive_terms(scores, ["speech_name"], k).withColumnRenamed(
        "word", "term"
    )


def speech_term_trends(
    spark: SparkSession, folder: Folder, *, terms: Sequence[str] = TREND_TERMS
) -> DataFrame:
    """Compute each term's yearly relative frequency, including years with no occurrences."""
    year = first_integer("speech_name").alias("speech_year")
    speeches = (
        Corpus(spark, folder)
        .speeches()
        .select(year, "text")
        .dropna(subset="speech_year")
    )
    trends = term_trends(tokenize(speeches, punctuation=True), "speech_year", terms)
    return trends.withColumnRenamed("total", "year_total")


def speech_trend_curves(
    spark: SparkSession,
    folder: Folder,
    *,
    terms: Sequence[str] = TREND_TERMS,
    span: float = 0.75,
) -> DataFrame:
    """Fit a LOESS curve to each term's yearly relative frequency."""
    trends = speech_term_trends(spark, folder, terms=terms)
    curves = smooth_series(trends, "speech_year", "share", ["term"], span)
    return curves.select("speech_year", "term", "share", "fitted")


def speech_trend_bands(
    spark: SparkSession,
    folder: Folder,
    *,
    terms: Sequence[str] = TREND_TERMS,
    span: float = 0.75,
    level: float = 0.95,
) -> DataFrame:
    """Return each term's LOESS curve with its standard error and confidence band.

    If there are too few years to estimate a band, the fitted values are null as well.
    """
    trends = speech_term_trends(spark, folder, terms=terms)
    curves = smooth_series(trends, "speech_year", "share", ["term"], span, level)
    fitted = F.when(F.isnotnull("se"), F.col("fitted")).alias("fitted")
    return curves.select(
        "speech_year", "term", "share", fitted, "se", "df", "low", "high"
    )
