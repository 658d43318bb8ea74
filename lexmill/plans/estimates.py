"""Approximate statistics with error bounds, for sizing matrices and choosing thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexmill.functions.text import ngram_columns
from lexmill.operators.frequency import term_frequency
from lexmill.operators.ngrams import tokenize_ngrams
from lexmill.operators.reshape import unite
from lexmill.operators.sketches import (
    estimate_distinct_ngrams,
    estimate_quantiles,
    frequent_items,
)
from lexmill.operators.structure import BOOK_KEY
from lexmill.operators.tokens import count_words
from lexmill.sources.books import with_catalog
from lexmill.sources.corpus import Corpus, Folder


def approx_vocabulary_sizes(
    spark: SparkSession, folder: Folder, *, longest: int = 3
) -> DataFrame:
    """Estimate the number of distinct words, bigrams and trigrams per shelf."""
    corpus = Corpus(spark, folder)
    lines = with_catalog(corpus.lines(), corpus.table("book_catalog"), "shelf")
    return estimate_distinct_ngrams(
        lines.fillna({"shelf": "(none)"}), ["shelf"], longest
    )


def approx_frequent_trigrams(
    spark: SparkSession, folder: Folder, *, error: float = 0.0001
) -> DataFrame:
    """Return the most frequent trigrams, with count error below ``error`` times the total."""
    trigrams = tokenize_ngrams(Corpus(spark, folder).lines(), 3)
    return frequent_items(
        unite(trigrams, "trigram", ngram_columns(3), " "), "trigram", error
    )


def approx_tf_quantiles(
    spark: SparkSession,
    folder: Folder,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    error: float = 0.0001,
) -> DataFrame:
    """Estimate quantiles of per-book term frequencies for each shelf."""
    corpus = Corpus(spark, folder)
    counts = count_words(corpus.having(corpus.lines(), "shelf"), ["shelf", *BOOK_KEY])
    frequencies = term_frequency(counts, BOOK_KEY)
    quantiles = estimate_quantiles(frequencies, "tf", ["shelf"], percentiles, error)
    renamed = quantiles.withColumnsRenamed({"n": "cells", "estimate": "tf_estimate"})
    return renamed.select("shelf", "percentile", "cells", "tf_estimate")
