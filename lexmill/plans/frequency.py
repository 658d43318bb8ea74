"""Word frequencies across the library, with comparisons by book, shelf and author."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.operators.distribution import broadcast_if_small
from lexmill.operators.frequency import (
    compare_proportions,
    correlate_proportions,
    fit_zipf,
    frequency_ranks,
    term_frequency,
    trim_to_letters,
)
from lexmill.operators.ranking import top_k_per_group
from lexmill.operators.statistics import histogram
from lexmill.operators.structure import BOOK_KEY
from lexmill.operators.tokens import count_words
from lexmill.sources.corpus import Corpus, Folder
from lexmill.sources.word_lists import standard_stop_words

# Maps language codes to the names of Spark's built-in stop word lists.
STOP_LISTS = {"en": "english", "fr": "french", "de": "german", "es": "spanish"}


def word_frequencies(
    spark: SparkSession, folder: Folder, *, frequent_above: int = 600
) -> DataFrame:
    """Count and rank content words across all books, flagging those frequent enough to chart."""
    corpus = Corpus(spark, folder)
    ranked = frequency_ranks(corpus.content_counts(corpus.lines()), "place")
    return ranked.withColumn("frequent", F.col("n") > frequent_above)


def shelf_top_words(spark: SparkSession, folder: Folder, *, k: int = 20) -> DataFrame:
    """Return the most frequent content words per shelf."""
    corpus = Corpus(spark, folder)
    counts = corpus.content_counts(corpus.having(corpus.lines(), "shelf"), ["shelf"])
    return top_k_per_group(counts, F.col("n"), k, ["shelf"])


def word_cloud_weights(
    spark: SparkSession, folder: Folder, *, k: int = 100
) -> DataFrame:
    """Return the top content words with word cloud weights normalised by the maximum count."""
    corpus = Corpus(spark, folder)
    top_words = (
        corpus.content_counts(corpus.lines()).orderBy(F.desc("n"), "word").limit(k)
    )
    return top_words.withColumn(
        "weight", F.col("n") / top_words.agg(F.max("n")).scalar()
    )


def _count_alphabetic_words(corpus: Corpus, group_col: str) -> DataFrame:
    counts = corpus.content_counts(
        corpus.having(corpus.lines(), group_col), [group_col]
    )
    return trim_to_letters(counts, [group_col])


def compare_shelf_frequencies(
    spark: SparkSession, folder: Folder, *, baseline: str = "Manners"
) -> DataFrame:
    """Compare each shelf's word proportions with those of a baseline shelf."""
    counts = _count_alphabetic_words(Corpus(spark, folder), "shelf")
    comparison = compare_proportions(counts, "shelf", baseline)
    return comparison.select(
        "shelf", "word", "proportion", "baseline_proportion", "abs_diff"
    )


def author_frequency_correlation(
    spark: SparkSession, folder: Folder, *, baseline: str = "Vellacourt, Isaudre"
) -> DataFrame:
    """Test the correlation between each author's word proportions and a baseline author's."""
    counts = _count_alphabetic_words(Corpus(spark, folder), "author")
    return correlate_proportions(counts, "author", baseline)


def term_frequency_histogram(
    spark: SparkSession, folder: Folder, *, upper: float = 0.0009, bins: int = 30
) -> DataFrame:
    """Compute a term frequency histogram for each book's long tail of rare words."""
    frequencies = term_frequency(Corpus(spark, folder).book_counts(), BOOK_KEY)
    return histogram(frequencies, "tf", upper, bins, BOOK_KEY)


def zipf_ranks(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the count, term frequency and frequency rank of each word per book."""
    return frequency_ranks(
        term_frequency(Corpus(spark, folder).book_counts(), BOOK_KEY), "rank", BOOK_KEY
    )


def zipf_fit(
    spark: SparkSession, folder: Folder, *, above: int = 10, below: int = 500
) -> DataFrame:
    """Fit Zipf's law to the ranks between ``above`` and ``below``, pooled across all books."""
    return fit_zipf(Corpus(spark, folder).book_counts(), BOOK_KEY, above, below)


def language_top_words(
    spark: SparkSession,
    folder: Folder,
    *,
    k: int = 20,
    stop_lists: Mapping[str, str] = STOP_LISTS
) -> DataFrame:
    """Return the most frequent document words per language, excluding its standard stop words."""
    counts = count_words(Corpus(spark, folder).documents(), ["lang"])
    for lang_code, language in stop_lists.items():
        stop_words = standard_stop_words(spark, language).withColumn(
            "lang", F.lit(lang_code)
        )
        counts = counts.join(
            broadcast_if_small(stop_words), ["lang", "word"], "left_anti"
        )
    return top_k_per_group(counts, F.col("n"), k, ["lang"])
