"""Keyword extraction by tf-idf for books, authors and shelves."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.numeric import round_score
from lexmill.operators.frequency import distinctive_terms, tf_idf
from lexmill.operators.ranking import order_by_levels, order_by_statistic, top_k_overall
from lexmill.operators.structure import BOOK_KEY
from lexmill.operators.tokens import count_words, exclude_words
from lexmill.plans.books import PUBLIC_NON_FICTION
from lexmill.sources.books import Works, with_catalog
from lexmill.sources.corpus import Corpus, Folder, Inputs
from lexmill.sources.word_lists import word_list
from lexmill.sources.workspace import checkpointed

# Labels of equations, figures and diagram points, which score highly in scientific books.
MARKUP_WORDS = ("eq", "co", "rc", "ac", "ak", "bn", "fig", "file", "cg", "cb", "cm")
SHELVES = ("Manners", "Voyages", "Science", "Legends")


def book_tf_idf(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute tf-idf for each word in each book."""
    scores = tf_idf(Corpus(spark, folder).book_counts(), BOOK_KEY)
    return scores.select("book_id", "word", "n", "tf", "idf", "tf_idf")


def book_distinctive_words(
    spark: SparkSession, folder: Folder, *, k: int = 15
) -> DataFrame:
    """Return each book's top words by tf-idf."""
    top_terms = distinctive_terms(book_tf_idf(spark, folder), BOOK_KEY, k)
    with_titles = with_catalog(
        top_terms, Corpus(spark, folder).table("book_catalog"), "title"
    )
    return with_titles.select("book_id", "word", "title", "n", "tf_idf", "rank")


def top_tf_idf_overall(
    spark: SparkSession, folder: Folder, *, k: int = 20
) -> DataFrame:
    """Return the top tf-idf scores across all books, ranking their words by max and mean score."""
    scores = book_tf_idf(spark, folder).select("book_id", "word", "tf_idf")
    top_terms = checkpointed(top_k_overall(scores, round_score(F.col("tf_idf")), k))
    with_max_order = order_by_statistic(
        top_terms, "word", round_score(F.max("tf_idf")), "best_order"
    )
    return order_by_statistic(
        with_max_order, "word", round_score(F.avg("tf_idf")), "mean_order"
    )


def _compute_tf_idf_by(corpus: Corpus, group_col: str) -> DataFrame:
    return tf_idf(
        count_words(corpus.having(corpus.lines(), group_col), [group_col]), [group_col]
    )


def selected_works_tf_idf(
    spark: SparkSession, folder: Folder, *, works: Works = PUBLIC_NON_FICTION
) -> DataFrame:
    """Compute tf-idf per author over the books selected by a catalogue filter or id list."""
    scores = _compute_tf_idf_by(
        Corpus(spark, replace(Inputs.of(folder), works=works)), "author"
    )
    return scores.select("author", "word", "n", "tf", "idf", "tf_idf")


def top_author_tf_idf(spark: SparkSession, folder: Folder, *, k: int = 20) -> DataFrame:
    """Return the top tf-idf scores with each author as a document, which surfaces markup tokens."""
    top_terms = top_k_overall(
        _compute_tf_idf_by(Corpus(spark, folder), "author"),
        round_score(F.col("tf_idf")),
        k,
    )
    return top_terms.select("author", "word", "n", "tf_idf")


def author_distinctive_words(
    spark: SparkSession,
    folder: Folder,
    *,
    k: int = 15,
    hidden: Sequence[str] = MARKUP_WORDS
) -> DataFrame:
    """Return each author's top words by tf-idf, removing the ``hidden`` words after scoring."""
    filtered_scores = exclude_words(
        _compute_tf_idf_by(Corpus(spark, folder), "author"), word_list(spark, hidden)
    )
    return distinctive_terms(filtered_scores, ["author"], k)


def shelf_distinctive_words(
    spark: SparkSession, folder: Folder, *, k: int = 15, panels: Sequence[str] = SHELVES
) -> DataFrame:
    """Return each shelf's top words by tf-idf, with the shelf's chart order from ``panels``."""
    top_terms = distinctive_terms(
        _compute_tf_idf_by(Corpus(spark, folder), "shelf"), ["shelf"], k
    )
    return order_by_levels(top_terms, "shelf", panels, "shelf_order")
