"""Word co-occurrence within ten-line sections, regardless of adjacency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.numeric import round_score
from lexmill.functions.text import may_contain_any
from lexmill.operators.extreme_pairs import avoiding_pairs, commonest_pairs
from lexmill.operators.graphs import write_graph
from lexmill.operators.pairs import (
    pairwise_correlation,
    pairwise_count,
    pairwise_correlation_for_words,
    pairwise_count_for_words,
    strong_correlations,
)
from lexmill.operators.ranking import top_k_per_group
from lexmill.operators.structure import BOOK_KEY, assign_sections
from lexmill.operators.tokens import tokenize, exclude_words
from lexmill.sources.corpus import Corpus, Folder
from lexmill.sources.workspace import new_folder

SECTION = ("book_id", "section")
MIN_OCCURRENCES = 20
# Default target words for the word association jobs.
CHOSEN_WORDS = ("elizabeth", "pounds", "married", "pride")


def _tokenize_sections(corpus: Corpus) -> DataFrame:
    return exclude_words(
        tokenize(assign_sections(corpus.table("book_lines"))), corpus.stop_words()
    )


def section_word_pairs(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count the sections in which each pair of content words co-occurs, per book."""
    return pairwise_count(
        _tokenize_sections(Corpus(spark, folder)), ["section"], BOOK_KEY
    )


def cooccurring_words(
    spark: SparkSession, folder: Folder, *, word: str = "elizabeth"
) -> DataFrame:
    """Count the sections where ``word`` co-occurs with each other content word, across all books."""
    corpus = Corpus(spark, folder)
    lines = assign_sections(corpus.table("book_lines"))
    candidate_sections = lines.filter(may_contain_any("text", [word])).select(*SECTION)
    tokens = tokenize(lines.join(candidate_sections, list(SECTION), "left_semi"))
    return pairwise_count_for_words(
        exclude_words(tokens, corpus.stop_words()), SECTION, [word]
    )


def word_correlations(
    spark: SparkSession, folder: Folder, *, min_count: int = MIN_OCCURRENCES
) -> DataFrame:
    """Compute pairwise correlations between frequent words within each book."""
    return pairwise_correlation(
        _tokenize_sections(Corpus(spark, folder)), ["section"], BOOK_KEY, min_count
    )


def word_associates(
    spark: SparkSession,
    folder: Folder,
    *,
    words: Sequence[str] = CHOSEN_WORDS,
    k: int = 6,
    min_count: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Return the words most correlated with each target word across all books."""
    pairs = pairwise_correlation_for_words(
        _tokenize_sections(Corpus(spark, folder)), SECTION, words, min_count
    )
    return top_k_per_group(pairs, round_score(F.col("correlation")), k, ["item1"]).drop(
        "rank"
    )


def word_correlation_lookup(
    spark: SparkSession,
    folder: Folder,
    *,
    word: str = "elizabeth",
    min_count: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Correlate ``word`` with every frequent word across all books, keeping negative values."""
    return pairwise_correlation_for_words(
        _tokenize_sections(Corpus(spark, folder)), SECTION, [word], min_count
    )


def book_word_associates(
    spark: SparkSession,
    folder: Folder,
    *,
    words: Sequence[str] = CHOSEN_WORDS,
    k: int = 6,
    min_count: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Return the words most correlated with each target word within each book."""
    tokens = _tokenize_sections(Corpus(spark, folder))
    pairs = pairwise_correlation_for_words(
        tokens, ["section"], words, min_count, BOOK_KEY
    )
    return top_k_per_group(
        pairs, round_score(F.col("correlation")), k, [*BOOK_KEY, "item1"]
    ).drop("rank")


def correlation_graph(
    spark: SparkSession,
    folder: Folder,
    *,
    above: float = 0.15,
    min_count: int = MIN_OCCURRENCES,
    output: str | None = None,
) -> DataFrame:
    """Write the word correlation graph as ``edges`` and ``vertices`` and return the edges."""
    pairs = strong_correlations(
        _tokenize_sections(Corpus(spark, folder)), SECTION, above, min_count
    )
    edges = pairs.withColumnsRenamed({"item1": "src", "item2": "dst"})
    return write_graph(edges, output or new_folder(spark, "correlation-graph")).edges


def book_strong_correlations(
    spark: SparkSession,
    folder: Folder,
    *,
    above: float = 0.15,
    min_count: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Return only the pairs of frequent words whose correlation exceeds ``above``, per book."""
    tokens = _tokenize_sections(Corpus(spark, folder))
    return strong_correlations(tokens, ["section"], above, min_count, BOOK_KEY)


def commonest_word_pairs(
    spark: SparkSession, folder: Folder, *, k: int = 1000
) -> DataFrame:
    """Return the content word pairs that co-occur in the most sections across all books."""
    return commonest_pairs(_tokenize_sections(Corpus(spark, folder)), SECTION, k)


def avoiding_word_pairs(
    spark: SparkSession,
    folder: Folder,
    *,
    below: float = -0.05,
    min_count: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Return negatively correlated frequent words across all books, even if they never co-occur."""
    return avoiding_pairs(
        _tokenize_sections(Corpus(spark, folder)), SECTION, below, min_count
    )


def book_avoiding_words(
    spark: SparkSession,
    folder: Folder,
    *,
    below: float = -0.15,
    min_count: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Return negatively correlated frequent words per book, e.g. words from separate storylines."""
    tokens = _tokenize_sections(Corpus(spark, folder))
    return avoiding_pairs(tokens, ["section"], below, min_count, BOOK_KEY)
