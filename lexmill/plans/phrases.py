"""N-gram and bigram graph jobs for the book corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.text import has_digit
from lexmill.operators.centrality import page_rank
from lexmill.operators.frequency import tf_idf
from lexmill.operators.graphs import (
    bigram_edges,
    connected_components,
    vertices,
    write_graph,
)
from lexmill.operators.ngrams import (
    filter_bigrams,
    count_ngrams,
    tokenize_ngrams_across_lines,
)
from lexmill.operators.reshape import unite
from lexmill.operators.structure import BOOK_KEY
from lexmill.operators.tokens import count_by, flag_words, exclude_words
from lexmill.sources.corpus import Corpus, Folder
from lexmill.sources.workspace import new_folder

BIGRAM = ("word1", "word2")
COMMON_ABOVE = 20


def bigram_counts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count bigrams across all books and flag those that contain no stop words."""
    corpus = Corpus(spark, folder)
    counts = count_ngrams(corpus.lines(), 2)
    word1_flagged = flag_words(counts, corpus.stop_words(), "stop1", "word1")
    flagged = flag_words(word1_flagged, corpus.stop_words(), "stop2", "word2")
    return flagged.select(
        *BIGRAM, "n", (~F.col("stop1") & ~F.col("stop2")).alias("stop_free")
    )


def trigram_counts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count trigrams without stop words across all books."""
    corpus = Corpus(spark, folder)
    return count_ngrams(corpus.lines(), 3, corpus.stop_words())


def bigrams_across_lines(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count bigrams without stop words, including those that span line breaks."""
    corpus = Corpus(spark, folder)
    bigrams = exclude_words(
        tokenize_ngrams_across_lines(corpus.lines(), 2), corpus.stop_words(), BIGRAM
    )
    return bigrams.groupBy(*BIGRAM).agg(
        F.count("*").alias("n"), F.count_if("spanning").alias("n_spanning")
    )


def preceding_words(
    spark: SparkSession, folder: Folder, *, target: str = "street"
) -> DataFrame:
    """Count the words that immediately precede ``target`` in each book, excluding stop words."""
    corpus = Corpus(spark, folder)
    bigrams = filter_bigrams(corpus.table("book_lines"), "word2", [target])
    content_bigrams = exclude_words(bigrams, corpus.stop_words(), BIGRAM)
    return count_by(
        content_bigrams.withColumnRenamed("word1", "word"), ["book_id", "word"]
    )


def following_words(
    spark: SparkSession, folder: Folder, *, target: str = "not"
) -> DataFrame:
    """Count the words that immediately follow ``target`` across all books."""
    bigrams = filter_bigrams(
        Corpus(spark, folder).table("book_lines"), "word1", [target]
    )
    return count_by(bigrams.withColumnRenamed("word2", "word"), ["word"])


def bigram_tf_idf(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute tf-idf for each book's bigrams, excluding those that contain stop words."""
    corpus = Corpus(spark, folder)
    bigrams = count_ngrams(corpus.lines(), 2, corpus.stop_words(), BOOK_KEY)
    counts = unite(bigrams, "bigram", BIGRAM, " ")
    return tf_idf(counts, BOOK_KEY, "bigram").select(
        "book_id", "bigram", "n", "tf", "idf", "tf_idf"
    )


def _build_library_edges(corpus: Corpus, above: int) -> DataFrame:
    return bigram_edges(count_ngrams(corpus.lines(), 2, corpus.stop_words()), above)


def bigram_graph(
    spark: SparkSession,
    folder: Folder,
    *,
    above: int = COMMON_ABOVE,
    output: str | None = None
) -> DataFrame:
    """Write the graph of frequent bigrams as ``edges`` and ``vertices``, and return the edges."""
    edges = _build_library_edges(Corpus(spark, folder), above)
    return write_graph(edges, output or new_folder(spark, "bigram-graph")).edges


def bigram_graph_vertices(
    spark: SparkSession, folder: Folder, *, above: int = COMMON_ABOVE
) -> DataFrame:
    """Return the vertices of the bigram graph with their in-degree and out-degree."""
    return vertices(_build_library_edges(Corpus(spark, folder), above))


def book_bigram_graphs(
    spark: SparkSession, folder: Folder, *, above: int = 40, output: str | None = None
) -> DataFrame:
    """Write one bigram graph per book and return the edges.

    Tokens that contain digits, such as verse numbers, are excluded.
    """
    corpus = Corpus(spark, folder)
    edges = bigram_edges(
        count_ngrams(corpus.lines(), 2, corpus.stop_words(), BOOK_KEY), above
    )
    filtered_edges = edges.filter(~has_digit("src") & ~has_digit("dst"))
    return write_graph(
        filtered_edges, output or new_folder(spark, "book-graphs"), BOOK_KEY
    ).edges


def word_clusters(
    spark: SparkSession, folder: Folder, *, above: int = COMMON_ABOVE
) -> DataFrame:
    """Cluster words by connected component in the graph of frequent bigrams."""
    clusters = connected_components(_build_library_edges(Corpus(spark, folder), above))
    return clusters.withColumnRenamed("name", "word")


def word_centrality(
    spark: SparkSession, folder: Folder, *, damping: float = 0.85
) -> DataFrame:
    """Rank words by their PageRank in the weighted graph of all bigrams without stop words."""
    ranks = page_rank(
        _build_library_edges(Corpus(spark, folder), above=0), damping=damping
    )
    return ranks.withColumnRenamed("name", "word")
