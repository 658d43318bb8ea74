"""Conversions between text, count tables and sparse document-term matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.operators.matrix import (
    TERMS_PER_PART,
    TermMatrix,
    build_vocabulary,
    rank_terms,
    summarize_matrix,
)
from lexmill.operators.structure import BOOK_KEY
from lexmill.operators.tokens import count_words
from lexmill.sources.corpus import Corpus, Folder
from lexmill.sources.matrix_market import (
    ENTRIES_PER_FILE,
    SparseMatrix,
    export_counts,
    import_counts,
)
from lexmill.sources.workspace import new_folder


def book_term_matrix(
    spark: SparkSession,
    folder: Folder,
    *,
    part_terms: int = TERMS_PER_PART,
    output: str | None = None,
) -> DataFrame:
    """Write the sparse book-term matrix as ``rows`` and ``vocabulary`` and read back its entries.

    Each stored row holds one book's entries for one ``part``, a range of ``part_terms`` term ids.
    """
    counts = Corpus(spark, folder).book_counts()
    matrix = TermMatrix.from_counts(counts, BOOK_KEY, part_terms=part_terms)
    return matrix.save(output or new_folder(spark, "book-matrix")).to_table()


def speech_term_matrix(
    spark: SparkSession, folder: Folder, *, output: str | None = None
) -> DataFrame:
    """Write the sparse speech-term matrix, including punctuation, and read back its entries."""
    counts = count_words(
        Corpus(spark, folder).speeches(), ["speech_name"], punctuation=True
    )
    matrix = TermMatrix.from_counts(counts, ["speech_name"])
    entries = matrix.save(output or new_folder(spark, "speech-matrix")).to_table()
    return entries.select("speech_name", "term", "term_id", "n")


def news_matrix_to_table(
    spark: SparkSession, folder: Folder, *, doc_id: int | None = None
) -> DataFrame:
    """Return the stored news matrix's non-zero entries as terms ranked by count per document.

    If ``doc_id`` is given, return only that document's terms.
    """
    counts = Corpus(spark, folder).archive_counts()
    filtered_counts = (
        counts if doc_id is None else counts.filter(F.col("doc_id") == doc_id)
    )
    return rank_terms(filtered_counts, ["doc_id"])


def document_vocabulary(spark: SparkSession, folder: Folder) -> DataFrame:
    """Build the document vocabulary, with dense term ids that serve as matrix column indices."""
    counts = count_words(
        Corpus(spark, folder).documents(), ["doc_id"], whole_documents=True
    )
    return build_vocabulary(counts)


def matrix_summary(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report the size and sparsity of the book and news matrices."""
    corpus = Corpus(spark, folder)
    book_summary = summarize_matrix(corpus.book_counts(), BOOK_KEY)
    news_summary = summarize_matrix(corpus.archive_counts(), ["doc_id"])
    labeled_book_summary = book_summary.select(F.lit("books").alias("matrix"), "*")
    return labeled_book_summary.unionByName(
        news_summary.withColumn("matrix", F.lit("news"))
    )


def news_matrix_exchange(
    spark: SparkSession,
    folder: Folder,
    *,
    file_entries: int = ENTRIES_PER_FILE,
    output: str | None = None,
) -> DataFrame:
    """Export the news matrix as Matrix Market files with labels and read back its entries."""
    output = output or new_folder(spark, "news-matrix")
    counts = Corpus(spark, folder).archive_counts()
    export_counts(counts, ["doc_id"], output, file_entries=file_entries)
    return import_counts(spark, output)


def load_matrix_files(spark: SparkSession, folder: Folder, *, files: str) -> DataFrame:
    """Read external Matrix Market files into ``doc_id``, ``term_id`` and ``n`` columns."""
    return SparseMatrix.read(spark, files).entries.toDF("doc_id", "term_id", "n")
