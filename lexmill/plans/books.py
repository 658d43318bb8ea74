"""Jobs for ingesting, preprocessing and searching books."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.numeric import bucket
from lexmill.functions.text import matches, may_contain_any
from lexmill.operators.reshape import separate, unite
from lexmill.operators.structure import (
    ANY_HEADING_PATTERN,
    CHUNK_LINES,
    NUMBERED_HEADING_PATTERN,
    SECTION_LINES,
    collapse_passages,
    collapse_text,
    assign_chapters,
    is_heading,
    number_lines,
)
from lexmill.operators.tokens import count_by, tokenize, exclude_words
from lexmill.sources.books import (
    ID_IN_FILE_NAME,
    Works,
    fetch_works,
    read_book_files,
    split_lines,
    with_catalog,
    write_book_lines,
)
from lexmill.sources.corpus import CHAPTER, Corpus, Folder
from lexmill.sources.workspace import new_folder, write_table

PUBLIC_NON_FICTION = (
    "lang = 'en' AND rights = 'public' AND shelf IN ('Voyages', 'Science')"
)


def load_books(
    spark: SparkSession,
    folder: Folder,
    *,
    files: str,
    id_pattern: str = ID_IN_FILE_NAME,
    output: str | None = None,
) -> DataFrame:
    """Load the plain-text books under ``files`` into a ``book_lines`` table, with title and author.

    Other jobs read it when ``output`` is their input folder or is passed as ``Inputs.books``.
    """
    lines = read_book_files(spark, files, id_pattern)
    enriched = with_catalog(
        lines, Corpus(spark, folder).table("book_catalog"), "title", "author"
    )
    return write_book_lines(enriched, output or new_folder(spark, "books")).drop(
        "byte_offset"
    )


def split_document_lines(spark: SparkSession, folder: Folder) -> DataFrame:
    """Split documents into lines, numbered both per document and per source."""
    lines = split_lines(Corpus(spark, folder).table("documents"), "doc_id", "source")
    source_line = F.col("collection_line").alias("source_line")
    return lines.select("doc_id", "doc_line", "source", source_line, "text")


def select_works(
    spark: SparkSession,
    folder: Folder,
    *,
    works: Works = PUBLIC_NON_FICTION,
    fields: Sequence[str] = ("title", "author"),
) -> DataFrame:
    """Return the lines of the works selected by a catalog predicate or a list of ids."""
    corpus = Corpus(spark, folder)
    return fetch_works(
        corpus.table("book_lines"), corpus.table("book_catalog"), works, fields
    )


def annotate_lines(
    spark: SparkSession, folder: Folder, *, heading: str = NUMBERED_HEADING_PATTERN
) -> DataFrame:
    """Annotate each line with its line number, chapter, 10-line section and 80-line chunk."""
    return number_lines(Corpus(spark, folder).table("book_lines"), heading).select(
        "book_id",
        "byte_offset",
        "linenumber",
        "chapter",
        bucket(F.col("linenumber"), SECTION_LINES).alias("section"),
        bucket(F.col("linenumber"), CHUNK_LINES).alias("chunk"),
    )


def book_tokens(
    spark: SparkSession,
    folder: Folder,
    *,
    heading: str = NUMBERED_HEADING_PATTERN,
    output: str | None = None,
) -> DataFrame:
    """Write the ``tokens`` table: each word with its line and chapter, excluding stop words."""
    corpus = Corpus(spark, folder)
    tokens = tokenize(number_lines(corpus.table("book_lines"), heading), position="pos")
    content_tokens = exclude_words(tokens, corpus.stop_words())
    table = content_tokens.select("book_id", "linenumber", "pos", "chapter", "word")
    return write_table(table, f"{output or new_folder(spark, 'books')}/tokens")


def search_lines(
    spark: SparkSession, folder: Folder, *, pattern: str = r"eq\."
) -> DataFrame:
    """Find the raw lines that match a regex, to trace an unexpected token to its source."""
    corpus = Corpus(spark, folder)
    matching_lines = corpus.table("book_lines").filter(matches("text", pattern))
    enriched = with_catalog(matching_lines, corpus.table("book_catalog"), "author")
    return enriched.select("book_id", "byte_offset", "author", "text")


def chapter_word_counts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count content words per chapter; ``document`` combines the book title and chapter number."""
    corpus = Corpus(spark, folder)
    enriched = with_catalog(
        corpus.chapter_counts(), corpus.table("book_catalog"), "title"
    )
    return unite(enriched, "document", ["title", "chapter"]).select(
        *CHAPTER, "word", "document", "n"
    )


def chapter_document_sizes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each chapter document's word count; ``books`` above 1 indicates duplicate titles."""
    word_counts = chapter_word_counts(spark, folder).dropna(subset="document")
    documents = count_by(word_counts, ["document", "book_id"], "n").groupBy("document")
    sizes = documents.agg(F.count("*").alias("books"), F.sum("n").alias("words"))
    parsed = separate(sizes, "document", {"title": "string", "chapter": "bigint"})
    return parsed.select("document", "title", "chapter", "books", "words")


def collapse_chapter_text(spark: SparkSession, folder: Folder) -> DataFrame:
    """Concatenate each chapter's content words, removing the first apostrophe from each word."""
    return collapse_text(Corpus(spark, folder).cleaned_tokens(), CHAPTER)


def chapter_passages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the cleaned chapter text as ordered passages, which scales to any chapter length."""
    return collapse_passages(Corpus(spark, folder).cleaned_tokens(), CHAPTER)


def word_occurrences(
    spark: SparkSession, folder: Folder, *, word: str = "carriage"
) -> DataFrame:
    """Count the occurrences of ``word`` in each chapter that contains it."""
    corpus = Corpus(spark, folder)
    candidate_lines = corpus.table("book_lines").filter(
        is_heading(ANY_HEADING_PATTERN) | may_contain_any("text", [word])
    )
    counts = corpus.content_counts(assign_chapters(candidate_lines), CHAPTER).filter(
        F.col("word") == word
    )
    enriched = with_catalog(counts, corpus.table("book_catalog"), "title")
    return enriched.select(*CHAPTER, "title", "word", "n")
