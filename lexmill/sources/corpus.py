"""Access to an input folder's tables and the derived DataFrames that jobs use as input."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.text import remove_first
from lexmill.operators.distribution import broadcast_if_small, spread
from lexmill.operators.ordering import block_index
from lexmill.operators.structure import assign_chapters
from lexmill.operators.tokens import count_words, tokenize, exclude_words
from lexmill.sources.books import Works, fetch_works
from lexmill.sources.filesystem import Location
from lexmill.sources.news import with_feed_key, latest_versions, decode_matrix_cells
from lexmill.sources.tables import (
    FILES_PER_BATCH,
    InputError,
    check_tables,
    read_table,
    stream_table,
    table_path,
)
from lexmill.sources.word_lists import labelled_lexicon, scored_lexicon, valued_lexicons

CHAPTER = ("book_id", "chapter")


@dataclass(frozen=True)
class Inputs:
    """An input folder with read options. Every job accepts this in place of a folder path.

    ``works`` filters the books by a catalogue predicate or a list of ids, so that idf,
    correlations and topics are computed on that subset only. ``books`` overrides the folder that
    ``book_lines`` is read from, for example with the output of ``load_books``.
    """

    folder: str
    works: Works | None = None
    books: str | None = None
    files_per_batch: int = FILES_PER_BATCH

    @classmethod
    def of(cls, folder: "Folder") -> "Inputs":
        """Return an ``Inputs`` unchanged, or wrap a folder path with the default options."""
        return folder if isinstance(folder, Inputs) else cls(folder)

    def folder_of(self, name: str) -> str:
        """Return the folder that contains the named table."""
        return self.books if self.books and name == "book_lines" else self.folder


Folder = str | Inputs


class Corpus:
    """The input tables in a folder. Texts are partitioned across cores for tokenization."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self.folder = folder
        self.inputs = Inputs.of(folder)
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a table as stored, except that ``book_lines`` is filtered to the selected works."""
        if name not in self._opened:
            df = read_table(self.spark, self.inputs.folder_of(name), name)
            if self._is_selected(name):
                df = fetch_works(df, self.table("book_catalog"), self.inputs.works)
            self._opened[name] = df
        return self._opened[name]

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return Location(
            self.spark, table_path(self.inputs.folder_of(name), name)
        ).exists()

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming file source."""
        if self._is_selected(name):
            raise InputError("a stream of book lines cannot be limited to some works")
        folder = self.inputs.folder_of(name)
        return stream_table(self.spark, folder, name, self.inputs.files_per_batch)

    def version(self, names: Sequence[str]) -> str:
        """Validate the tables and return a version string covering them and the works filter."""
        if any(map(self._is_selected, names)):
            names = [*names, "book_catalog"]
        for folder, folder_tables in groupby(names, self.inputs.folder_of):
            check_tables(self.spark, folder, folder_tables)
        paths = [table_path(self.inputs.folder_of(name), name) for name in names]
        return repr(
            [
                self.inputs.works,
                *[Location(self.spark, path).version() for path in paths],
            ]
        )

    def _is_selected(self, name: str) -> bool:
        return name == "book_lines" and self.inputs.works is not None

    def stop_words(self) -> DataFrame:
        """Return the words from all stop word lists."""
        return self.table("stop_words").select("word")

    def labels(self, lexicon: str, labels: Sequence[str] | None = None) -> DataFrame:
        """Return a labelled lexicon, optionally filtered to the given labels."""
        return labelled_lexicon(self.table("sentiment_lexicon"), lexicon, labels)

    def scores(self, lexicon: str = "scored") -> DataFrame:
        """Return a scored lexicon."""
        return scored_lexicon(self.table("sentiment_lexicon"), lexicon)

    def values(self) -> DataFrame:
        """Return the entries of all lexicons with their score or polarity as a numeric value."""
        return valued_lexicons(self.table("sentiment_lexicon"))

    def lines(self) -> DataFrame:
        """Return the lines of all books."""
        return spread(self.table("book_lines"), "book_id", block_index("byte_offset"))

    def having(self, df: DataFrame, field: str) -> DataFrame:
        """Add a catalogue field, keeping only the books where it is not null."""
        return fetch_works(df, self.table("book_catalog"), F.isnotnull(field), [field])

    def book_counts(self) -> DataFrame:
        """Return word counts per book, including stop words."""
        return count_words(self.lines(), ["book_id"])

    def content_counts(self, texts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return word counts for ``texts``, excluding stop words."""
        return exclude_words(count_words(texts, by), self.stop_words())

    def chapter_counts(self) -> DataFrame:
        """Return word counts per chapter, excluding stop words."""
        return self.content_counts(assign_chapters(self.table("book_lines")), CHAPTER)

    def cleaned_tokens(self) -> DataFrame:
        """Tokenize the chapters, drop stop words and remove each token's first apostrophe.

        ``pos`` is the token's position within its line.
        """
        tokens = tokenize(assign_chapters(self.table("book_lines")), position="pos")
        content_tokens = exclude_words(tokens, self.stop_words())
        return content_tokens.withColumn("word", remove_first("word", "'"))

    def documents(self) -> DataFrame:
        """Return the multilingual full-text documents."""
        return spread(self.table("documents"), "doc_id")

    def speeches(self) -> DataFrame:
        """Return the public speeches."""
        return spread(self.table("speeches"), "speech_name")

    def stories(self) -> DataFrame:
        """Return the newswire stories."""
        return spread(self.table("newswire"), "story_id")

    def articles(self) -> DataFrame:
        """Return each listed-company article's latest version, with ``symbol`` and ``company``."""
        feeds = broadcast_if_small(with_feed_key(self.table("companies")))
        return latest_versions(self.table("company_articles").join(feeds, "feed_key"))

    def archive_counts(self) -> DataFrame:
        """Return word counts for archived news items, decoded from a sparse matrix."""
        return decode_matrix_cells(
            self.table("news_cells"), broadcast_if_small(self.table("news_terms"))
        )
