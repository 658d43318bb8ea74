"""Word, phrase and regex search over persisted book indexes.

Each job queries the index in the ``index`` directory without scanning the source books. If no
index is given, the job first builds one in ``output``, which later runs can pass as ``index``.
The word index and the trigram index of raw lines can share a directory. ``update_book_indexes``
keeps both up to date as books are added, updated and deleted.
"""

from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.operators.distribution import run_concurrently
from lexmill.operators.tokens import count_by, exclude_words
from lexmill.search.gram_index import GramIndex
from lexmill.search.segments import SegmentedIndex
from lexmill.search.word_index import CONTEXT_WORDS, WordIndex
from lexmill.sources.books import with_catalog
from lexmill.sources.corpus import CHAPTER, Corpus, Folder
from lexmill.sources.tables import InputError
from lexmill.sources.workspace import new_folder

# Default search phrases.
PHRASES = (
    "carriage",
    "flopson",
    "not good",
    "of the king",
    "drawing room door",
    "thou shalt not have the",
)
# Default search patterns: markup, headings, amounts, names, italics, loan words.
PATTERNS = (
    r"eq\.",
    r"(?i)^chapter [0-9ivxlc]+",
    r"[0-9][0-9,.]* (pounds|leagues)",
    r"Mrs?\. [A-Z][a-z]+",
    r"_[a-z]+_",
    r"café|山水",
)


def _get_or_build_word_index(
    corpus: Corpus, index: str | None, output: str | None
) -> WordIndex:
    if index:
        return SegmentedIndex(corpus.spark, f"{index}/words", WordIndex).current()
    return WordIndex.build(
        corpus.lines(), f"{output or new_folder(corpus.spark, 'index')}/words"
    )


def _get_or_build_gram_index(
    corpus: Corpus, index: str | None, output: str | None
) -> GramIndex:
    if index:
        return SegmentedIndex(corpus.spark, f"{index}/trigrams", GramIndex).current()
    output = output or new_folder(corpus.spark, "index")
    return GramIndex.build(corpus.lines(), f"{output}/trigrams")


def update_book_indexes(
    spark: SparkSession,
    folder: Folder,
    *,
    removed: Sequence[int] = (),
    load: str | None = None,
    compact: bool = False,
    index: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert the input books into the indexes and delete the book ids in ``removed``.

    Updates whichever indexes exist under ``index``. If ``index`` is not given, both are created in
    ``output``. Updates are idempotent: a ``load`` id that has already been applied is skipped.
    Returns the number of ``entries`` (words or lines) per index ``kind`` and book, read from the
    updated indexes.
    """
    index_root = index or output or new_folder(spark, "index")
    index_specs = {
        "words": (WordIndex, F.sum(F.size("words"))),
        "trigrams": (GramIndex, F.count("text")),
    }
    indexes = {
        kind: SegmentedIndex(spark, f"{index_root}/{kind}", index_specs[kind][0])
        for kind in index_specs
    }
    existing_kinds = [
        kind for kind, segmented_index in indexes.items() if segmented_index.segments
    ]
    if index and not existing_kinds:
        raise InputError(f"{index} holds no index")
    lines, load = Corpus(spark, folder).lines(), (
        uuid4().hex if load is None else str(load)
    )
    removed_ids = spark.createDataFrame(
        pa.table({"book_id": pa.array(removed, pa.int64())})
    )

    def update_index(kind: str) -> DataFrame:
        indexes[kind].apply(load, lines, removed_ids)
        if compact:
            indexes[kind].compact()
        rows_by_book = (
            indexes[kind]
            .current()
            .content.rows.groupBy(F.lit(kind).alias("kind"), "book_id")
        )
        return rows_by_book.agg(index_specs[kind][1].alias("entries"))

    return reduce(
        DataFrame.union,
        run_concurrently(spark, update_index, existing_kinds if index else index_specs),
    )


def phrase_concordance(
    spark: SparkSession,
    folder: Folder,
    *,
    phrases: Sequence[str] = PHRASES,
    context: int = CONTEXT_WORDS,
    index: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return every match of the given words and phrases with its left and right context."""
    matches = _get_or_build_word_index(
        Corpus(spark, folder), index, output
    ).concordance(phrases, context)
    return matches.drop("chapter")


def indexed_word_occurrences(
    spark: SparkSession,
    folder: Folder,
    *,
    words: Sequence[str] = ("carriage",),
    index: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count the given content words per chapter, like ``word_occurrences``, using index postings."""
    corpus = Corpus(spark, folder)
    postings = (
        _get_or_build_word_index(corpus, index, output)
        .places(words)
        .filter(F.col("chapter") > 0)
    )
    counts = exclude_words(count_by(postings, [*CHAPTER, "word"]), corpus.stop_words())
    with_titles = with_catalog(counts, corpus.table("book_catalog"), "title")
    return with_titles.select(*CHAPTER, "title", "word", "n")


def nearby_words(
    spark: SparkSession,
    folder: Folder,
    *,
    word: str = "good",
    other: str = "not",
    distance: int = 4,
    index: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run a proximity search for two words, e.g. to find negations that bigrams miss."""
    return _get_or_build_word_index(Corpus(spark, folder), index, output).near(
        word, other, distance
    )


def indexed_pattern_matches(
    spark: SparkSession,
    folder: Folder,
    *,
    patterns: Sequence[str] = PATTERNS,
    index: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return every match of the given regexes in the raw lines, with its position in the line."""
    return _get_or_build_gram_index(Corpus(spark, folder), index, output).all_matches(
        patterns
    )


def indexed_search_lines(
    spark: SparkSession,
    folder: Folder,
    *,
    pattern: str = r"eq\.",
    index: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return the same lines as ``search_lines``, using the trigram index to prune candidates."""
    corpus = Corpus(spark, folder)
    matches = _get_or_build_gram_index(corpus, index, output).matching_lines([pattern])
    with_authors = with_catalog(matches, corpus.table("book_catalog"), "author")
    return with_authors.select("book_id", "byte_offset", "author", "text")
