"""Tests that segmented index queries match a full scan after inserts, updates and deletes."""

import random
import re
from collections import Counter
from pathlib import Path

import pytest

from lexmill.plans import lookups
from lexmill.search.gram_index import GramIndex
from lexmill.search.segments import SegmentedIndex
from lexmill.search.word_index import WordIndex
from lexmill.sources.filesystem import Location
from lexmill.sources.load_log import LoadLog
from lexmill.sources.tables import InputError
from tests.awkward import write_tables
from tests.support import bag, failing_call, scan_metric, table

LINES_SCHEMA = "book_id long, byte_offset long, text string"
PHRASES = ["king", "the king", "door of the"]
PATTERNS = ["king d[a-z]+", "^of", ".{22}"]


def random_lines(seed, num_lines=12):
    rng = random.Random(seed)
    return [
        " ".join(rng.choices(["the", "king", "of", "door"], k=6))
        for _ in range(num_lines)
    ]


def line_rows(books):
    return [
        (book, 70 * i, text)
        for book, texts in books.items()
        for i, text in enumerate(texts)
    ]


def query_index(index):
    if isinstance(index, GramIndex):
        return bag(
            index.matching_lines(PATTERNS), "pattern_id", "book_id", "byte_offset"
        )
    return bag(
        index.concordance(PHRASES, 1), "phrase", "book_id", "word_pos", "right_context"
    )


def brute_force_search(index_cls, books):
    if index_cls is GramIndex:
        candidates = [
            (*entry, row)
            for entry in enumerate(PATTERNS, 1)
            for row in line_rows(books)
        ]
        return Counter(
            (n, *row[:2])
            for n, pattern, row in candidates
            if re.search(pattern, row[2])
        )
    hits = Counter()
    for book, lines in books.items():
        words = " ".join(lines).split()
        for phrase, size in ((phrase, len(phrase.split())) for phrase in PHRASES):
            starts = [
                pos
                for pos in range(len(words))
                if words[pos : pos + size] == phrase.split()
            ]
            hits.update(
                (phrase, book, pos + 1, "".join(words[pos + size :][:1]))
                for pos in starts
            )
    return hits


@pytest.mark.parametrize("kind", [WordIndex, GramIndex])
def test_queries_match_full_scan_after_loads_and_compaction(spark, tmp_path, kind):
    folder, books = str(tmp_path), {book: random_lines(book) for book in range(1, 6)}
    kind.build(table(spark, LINES_SCHEMA, line_rows(books)), folder, shards=3)
    loads = [
        ({1: random_lines(11, 3), 6: random_lines(6), 7: random_lines(7)}, [2, 3]),
        ({2: random_lines(12), 4: [""]}, [6, 99]),
    ]
    for i, (upserts, deleted_ids) in enumerate(loads):
        lines = table(spark, LINES_SCHEMA, line_rows(upserts))
        deletes = table(spark, "book_id long", zip(deleted_ids))
        SegmentedIndex(spark, folder, kind).apply(
            str(i), lines, deletes, size_ratio=0, shards=2
        )
        books = {
            book: texts for book, texts in books.items() if book not in deleted_ids
        } | upserts

    index = SegmentedIndex(spark, folder, kind)
    for num_unmerged in (2, 1, 0):
        index.compact(num_unmerged)
        assert len(index.segments) == num_unmerged + 1
        assert query_index(index.current()) == brute_force_search(kind, books)
    live_files = index.current().postings.rows.inputFiles()
    assert len(index.superseded_paths()) == 6
    assert not any(
        f"{path}/" in file for path in index.superseded_paths() for file in live_files
    )


def test_small_loads_are_merged_without_rewriting_large_segment(spark, tmp_path):
    index = SegmentedIndex(spark, str(tmp_path), WordIndex)
    lines = spark.range(20_000).selectExpr(
        "0L book_id", "id byte_offset", "md5(string(id)) text"
    )
    index.apply("large", lines)
    large_segment = index.segments[0]
    for book in (1, 2):
        index.apply(
            str(book), table(spark, LINES_SCHEMA, line_rows({book: ["the king"]}))
        )
    assert len(index.segments) == 2 and index.segments[0] == large_segment
    positions = index.current().places(["king"])
    assert bag(positions, "book_id", "word_pos") == {(1, 2): 1, (2, 2): 1}
    posting_files = list(Path(tmp_path, large_segment, "postings").rglob("*.parquet"))
    assert scan_metric(positions, "numFiles") <= 3 < len(posting_files)


def test_loads_are_atomic_and_idempotent(spark, tmp_path):
    def apply_load(load_id, books, deleted_ids=()):
        lines = table(spark, LINES_SCHEMA, line_rows(books))
        deletes = table(spark, "book_id long", zip(deleted_ids))
        SegmentedIndex(spark, str(tmp_path), GramIndex).apply(
            load_id, lines, deletes, shards=1
        )

    def read_indexed_texts():
        return bag(
            SegmentedIndex(spark, str(tmp_path), GramIndex).current().content.rows,
            "text",
        )

    apply_load("first", {1: ["old"]})
    with failing_call(LoadLog, "commit"), pytest.raises(OSError):
        apply_load("second", {}, [1])
    assert read_indexed_texts() == {("old",): 1}
    apply_load("second", {}, [1])
    with failing_call(Location, "write_json"):
        apply_load("first", {1: ["old"]})
    assert not read_indexed_texts()


def test_lookup_jobs_read_updated_index(spark, tmp_path):
    def write_corpus(name, books):
        (tmp_path / name).mkdir()
        return write_tables(tmp_path / name, {"book_lines": line_rows(books)})

    index_path = str(tmp_path / "index")
    initial_folder = write_corpus("first", {1: ["a king"], 2: ["king"], 3: ["king"]})
    with pytest.raises(InputError, match="holds no index"):
        lookups.update_book_indexes(spark, initial_folder, index=index_path)
    lookups.nearby_words(spark, initial_folder, output=index_path)
    update_folder = write_corpus("later", {1: ["the old", "king"]})
    summary = lookups.update_book_indexes(
        spark, update_folder, removed=[2], index=index_path
    )
    assert bag(summary) == {("words", 1, 3): 1, ("words", 3, 1): 1}
    hits = lookups.phrase_concordance(
        spark, "no books", phrases=["king"], index=index_path
    )
    expected = {(1, 2, "the old"): 1, (3, 1, ""): 1}
    assert bag(hits, "book_id", "linenumber", "left_context") == expected
