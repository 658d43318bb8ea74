"""Tests that the positional index matches a full scan while reading only a few files."""

import random
from collections import Counter
from pathlib import Path

import pytest

from lexmill.plans import books, lookups
from lexmill.search.shards import ShardedTable
from lexmill.search.word_index import WordIndex
from lexmill.sources.tables import InputError
from tests.support import bag, configured, scan_metric, table

LINES_SCHEMA = "book_id long, byte_offset long, text string"
COMMON_WORDS = ["the", "the", "the", "of", "of", "ha", "king", "door"]


def make_synthetic_books():
    """Return ordered lines per book, including short, wordless and multi-passage lines."""
    rng = random.Random(3)

    def make_line(length):
        return " ".join(
            rng.choice([*COMMON_WORDS, f"w{rng.randrange(400)}"]) for _ in range(length)
        )

    def make_book(num_lines):
        edge_cases = [None, "", "--", "chapter x", make_line(1), "ha ha ha ha"]
        return [
            rng.choice([*edge_cases, make_line(9), make_line(9), make_line(9)])
            for _ in range(num_lines)
        ]

    return {
        1: [*make_book(300), make_line(700), *make_book(50)],
        -2: make_book(200),
        3: ["the king"],
        4: [None],
    }


BOOKS = make_synthetic_books()


def iter_words(lines):
    chapter = 0
    for line_number, text in enumerate(lines, start=1):
        chapter += text == "chapter x"
        yield from (
            (word, line_number, chapter)
            for word in (text or "").replace("--", "").split()
        )


def brute_force_concordance(phrase, context):
    phrase_words = phrase.lower().replace(",", "").split()
    for book_id, lines in BOOKS.items():
        tokens = list(iter_words(lines))
        words = [word for word, _, _ in tokens]
        for start, (_, line_number, chapter) in enumerate(tokens):
            end = start + len(phrase_words)
            if phrase_words and words[start:end] == phrase_words:
                contexts = (
                    words[max(start - context, 0) : start],
                    words[end : end + context],
                )
                yield (
                    phrase,
                    book_id,
                    start + 1,
                    line_number,
                    chapter,
                    *map(" ".join, contexts),
                )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (book_id, 999 * i, text)
        for book_id, lines in BOOKS.items()
        for i, text in enumerate(lines)
    ]
    folder = str(tmp_path_factory.mktemp("word index"))
    WordIndex.build(
        table(spark, LINES_SCHEMA, random.Random(1).sample(rows, len(rows))), folder
    )
    return folder


@pytest.fixture
def index(spark, folder):
    return WordIndex.open(spark, folder)


@pytest.mark.parametrize("context", [0, 5, 70])
def test_concordance_matches_full_scan(index, context):
    rng = random.Random(context)
    words = [word for word, _, _ in iter_words(BOOKS[1])]
    starts = [0, len(words) - 2, *rng.sample(range(len(words)), 25)]
    phrases = {
        " ".join(words[start : start + rng.choice([1, 2, 3, 6, 40])])
        for start in starts
    }
    phrases |= {"ha ha", "ha ha ha", "The, King", "the unheard", "", ","}
    expected = Counter(
        hit for phrase in phrases for hit in brute_force_concordance(phrase, context)
    )
    assert bag(index.concordance([*phrases, "ha ha"], context)) == expected


def test_empty_query_and_unknown_phrase_return_no_hits(index):
    assert (
        index.concordance([]).collect()
        == index.concordance(["unheard"]).collect()
        == []
    )


@pytest.mark.parametrize(
    "word, other, distance", [("king", "door", 3), ("ha", "ha", 1)]
)
def test_proximity_search_matches_full_scan(index, word, other, distance):
    word_hits, other_hits = (
        [hit[1:3] for hit in brute_force_concordance(term, 0)] for term in (word, other)
    )
    expected = [
        (book_id, word_pos, other_pos)
        for book_id, word_pos in word_hits
        for other_book_id, other_pos in other_hits
        if other_book_id == book_id and 0 < abs(word_pos - other_pos) <= distance
    ]
    result_df = index.near(word, other, distance)
    assert bag(result_df, "book_id", "word_pos", "other_pos") == Counter(expected)


def test_lookup_reads_single_postings_shard(index, folder):
    postings_files = list(Path(folder, "postings").rglob("*.parquet"))
    assert (
        scan_metric(index.places(["king"]), "numFiles") == 1 < len(postings_files) / 10
    )


def test_phrase_with_rare_word_skips_common_word_postings(index, monkeypatch):
    requested_words = []
    original_places = WordIndex.places
    monkeypatch.setattr(
        WordIndex,
        "places",
        lambda *args: requested_words.append(args[1]) or original_places(*args),
    )
    words = [word for word, _, _ in iter_words(BOOKS[1])]
    rare_word = next(
        word for prev, word in zip(words, words[1:]) if prev == "the" and word[0] == "w"
    )
    assert index.concordance([f"the {rare_word}"]).count() > 0
    assert requested_words == [{rare_word}]


def test_skewed_word_is_split_across_files(spark, tmp_path):
    lines = spark.range(0, 2**22, 128).selectExpr(
        "1L book_id", "id byte_offset", "'a a b' text"
    )
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    with configured(spark, small_partition_conf):
        index = WordIndex.build(lines, str(tmp_path))
    assert scan_metric(index.places(["a"]), "numFiles") > 1
    assert index.concordance(["b a a b"]).count() == 2**15 - 1


def test_empty_index_returns_no_hits(spark, tmp_path):
    WordIndex.build(table(spark, LINES_SCHEMA, []), str(tmp_path))
    assert WordIndex.open(spark, str(tmp_path)).concordance(["the"]).collect() == []


def test_open_rejects_incomplete_index(spark, tmp_path):
    with pytest.raises(InputError, match="no finished table"):
        WordIndex.open(spark, str(tmp_path))


def test_jobs_use_stored_index_without_source_books(spark, awkward_folder, tmp_path):
    index_path = str(tmp_path / "index")
    missing_path = str(tmp_path / "no books")
    expected_df = lookups.phrase_concordance(spark, awkward_folder, output=index_path)
    assert bag(
        lookups.phrase_concordance(spark, missing_path, index=index_path)
    ) == bag(expected_df)
    for word in ("rock'n'roll", "the", "chapter"):
        result_df = lookups.indexed_word_occurrences(
            spark, awkward_folder, words=[word], index=index_path
        )
        assert bag(result_df) == bag(
            books.word_occurrences(spark, awkward_folder, word=word)
        )


def test_word_positions_are_grouped_before_shuffle(spark, tmp_path, monkeypatch):
    original_write = ShardedTable.write
    row_counts = {}

    def spy_write(df, path, *args, **kwargs):
        row_counts[Path(path).name] = df.count()
        return original_write(df, path, *args, **kwargs)

    monkeypatch.setattr(ShardedTable, "write", spy_write)
    lines = table(
        spark, LINES_SCHEMA, [(1, offset, "the king") for offset in range(500)]
    )
    index = WordIndex.build(lines, str(tmp_path))
    assert row_counts["postings"] == 2
    expected = {(2 * line_number, line_number) for line_number in range(1, 501)}
    assert bag(index.places(["king"]), "word_pos", "linenumber") == Counter(expected)
