"""Test Wu-Manber search and benchmark decontamination against a brute-force scan."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkConf

from lexmill.llm import decontamination
from lexmill.llm.decontamination import drop_contaminated, find_contamination
from lexmill.llm.wu_manber import WuManber
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_sorted, random_text
from tests.support import bag, table

BENCHMARK_ITEMS = [
    (9, random_text(1, 30)),
    (10, random_text(1, 30)),
    (10, random_text(2, 12)),
    (11, "Café au lait"),
    (12, "zebra"),
    (None, random_text(3, 10)),
    (13, None),
    (14, "?!"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"é {random_text(4, 50)} {random_text(1, 14).upper()}. {random_text(5, 50)}".replace(
        " ", ",\n"
    ),
    random_text(1, 9),
    " ".join(random_text(1, 18).split()[9:]),
    "🙂 café-AU-lait, zebra zebras; zebra",
    "CAFÉ au lait",
    random_text(3, 10),
    f"{random_text(6, 200_000)} {random_text(2, 12)}",
]


def split_words(text):
    return [
        word.encode().lower()
        for word in re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")
    ]


def by_brute_force(text):
    words, matched_positions, matched_ids = split_words(text), set(), set()
    ngram_index = {}
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split_words(item_text)
        for start in range(max(len(item_words) - 9, bool(item_words))):
            ngram_index.setdefault(tuple(item_words[start : start + 10]), set()).add(
                item_id
            )
    for width in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - width + 1):
            if ids := ngram_index.get(tuple(words[start : start + width])):
                matched_positions.update(range(start, start + width))
                matched_ids |= ids
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.fixture
def benchmark_items(spark):
    return table(spark, "item_id bigint, text string", BENCHMARK_ITEMS)


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 11), st.integers(1, 4), st.integers(0, 900), st.integers(0, 10**6)
)
def test_search_matches_brute_force(width, alphabet_size, length, seed):
    rng = np.random.default_rng(seed)
    symbols = rng.integers(alphabet_size, size=length)
    patterns = rng.integers(alphabet_size, size=(9, width))
    expected = [
        (start, pattern_id)
        for start in range(length - width + 1)
        for pattern_id in np.flatnonzero(
            (patterns == symbols[start : start + width]).all(axis=1)
        )
    ]
    assert sorted(zip(*WuManber(patterns).search(symbols))) == expected


def test_shift_table_skips_most_positions_in_clean_text(monkeypatch):
    matcher = WuManber(np.arange(500).reshape(50, 10))
    lookup_counts = []
    original_slots = matcher._slots
    monkeypatch.setattr(
        matcher,
        "_slots",
        lambda blocks: lookup_counts.append(len(blocks)) or original_slots(blocks),
    )
    matcher.search(np.arange(1000, 81_000))
    assert sum(lookup_counts) < 80_000 / 7


@pytest.mark.parametrize("block_bytes", [2**20, 150])
def test_contamination_matches_brute_force_across_block_sizes(
    spark, benchmark_items, block_bytes
):
    result_df = find_contamination(
        documents(spark, TEXTS), benchmark_items, block_bytes=block_bytes
    )
    rows = collect_sorted(result_df)
    assert [(r.n_words, r.n_hit, r.item_ids) for r in rows] == list(
        map(by_brute_force, TEXTS)
    )
    short_doc = rows[TEXTS.index("🙂 café-AU-lait, zebra zebras; zebra")]
    assert [short_doc.text[p.start : p.end] for p in short_doc.passages] == [
        "café-AU-lait, zebra",
        "zebra",
    ]
    assert [(p.first_word, p.end_word) for p in short_doc.passages] == [(1, 5), (6, 7)]


def test_ngrams_do_not_cross_document_boundaries(spark, benchmark_items):
    words = random_text(3, 10).split()
    split_item_df = documents(
        spark, [" ".join(words[:5]), " ".join(words[5:])]
    ).repartition(1)
    assert drop_contaminated(split_item_df, benchmark_items).count() == 2


def test_drop_contaminated_preserves_duplicate_rows_and_colliding_columns(
    spark, benchmark_items
):
    rows = [*[(None, "fine", "a", 1)] * 2, (2, "a zebra", "b", 2), (3, None, "c", 3)]
    input_df = table(spark, "doc_id bigint, text string, n_hit string, row int", rows)
    clean_df = drop_contaminated(input_df, benchmark_items)
    assert clean_df.dtypes == input_df.dtypes
    assert bag(clean_df) == {rows[0]: 2, rows[3]: 1}
    assert (
        dict(find_contamination(input_df, benchmark_items).dtypes)["n_hit"] == "bigint"
    )


def test_empty_tables(spark, benchmark_items):
    assert find_contamination(documents(spark, []), benchmark_items).count() == 0
    assert (
        drop_contaminated(documents(spark, ["zebra"]), benchmark_items.limit(0)).count()
        == 1
    )


@pytest.mark.parametrize(
    "driver, executor, megabytes",
    [("0", "0", 8), ("8g", "16384", 64), ("1g", "16g", 16), ("1t", "1t", 256)],
)
def test_block_size_scales_with_memory_overhead(spark, driver, executor, megabytes):
    conf = SparkConf().set("spark.executor.cores", "4")
    conf.set("spark.driver.memoryOverhead", driver)
    conf.set("spark.executor.memoryOverhead", executor)
    assert decontamination.block_size(conf) == megabytes * 2**20
