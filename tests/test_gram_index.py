"""Trigram index searches match a full scan and prune most lines for selective patterns."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexmill.functions.text import matches
from lexmill.plans import books, lookups
from lexmill.search import gram_index
from lexmill.search.gram_index import GramIndex
from lexmill.search.patterns import (
    MATCH_ALL,
    AllOf,
    AnySubstring,
    select_cheapest_predicate,
    demand_of,
)
from tests.support import bag, scan_metric, table

LINES_SCHEMA = "book_id long, byte_offset long, text string"
ATOMS = [*"aabbcA é山𝐚", "ab", "abc", "[ab]", "[a-c]", "[^a]", ".", r"\.", r"\d"]
QUANTIFIERS = ["", "", "", "?", "*", "+", "{2}", "{0,2}", "{2,3}", "{4}", "{4,}", "+?"]
# Java regex patterns that Python does not support or would interpret differently.
JAVA_PATTERNS = [
    r"\p{Lu}ab",
    r"a[\p{L}]b",
    r"\Qa.\Eb",
    r"[\Qa]\E]bc",
    r"(?<name>ab)\k<name>",
    r"(ab)\1",
    r"[a[b]]cA",
    r"[a-c&&[^b]]ab",
    r"(?x)a b  c",
    r"(?iu)ÉA",
    r"ab(?i)AB",
    r"\0141bc",
    r"𝐚a",
    r"a\hb",
    r"b\va",
    r"(?<=ab)c(?!a)",
    "",
]


def random_pattern(rng, depth=2):
    def random_subpattern():
        if depth and rng.random() < 0.3:
            branches = [
                random_pattern(rng, depth - 1) for _ in range(rng.randint(1, 3))
            ]
            return f"({'|'.join(branches)}){rng.choice(['', '', '?', '{2}', '{1,2}'])}"
        return f"(?:{rng.choice(ATOMS)}){rng.choice(QUANTIFIERS)}"

    return "".join(random_subpattern() for _ in range(rng.randint(1, 4)))


def random_text(rng):
    return "".join(rng.choices("aaaabbbccA .1é山𝐚", k=rng.choice([0, 1, 2, 3, 12, 30])))


def satisfies(predicate, text):
    if isinstance(predicate, AnySubstring):
        return any(
            substring in text.replace("A", "a") for substring in predicate.choices
        )
    return (all if isinstance(predicate, AllOf) else any)(
        satisfies(part, text) for part in predicate.parts
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.integers(0, 2**32))
def test_prefilter_predicate_has_no_false_negatives(seed):
    rng = random.Random(seed)
    pattern = rng.choice(["", "", "(?i)", "^"]) + random_pattern(rng)
    predicate = demand_of(pattern)
    for text in (random_text(rng) for _ in range(150)):
        assert satisfies(predicate, text) or not re.search(pattern, text, re.ASCII)


@pytest.mark.parametrize(
    "pattern, ruled_out",
    [
        (r"Mrs?\. [A-Z]", "mrs x"),
        (r"[0-9]+ (pounds|leagues)", "many pounds 3"),
        ("café|山水", "cafe 水山"),
        (r"\p{Lu}\Qa.b\E", "xa b"),
        ("(ab){2,}c", "abc"),
    ],
)
def test_predicates_span_character_classes_alternations_and_quantifiers(
    pattern, ruled_out
):
    assert not satisfies(demand_of(pattern), ruled_out)


def test_lookup_uses_only_most_selective_predicates():
    line_counts = Counter(
        {gram: 900 for gram in ("t", "th", "the", "he ", "e z", "zoo")} | {" zo": 2}
    )
    predicate, bound = select_cheapest_predicate(demand_of("the zoo"), line_counts)
    assert (predicate.parts[0], len(predicate.parts), bound) == (
        AnySubstring(frozenset([" zo"])),
        4,
        2,
    )
    assert demand_of(".{80}") == demand_of("x|y*") == MATCH_ALL


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [random_text(rng) for _ in range(500)] + [None, "b\na", "abc", "abc"]
    return [(rng.choice([1, -2]), 300 * i - 900, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def index(spark, rows, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("gram index"))
    GramIndex.build(table(spark, LINES_SCHEMA, rows), index_dir)
    return GramIndex.open(spark, index_dir)


def test_matching_lines_equal_full_scan(spark, rows, index):
    rng = random.Random(6)
    patterns = [*JAVA_PATTERNS, *[random_pattern(rng) for _ in range(30)]]
    match_flags = F.posexplode(
        F.array(*[matches("text", pattern) for pattern in patterns])
    )
    full_scan_df = (
        table(spark, LINES_SCHEMA, rows).select("*", match_flags).filter("col")
    )
    expected = bag(full_scan_df, F.col("pos") + 1, "book_id", "byte_offset", "text")
    actual = index.matching_lines(patterns)
    assert bag(actual, "pattern_id", "book_id", "byte_offset", "text") == expected
    assert {row[0] for row in expected} >= set(range(1, len(JAVA_PATTERNS) + 1))


def test_all_matches_reports_positions_in_code_points(rows, index):
    patterns = [
        "ab",
        "(?i)^a+",
        "𝐚.",
        "山",
        "b(c|a)+",
        "c*",
        "",
        "(?<=a)b",
        "ab",
        "zebra",
    ]
    expected = [
        (pattern_id, book_id, offset, match.start() + 1, match[0])
        for pattern_id, pattern in enumerate(patterns, start=1)
        for book_id, offset, text in rows
        if text is not None
        for match in re.finditer(pattern, text, re.ASCII)
    ]
    assert bag(index.all_matches(patterns)) == Counter(expected)


def test_unterminated_quote_or_comment_is_scoped_to_its_pattern(index):
    actual = index.all_matches([r"a\.", r"\Qa.", r"(?x) a \. # a note"])
    assert set(bag(actual.drop("pattern_id")).values()) == {3}


def test_finds_all_matches_in_very_long_line(spark, tmp_path):
    index = GramIndex.build(
        table(spark, LINES_SCHEMA, [(1, 0, "𝐚b " * 100_000)]), str(tmp_path)
    )
    assert bag(index.all_matches(["b"]), "match_start") == Counter(
        zip(range(2, 300_000, 3))
    )


def test_single_partition_can_span_multiple_volumes(
    spark, rows, index, tmp_path, monkeypatch
):
    monkeypatch.setattr(gram_index, "VOLUME_BITS", 7)
    split_index = GramIndex.build(
        table(spark, LINES_SCHEMA, rows).coalesce(1), str(tmp_path), shards=2
    )
    assert sorted(bag(split_index.lines.rows, "volume").values()) == [
        119,
        128,
        128,
        128,
    ]
    assert bag(split_index.all_matches(["abc", "山"])) == bag(
        index.all_matches(["abc", "山"])
    )


def test_line_with_invalid_utf8_is_searchable(spark, tmp_path):
    # The text is deliberately corrupted: two invalid UTF-8 bytes followed by "abc".
    lines = spark.sql(
        "SELECT 1L book_id, 0L byte_offset, CAST(x'FFC3616263' AS STRING) text"
    )
    actual = GramIndex.build(lines, str(tmp_path)).matching_lines(["abc", "abd"])
    assert bag(actual, "pattern_id") == {(1,): 1}


def test_empty_input_or_unmatched_pattern_returns_no_matches(spark, index, tmp_path):
    assert index.all_matches([]).collect() == index.all_matches(["zzz"]).collect() == []
    empty_index = GramIndex.build(table(spark, LINES_SCHEMA, []), str(tmp_path))
    assert empty_index.all_matches(["abc", ".*"]).collect() == []


def test_selective_patterns_prune_most_lines(spark, sample_folder, tmp_path):
    lookups.indexed_search_lines(spark, sample_folder, output=str(tmp_path))
    index = GramIndex.open(spark, f"{tmp_path}/trigrams")
    num_lines = index.lines.rows.count()
    candidates = bag(index.candidates(lookups.PATTERNS), "pattern_id")
    assert (
        len(candidates) == len(lookups.PATTERNS)
        and max(candidates.values()) < num_lines / 10
    )

    pattern = (
        r"\Q"
        + index.lines.rows.filter("length(text) > 60").agg(F.max("text")).first()[0]
    )
    assert 0 < scan_metric(index.candidates([pattern]), "numOutputRows") < num_lines / 3
    actual = lookups.indexed_search_lines(
        spark, sample_folder, pattern=pattern, index=str(tmp_path)
    )
    assert bag(actual) == bag(books.search_lines(spark, sample_folder, pattern=pattern))
