"""Searches for the most frequent and negatively correlated pairs match brute-force results."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lexmill.operators import extreme_pairs
from lexmill.operators.extreme_pairs import (
    avoiding_pairs,
    commonest_pairs,
    frequency_bands,
)
from tests.support import bag, table


def zipf_sections(seed, count=300, length=12, vocab_size=2000):
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, vocab_size + 1)]
    return [
        [f"w{n}" for n in rng.choices(range(vocab_size), weights, k=length)]
        for _ in range(count)
    ]


def make_tokens_df(spark, *works):
    rows = [
        (work_id or None, section_id, word)
        for work_id, sections in enumerate(works)
        for section_id, section in enumerate(sections)
        for word in section
    ]
    return table(spark, "work int, section int, word string", rows)


def count_pairs(sections):
    return Counter(
        pair for section in sections for pair in combinations(sorted(set(section)), 2)
    )


def top_k_pairs(sections, k):
    pairs = count_pairs(sections).most_common()
    ranks = {}
    for position, (_, n) in enumerate(pairs, start=1):
        ranks.setdefault(n, position)
    return Counter((*pair, n, ranks[n]) for pair, n in pairs if ranks[n] <= k)


def pairs_below_threshold(sections, threshold, min_count):
    counts = Counter(word for section in sections for word in section)
    filtered = [
        {word for word in section if counts[word] >= min_count} for section in sections
    ]
    total = sum(map(bool, filtered))
    pair_counts = count_pairs(filtered)
    section_counts = Counter(word for section in filtered for word in section)
    for pair in combinations(sorted(section_counts), 2):
        a, b = (section_counts[word] for word in pair)
        if marginal_product := a * b * (total - a) * (total - b):
            correlation = (total * pair_counts[pair] - a * b) / math.sqrt(
                marginal_product
            )
            if round(correlation, 12) < threshold:
                yield (*pair, pair_counts[pair]), correlation


@pytest.fixture
def counted_pairs(monkeypatch):
    """Record the number of distinct pairs counted in each search pass."""
    pairs_per_pass = []
    original = extreme_pairs.count_meetings

    def record_pair_count(*args):
        pairs = original(*args)
        pairs_per_pass.append(pairs.count())
        return pairs

    monkeypatch.setattr(extreme_pairs, "count_meetings", record_pair_count)
    return pairs_per_pass


def test_top_k_search_prunes_most_pairs(spark, counted_pairs):
    sections = zipf_sections(1)
    actual = commonest_pairs(make_tokens_df(spark, sections), ["section"], 25)
    assert bag(actual) == top_k_pairs(sections, 25)
    assert sum(counted_pairs) < len(count_pairs(sections)) / 10


def test_rare_cooccurring_words_outrank_frequent_isolated_words(spark, counted_pairs):
    singletons = [[f"common{i}"] for i in range(40) for _ in range(50)]
    sections = [*singletons, *[["holy", "lord", "common1"]] * 3, ["common2", "common3"]]
    actual = commonest_pairs(make_tokens_df(spark, sections), ["section"], 2)
    assert bag(actual) == top_k_pairs(sections, 2) and actual.count() == 3
    assert len(counted_pairs) > 1


def test_top_k_keeps_ties_when_section_spans_multiple_tiles(spark):
    sections = [[f"w{i}" for i in range(300)], ["w1", "w299", "w299"], ["alone"]]
    actual = commonest_pairs(make_tokens_df(spark, sections), ["section"], 5)
    assert bag(actual) == top_k_pairs(sections, 5) and actual.count() == math.comb(
        300, 2
    )


@pytest.mark.parametrize("below, min_count, tile", [(-0.05, 3, 256), (-0.12, 1, 3)])
def test_negative_correlations_match_brute_force(
    spark, monkeypatch, below, min_count, tile
):
    monkeypatch.setattr(extreme_pairs, "TILE_ITEMS", tile)
    skewed = [
        [*words, "always", *["nearly"] * (i > 2)]
        for i, words in enumerate(zipf_sections(3))
    ]
    works = [zipf_sections(2), skewed, [["one"] * 3, ["other"] * 3]]
    actual = avoiding_pairs(
        make_tokens_df(spark, *works), ["section"], below, min_count, ["work"]
    )
    expected = {
        (work_id or None, *pair): pytest.approx(correlation)
        for work_id, sections in enumerate(works)
        for pair, correlation in pairs_below_threshold(sections, below, min_count)
    }
    assert {row[:4]: row.correlation for row in actual.collect()} == expected
    assert actual.count() == len(expected) and {key[3] > 0 for key in expected} == {
        False,
        True,
    }


def test_frequency_bands_contain_exactly_the_pairs_meeting_min_frequency(spark):
    frequencies = [900, 500, 500, 500, 40, 40, 7, 1, 1]
    vocabulary = table(spark, "id long, units long", enumerate(frequencies, start=1))
    actual = frequency_bands(vocabulary, lambda frequency: F.floor(20_000 / frequency))
    pairs = combinations(enumerate(frequencies, start=1), 2)
    assert bag(actual) == Counter(
        (i, j) for (i, a), (j, b) in pairs if a >= 20_000 // b
    )


def test_negative_correlation_search_prunes_most_cooccurring_pairs(
    spark, counted_pairs
):
    sections = zipf_sections(4, count=2000)
    assert (
        avoiding_pairs(make_tokens_df(spark, sections), ["section"], -0.05, 1).count()
        > 0
    )
    assert sum(counted_pairs) < len(count_pairs(sections)) / 10


def test_empty_input_returns_no_pairs_and_invalid_limits_raise(spark):
    empty_df = make_tokens_df(spark)
    assert commonest_pairs(empty_df, ["section"], 3).collect() == []
    assert avoiding_pairs(empty_df, ["section"], -0.1).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        commonest_pairs(empty_df, ["section"], 0)
    with pytest.raises(ValueError, match="all pairs"):
        avoiding_pairs(empty_df, ["section"], 0)
