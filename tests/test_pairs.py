"""Tests for pairwise counts, correlations and similarities, checked against dense matrices."""

import random
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest

from lexmill.operators import pairing, pairs, reshape
from tests.support import bag, configured, table

MIN_COUNT = 4


@pytest.fixture(params=["whole groups", "split groups"])
def limits(request, monkeypatch):
    """Run once with the default limits and once with limits low enough to split most groups."""
    if request.param == "split groups":
        monkeypatch.setattr(pairing, "TILE_ITEMS", 3)
        monkeypatch.setattr(pairing, "TILE_MEETINGS", 200)
        monkeypatch.setattr(pairing, "PAIRS_PER_BATCH", 7)
        monkeypatch.setattr(pairing, "SHARD_IDS", 4)
        monkeypatch.setattr(pairing, "COMBINED_MEETINGS", 30)
        monkeypatch.setattr(reshape, "PAGE_COLUMNS", 3)


@pytest.fixture(scope="module")
def occurrences():
    rng = random.Random(3)
    vocabulary = [f"w{rank}" for rank in range(1, 41)]
    zipf_weights = [1 / rank for rank in range(1, 41)]
    rows = [
        (book, section, word)
        for book, num_sections in ((1, 70), (None, 12))
        for section in range(num_sections)
        for word in [
            "everywhere",
            *rng.choices(vocabulary, zipf_weights, k=rng.randint(0, 12)),
        ]
    ]
    return (
        rows
        + [(1, 0, word) for word in vocabulary]
        + [(1, 99, "rare"), (2, 1, "alone")]
    )


@pytest.fixture
def tokens(spark, occurrences):
    return table(spark, "book long, section long, word string", occurrences)


def dense_pairs(occurrences, min_count, metric):
    """Apply `metric` to the section presence vectors of each pair of words meeting `min_count`."""
    words = [word for *_, word in occurrences]
    present = {row for row in occurrences if words.count(row[-1]) >= min_count}
    sections = list({row[:-1] for row in present})
    vectors = {
        word: np.array([(*key, word) in present for key in sections])
        for *_, word in present
    }
    return {(a, b): metric(vectors[a], vectors[b]) for a, b in permutations(vectors, 2)}


def dense_pairs_per_book(occurrences, min_count, metric):
    return {
        (book, *pair): value
        for book in {row[0] for row in occurrences}
        for rows in [[row for row in occurrences if row[0] == book]]
        for pair, value in dense_pairs(rows, min_count, metric).items()
    }


def shared(a, b):
    return int((a & b).sum())


def correlation(a, b):
    return None if a.all() or b.all() else np.corrcoef(a, b)[0, 1]


def values(df):
    values_by_key = {tuple(row[:-1]): row[-1] for row in bag(df).elements()}
    assert len(values_by_key) == df.count()
    return values_by_key


def test_pairwise_count(tokens, occurrences, limits):
    expected = {
        pair: n for pair, n in dense_pairs_per_book(occurrences, 1, shared).items() if n
    }
    assert values(pairs.pairwise_count(tokens, ["section"], ["book"])) == expected


def test_pairwise_count_does_not_shuffle_pairs(tokens, limits, capsys):
    pairs.pairwise_count(tokens, ["section"], ["book"]).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any("item2#" in columns for columns in shuffle_inputs)


def test_word_sets_are_shuffled_once_by_tile(spark, tokens, limits, capsys):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs.pairwise_count(tokens, ["section"], ["book"]).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert len(shuffle_inputs) == 1 and "_tile1#" in shuffle_inputs[0]


def test_large_works_list_is_not_broadcast_above_limit(
    spark, tokens, occurrences, monkeypatch
):
    monkeypatch.setattr(pairing, "TILE_MEETINGS", 200)
    monkeypatch.setattr(pairing, "BROADCAST_WORKS", 1)
    expected = {
        pair: n for pair, n in dense_pairs_per_book(occurrences, 1, shared).items() if n
    }
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pair_counts = pairs.pairwise_count(tokens, ["section"], ["book"])
        assert values(pair_counts) == expected
        assert (
            "Broadcast"
            not in pair_counts._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize("tile_meetings", [1, pairing.TILE_MEETINGS])
def test_pairwise_count_handles_nulls_duplicates_and_empty_input(
    spark, monkeypatch, tile_meetings
):
    monkeypatch.setattr(pairing, "TILE_MEETINGS", tile_meetings)
    rows = [
        (None, section, word) for section in (None, 1) for word in ("a", "a", "", None)
    ]
    tokens = table(spark, "book long, section long, word string", [*rows, (1, 1, None)])
    pair_counts = pairs.pairwise_count(tokens, ["section"], ["book"])
    assert values(pair_counts) == {(None, "a", ""): 2, (None, "", "a"): 2}
    assert pairs.pairwise_count(tokens.limit(0), ["section"], ["book"]).isEmpty()


def test_pairwise_count_sums_across_batches(
    tokens, occurrences, limits, small_arrow_batches
):
    expected = {
        pair: n for pair, n in dense_pairs_per_book(occurrences, 1, shared).items() if n
    }
    assert values(pairs.pairwise_count(tokens, ["section"], ["book"])) == expected


def test_pairwise_count_over_all_works(tokens, occurrences, limits):
    expected = {pair: n for pair, n in dense_pairs(occurrences, 1, shared).items() if n}
    assert values(pairs.pairwise_count(tokens, ["book", "section"])) == expected


def test_pairwise_count_for_words(tokens, occurrences):
    targets = ["w2", "w30", "absent"]
    counts = dense_pairs(occurrences, 1, shared)
    expected = {pair: n for pair, n in counts.items() if n and pair[0] in targets}
    assert (
        values(pairs.pairwise_count_for_words(tokens, ["book", "section"], targets))
        == expected
    )


def test_phi_equals_pearson_correlation_of_presence_vectors(
    tokens, occurrences, limits
):
    actual = values(
        pairs.pairwise_correlation(tokens, ["section"], ["book"], MIN_COUNT)
    )
    assert actual == pytest.approx(
        dense_pairs_per_book(occurrences, MIN_COUNT, correlation)
    )


@pytest.mark.parametrize("above", [0, 0.15, 0.3])
def test_pruning_keeps_all_correlations_above_threshold(
    tokens, occurrences, limits, above
):
    all_pairs = dense_pairs(occurrences, MIN_COUNT, correlation)
    expected = {
        pair: r
        for pair, r in all_pairs.items()
        if r is not None and round(r, 12) > above
    }
    assert expected
    actual = values(
        pairs.strong_correlations(tokens, ["book", "section"], above, MIN_COUNT)
    )
    assert actual == pytest.approx(expected)


def test_strong_correlations_within_each_work(tokens, occurrences, limits):
    all_pairs = dense_pairs_per_book(occurrences, MIN_COUNT, correlation)
    expected = {
        pair: r
        for pair, r in all_pairs.items()
        if r is not None and round(r, 12) > 0.15
    }
    actual = values(
        pairs.strong_correlations(tokens, ["section"], 0.15, MIN_COUNT, ["book"])
    )
    assert actual == pytest.approx(expected)


def test_find_frequent_pairs_prunes_with_one_shuffle_even_when_sharded(spark, limits):
    rng = random.Random(5)
    groups = [
        [item for item in range(20) if rng.random() < (item + 1) / 25]
        for _ in range(60)
    ]
    support = Counter(item for group in groups for item in group)
    rows = [(group, [support[item] for item in group]) for group in groups]
    df = table(spark, "ids array<bigint>, frequencies array<bigint>", rows)
    result = pairing.find_frequent_pairs(df, share=0.6, ratio=0.36)
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    frequent = {(a, b): n for (a, b), n in pair_counts.items() if n > 0.6 * support[a]}
    expected = {
        (a, b): n for (a, b), n in frequent.items() if support[a] >= 0.36 * support[b]
    }
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert values(result) == expected and 0 < len(expected) < len(frequent) < len(
        pair_counts
    )


def test_strong_correlations_rejects_negative_threshold(tokens):
    with pytest.raises(ValueError):
        pairs.strong_correlations(tokens, ["book", "section"], -0.1)


def test_pairwise_correlation_for_words(tokens, occurrences):
    targets = ["w2", "w9", "w9", "everywhere", "rare", "absent"]
    all_pairs = dense_pairs(occurrences, MIN_COUNT, correlation)
    actual = values(
        pairs.pairwise_correlation_for_words(
            tokens, ["book", "section"], targets, MIN_COUNT
        )
    )
    assert actual == pytest.approx(
        {pair: r for pair, r in all_pairs.items() if pair[0] in targets}
    )


def test_cosine_similarity(spark, limits):
    rng = np.random.default_rng(4)
    matrix = rng.random((12, 9)) * (rng.random((12, 9)) < 0.4)
    matrix[0] = 0
    rows = [
        (f"item{item}", word, weight) for (item, word), weight in np.ndenumerate(matrix)
    ]
    weights = table(spark, "name string, word int, weight double", rows)
    products = matrix @ matrix.T
    expected = {
        (f"item{a}", f"item{b}"): products[a, b]
        / np.sqrt(products[a, a] * products[b, b])
        for a, b in permutations(range(12), 2)
        if products[a, b]
    }
    actual = values(pairs.cosine_similarity(weights, "name", "word", "weight"))
    assert actual == pytest.approx(expected)
