"""Tests for leftmost-longest matching of lexicon phrases within each line."""

import random
from collections import Counter

import pytest

from lexmill.operators import distribution
from lexmill.operators.phrase_matching import match_phrases
from tests.support import bag, configured, table


def matched(spark, texts, entries):
    rows = [(i % 3 or None, i, text) for i, text in enumerate(texts)]
    lines = table(spark, "book int, line int, text string", rows)
    lexicons = table(spark, "lexicon string, word string, value int", entries)
    return match_phrases(lines, lexicons, ["book"], ["line"])


def match_left_to_right(texts, entries):
    scores, match_counts = Counter(), Counter()
    for lexicon, phrase, value in entries:
        scores[lexicon, phrase] += value
    for i, text in enumerate(texts):
        for lexicon in {lexicon for lexicon, _ in scores}:
            words = text.split()
            while words:
                match_lengths = [
                    n for n in range(1, 7) if (lexicon, " ".join(words[:n])) in scores
                ]
                length = min(max(match_lengths, default=1), len(words))
                if match_lengths:
                    match_counts[i % 3 or None, lexicon, " ".join(words[:length])] += 1
                words = words[length:]
    return Counter((*key, n, n * scores[key[1:]]) for key, n in match_counts.items())


@pytest.mark.parametrize("broadcast_bytes", [distribution.BROADCAST_BYTES, 0])
def test_matches_agree_with_reference_implementation(
    spark, monkeypatch, broadcast_bytes
):
    rng = random.Random(broadcast_bytes)

    def generate_text(max_words):
        return " ".join(rng.choices("abcd", k=rng.randint(1, max_words)))

    entries = [
        (rng.choice("xyz"), generate_text(5), rng.randint(-3, 3)) for _ in range(60)
    ]
    texts = [generate_text(40) for _ in range(200)]
    monkeypatch.setattr(distribution, "BROADCAST_BYTES", broadcast_bytes)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert bag(matched(spark, texts, entries)) == match_left_to_right(
            texts, entries
        )


def test_phrase_overrides_its_words_only_within_same_lexicon(spark):
    entries = [
        ("x", "Not-Good", -2),
        ("x", "not good", -1),
        ("x", "good", 3),
        ("y", "good", 1),
    ]
    entries += [("x", None, 9), ("x", "...", 9), ("x", "good enough", 1)]
    result = matched(
        spark, ["Not, good enough; good", None, "", "not", "", "", "good"], entries
    )
    expected = [("x", "not good", 1, -3), ("x", "good", 2, 6), ("y", "good", 3, 3)]
    assert bag(result.drop("book")) == Counter(expected)


def test_long_chain_of_overlapping_matches_resolves_left_to_right(spark):
    result = matched(spark, ["ha " * 100_001], [("x", "ha ha", 1), ("x", "ha", 1)])
    assert bag(result, "phrase", "n") == Counter([("ha ha", 50_000), ("ha", 1)])


def test_empty_lexicon_or_input_returns_no_matches(spark):
    assert matched(spark, ["good"], []).collect() == []
    assert matched(spark, [], [("x", "good", 1)]).collect() == []
