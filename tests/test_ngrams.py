"""Tests for cross-line n-grams, checked against a sequential scan of each book's words."""

import random
from collections import Counter

import pytest

from lexmill.operators import ordering
from lexmill.operators.ngrams import tokenize_ngrams_across_lines
from tests.support import bag, table


@pytest.mark.parametrize("size", [1, 2, 3, 4])
def test_ngrams_span_short_lines_and_block_boundaries(spark, monkeypatch, size):
    monkeypatch.setattr(ordering, "SINGLE_LEVEL_BYTES", 0)
    rng = random.Random(size)
    rows, expected = [], Counter()
    for book_id in (1, 2):
        offset, tokens = 0, []
        for _ in range(150):
            offset += rng.choice([10, 10, 10, 2**16, 2**32])
            words = rng.choices("abcdef", k=rng.choice([0, 0, 1, 1, 2, 3, 8]))
            rows.append((book_id, offset, " ".join(words) or None))
            tokens += [(word, offset) for word in words]
        for start in range(len(tokens) - size + 1):
            words, offsets = zip(*tokens[start : start + size])
            expected[(book_id, *words, offsets[0] != offsets[-1])] += 1
    rng.shuffle(rows)

    lines = table(spark, "book_id long, byte_offset long, text string", rows)
    assert bag(tokenize_ngrams_across_lines(lines, size)) == expected
