"""Tests that posting lists compress losslessly and map each n-gram to the lines containing it."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexmill.functions.arrays import lengths_to_offsets
from lexmill.search.gram_lists import PAGE_LINES, build_posting_lists, build_page_masks
from lexmill.search.posting_lists import pack_lists, unpack_lists
from tests.support import table

NUMBERS = (
    st.integers(0, 300)
    | st.sampled_from([2**7, 2**14 - 1, 2**14])
    | st.integers(0, 2**32)
)


@settings(deadline=None)
@given(st.lists(st.lists(NUMBERS, max_size=20).map(sorted), max_size=8))
def test_pack_unpack_round_trip(posting_lists):
    values = [value for postings in posting_lists for value in postings]
    offsets = lengths_to_offsets(np.array(list(map(len, posting_lists)), np.int64))
    unpacked = unpack_lists(pack_lists(np.array(values, np.int64), offsets))
    assert [array.tolist() for array in unpacked] == [values, offsets.tolist()]


def test_small_delta_is_encoded_in_one_byte():
    packed = pack_lists(np.array([5, 132, 432, 1]), np.array([0, 3, 4]))
    assert packed.to_pylist() == [
        bytes([5, 127, 128 + 300 % 128, 300 // 128]),
        bytes([1]),
    ]


@pytest.mark.parametrize("portion", [7, 2**20])
def test_page_masks_match_full_scan_for_any_chunk_size(
    spark, small_arrow_batches, portion
):
    rng = random.Random(2)
    expected = defaultdict(set)
    rows = []
    for volume, num_lines in ((-(2**62), 200), (3, 1), (4, 130)):
        for line in range(num_lines):
            text = "".join(
                rng.choices("aabA É\0山\U0010ffff", k=rng.choice([0, 1, 2, 3, 40]))
            )
            rows.append((volume, *divmod(line, PAGE_LINES), text))
            for start in range(len(text)):
                expected[
                    text[start : start + 3].replace("A", "a").ljust(3), volume
                ].add(line)

    lines = table(spark, "volume long, page int, bit int, text string", rows).coalesce(
        2
    )
    actual = defaultdict(set)
    for gram, volume, page, mask in build_page_masks(
        build_posting_lists(lines, portion)
    ).collect():
        set_bits = [bit for bit in range(PAGE_LINES) if mask >> bit & 1]
        actual[gram, volume].update(page * PAGE_LINES + bit for bit in set_bits)
    assert actual == expected
