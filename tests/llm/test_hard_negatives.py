"""Test lookup-table inner products and hard negative mining against brute-force references."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexmill.llm import hard_negatives
from lexmill.llm.columns import copied
from lexmill.llm.four_russians import PlaneLayout, SubsetSums
from lexmill.llm.hard_negatives import mine_hard_negatives
from tests.support import bag, table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def dot_product(left, right):
    return sum(x * y for x, y in zip(left, right))


def reference_triples(rows, anchor_modulus, positives=5, negatives=3, band=(50, 95)):
    valid_rows = [
        (key, [math.floor(256 * x) for x in vector], label)
        for key, vector, label in rows
        if None not in (key, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triples = Counter()
    for index, (anchor_id, anchor_vector, anchor_label) in enumerate(valid_rows):
        if anchor_id % anchor_modulus:
            continue
        candidates = valid_rows[:index] + valid_rows[index + 1 :]
        ranked = sorted(
            (-dot_product(anchor_vector, vector), key, label)
            for key, vector, label in candidates
        )
        same_label = [
            (key, -distance) for distance, key, label in ranked if label == anchor_label
        ]
        other_label = [
            (key, -distance) for distance, key, label in ranked if label != anchor_label
        ]
        for pos_id, pos_score in same_label[:positives]:
            in_band = [
                row
                for row in other_label
                if band[0] * pos_score <= 100 * row[1] <= band[1] * pos_score
            ]
            for rank, (neg_id, neg_score) in enumerate(in_band[:negatives], 1):
                triples[anchor_id, pos_id, rank, neg_id, pos_score, neg_score] += 1
    return triples


def run_mining(spark, rows, anchor_modulus, **options):
    is_anchor = F.col("vec_id") % anchor_modulus == 0
    return bag(
        mine_hard_negatives(table(spark, EMBEDDINGS_SCHEMA, rows), is_anchor, **options)
    )


@settings(deadline=None)
@given(st.data(), st.sampled_from([0, 1, 127, 128, 5000, 2**27]))
def test_lookup_table_scores_match_dot_products(data, magnitude):
    vector_strategy = st.lists(st.integers(-magnitude, magnitude), max_size=21)
    vectors = data.draw(st.lists(vector_strategy, min_size=1, max_size=6))
    layout = PlaneLayout.holding(max(map(len, vectors)), magnitude)
    planes = layout.planes(layout.pack(pa.array(vectors, pa.list_(pa.int64()))))
    scores = SubsetSums(layout.unpack(planes)).inner_products(planes)
    assert scores.tolist() == [
        [dot_product(left, right) for right in vectors] for left in vectors
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"tile_rows": 40, "positives": 2, "negatives": 7, "band": (-30, 100)}],
)
def test_triples_match_brute_force(spark, small_arrow_batches, options):
    rng = random.Random(3)

    def random_vector():
        return [rng.randint(-3, 3) / 256 for _ in range(11)]

    # A third of the rows share one vector and half share one label, which produces many ties.
    shared_vector = random_vector()
    labels = [0, 0, 0, 1, 2, -5]
    rows = [
        (n, random_vector() if n % 3 else shared_vector, rng.choice(labels))
        for n in range(-20, 380)
    ]
    rows += [
        rows[20],
        rows[21],
        (1000, random_vector(), 77),
        (1004, [], 1),
        (1008, [0.5, -0.3], 2),
    ]
    rows += [(None, random_vector(), 1), (2000, None, 1), (2004, random_vector(), None)]
    rows += [
        (2008, [invalid, *random_vector()], 1)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    reference_options = {
        name: value for name, value in options.items() if name != "tile_rows"
    }
    expected = reference_triples(rows, 4, **reference_options)
    assert len(expected) > 1000 and max(expected.values()) > 1
    assert run_mining(spark, rows, 4, **options) == expected


def test_triples_match_brute_force_with_multistage_replication(spark, monkeypatch):
    monkeypatch.setattr(
        hard_negatives, "copied", lambda *args: copied(*args, fan_out=3)
    )
    rng = random.Random(4)
    rows = [(n, [rng.uniform(-1, 1) for _ in range(9)], n % 3) for n in range(120)]
    assert run_mining(spark, rows, 2, tile_rows=12) == reference_triples(rows, 2)


def test_band_is_inclusive_and_quantization_rounds_down(spark):
    scores = {2: 96, 3: 95.9, 4: 50, 5: 49.9}
    rows = [
        (0, [1 / 256], 0),
        (1, [100 / 256], 0),
        *[(n, [x / 256], 1) for n, x in scores.items()],
    ]
    assert set(run_mining(spark, rows, 100)) == {
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
    }


def test_top_k_merges_batches_and_breaks_ties_by_earliest():
    batches = [
        (np.arange(3), np.array([[5, 9, 5]])),
        (np.arange(3, 6), np.array([[5, 7, 1]])),
    ]
    bands = np.array([0, 0]), np.array([2, 8]), np.array([8, 99])
    scores, indices = hard_negatives._top_k_per_band(iter(batches), *bands, k=3)
    assert (scores[0].tolist(), indices[0].tolist()) == ([7, 5, 5], [4, 0, 2])
    assert indices[1][scores[1] > hard_negatives.LOWEST].tolist() == [1]


def test_handles_long_vectors_string_keys_and_column_collisions(spark):
    rows = [("q", 1.0, "x"), ("p", 1.0, "x"), ("n", 0.75, "y")]
    schema = (
        "score string, rank array<float>, key string, label int, `a.b` int, planes int"
    )
    input_df = table(
        spark, schema, [(key, [x] * 5000, label, 1, 2, 3) for key, x, label in rows]
    )
    result_df = mine_hard_negatives(
        input_df, F.col("score") == "q", "score", "rank", "key"
    )
    assert set(bag(result_df)) == {
        ("q", "p", 1, "n", 5000 * 256 * 256, 5000 * 256 * 192)
    }


def test_empty_input_no_anchors_and_overflow(spark):
    assert not run_mining(spark, [], 1) and not run_mining(
        spark, [(1, [1.0], 0), (3, [1.0], 0)], 2
    )
    with pytest.raises(ValueError, match="overflow"):
        run_mining(spark, [(0, [1e30], 0)], 1)
