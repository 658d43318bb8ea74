"""Test the Chosen Path join's matches and clusters against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lexmill.llm.arrays import label_components
from lexmill.llm.chosen_path import ChosenPathConfig, find_candidate_edges
from lexmill.llm.jaccard_join import _ExactVerifier, drop_near_duplicates, jaccard_join
from lexmill.llm.shingles import Shingles, intersection_sizes
from lexmill.llm.tasks import map_groups
from lexmill.sources.workspace import scratch
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_text,
    mutate_text,
)
from tests.support import bag, configured, table

SLIDING_WINDOW_WORDS = random_text(4, 500).split()
CLOSE_VARIANTS = [mutate_text(random_text(1, 150), seed, 1) for seed in range(40)]
DISTANT_VARIANTS = [
    mutate_text(random_text(1, 150), seed, seed % 6 + 2) for seed in range(100, 140)
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "ONE",
    *CLOSE_VARIANTS,
    *DISTANT_VARIANTS,
    *CLOSE_VARIANTS[:3] * 2,
    *[
        " ".join(SLIDING_WINDOW_WORDS[start : start + 200])
        for start in range(0, 300, 15)
    ],
    *[f"{random_text(2, 90)} {random_text(seed, 30)}" for seed in range(200, 240)],
    *[random_text(seed, 60) for seed in range(300, 340)],
    *[random_text(3, n_words) for n_words in (83, 84, 104)],
    random_text(5, 40_000),
    f"{random_text(6, 500)} {random_text(5, 40_000)}",
    f"{random_text(5, 20_000)} {random_text(7, 20_000)}",
]


def shingles_of(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_matches(texts):
    shingle_sets = list(map(shingles_of, texts))
    match_counts = [0] * len(texts)
    cluster_labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if 5 * overlap >= 4 * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap):
            match_counts[i], match_counts[j] = match_counts[i] + 1, match_counts[j] + 1
            low, high = sorted((cluster_labels[i], cluster_labels[j]))
            cluster_labels = [
                low if label == high else label for label in cluster_labels
            ]
    return [
        (label, n, cluster_labels.count(label))
        for label, n in zip(cluster_labels, match_counts)
    ]


@pytest.mark.parametrize("limit", [256, 8])
def test_join_matches_brute_force_across_group_sizes(spark, limit, small_arrow_batches):
    config = ChosenPathConfig(bucket_limit=limit)
    rows = collect_sorted(
        jaccard_join(documents(spark, TEXTS), search=config, block_sets=limit)
    )
    assert [(r.class_id, r.n_links, r.class_size) for r in rows] == brute_force_matches(
        TEXTS
    )
    assert rows[TEXTS.index(CLOSE_VARIANTS[0])].n_copies == 2


@pytest.mark.parametrize("recall", [0.6, 0.99])
def test_pairs_at_similarity_threshold_meet_target_recall(spark, recall):
    texts = [
        random_text(seed, n_words, 10**6)
        for seed in range(1000)
        for n_words in (84, 104)
    ]
    sketches = list(enumerate(Shingles.of(pa.array(texts), 5).sketches()))
    sketches_df = table(spark, "id bigint, sketch binary", sketches)
    config = ChosenPathConfig(recall=recall, passes=1)
    with scratch(spark, "paths") as store:
        edges = bag(find_candidate_edges(sketches_df, config, store))
    assert all(src // 2 == dst // 2 for src, dst in edges)
    assert config.recall_of(config.runs) >= recall > config.recall_of(config.runs - 1)
    assert len(edges) / 1000 >= recall


def test_close_variants_form_core_without_pairwise_comparisons(spark):
    rows = [
        (doc_id, 0, text)
        for doc_id, text in enumerate([*CLOSE_VARIANTS, DISTANT_VARIANTS[1]])
    ]
    cores_df = _ExactVerifier(5, 0.8, 8)._cores(
        table(spark, "id long, group long, text string", rows)
    )
    assert sorted(row.id for row in cores_df.collect()) == list(
        range(len(CLOSE_VARIANTS))
    )


def test_long_chain_compares_texts_only_with_neighbouring_blocks(spark, monkeypatch):
    # Each text shares 176 of its 196 shingles with the next, but too few to match the one after.
    chain_length = 2000
    words = random_text(10, 41_000, 10**6).split()
    texts = [" ".join(words[20 * i : 20 * i + 200]) for i in range(chain_length)]
    verification_row_counts = []

    def map_groups_spy(df, *args):
        verification_row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr("lexmill.llm.jaccard_join.map_groups", map_groups_spy)
    rows = collect_sorted(jaccard_join(documents(spark, texts), block_sets=8))
    assert [row.n_links for row in rows] == [1, *[2] * (chain_length - 2), 1]
    assert {(row.class_id, row.class_size) for row in rows} == {(0, chain_length)}
    # Each text overlaps nine on either side. Replicating it to every block would take 250 rows.
    assert verification_row_counts[0] <= (9 + 1 + 9) * chain_length


@pytest.mark.parametrize("own_words", [50, 28])
def test_shared_boilerplate_alone_does_not_trigger_comparisons(
    spark, monkeypatch, own_words
):
    pages = [
        f"{random_text(11, 200)} {random_text(seed, own_words, 10**6)}"
        for seed in range(3000)
    ]
    near_duplicates = [f"{page} footer" for page in pages[:40]]
    verification_row_counts = []

    def map_groups_spy(df, *args):
        verification_row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr("lexmill.llm.jaccard_join.map_groups", map_groups_spy)
    rows = collect_sorted(jaccard_join(documents(spark, [*pages, *near_duplicates])))
    assert [row.n_links for row in rows] == [1] * 40 + [0] * 2960 + [1] * 40
    assert verification_row_counts == [80]


def test_intersection_sizes_and_connected_components_match_reference():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(9000, size=size)) for size in (1, 50, 7000, 9000)]
    overlaps = intersection_sizes(sets, np.array([0, 2]), np.array([1, 3]))
    assert overlaps.tolist() == [
        [len({*sets[a]} & {*sets[b]}) for b in (1, 3)] for a in (0, 2)
    ]
    chain = rng.permutation(np.arange(1, 200))
    assert label_components(201, chain[1:], chain[:-1]).tolist() == [0, *[1] * 199, 200]


def test_keeps_one_row_per_cluster_with_duplicate_or_null_keys(spark):
    rows = [
        (7, CLOSE_VARIANTS[0], "first", 1),
        (7, CLOSE_VARIANTS[0], "first", 1),
        (7, random_text(8, 50), "same key", 2),
        (9, CLOSE_VARIANTS[1], "near copy", 3),
        (None, CLOSE_VARIANTS[2], "near copy", 4),
        (None, random_text(9, 50), "no key", 5),
    ]
    input_df = table(
        spark, "doc_id bigint, text string, class_id string, row int", rows
    )
    deduplicated_df = drop_near_duplicates(input_df)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        # Expect one shuffle for the documents and one for the retained keys.
        assert (
            deduplicated_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange")
            == 2
        )
    assert bag(deduplicated_df) == {rows[0]: 1, rows[2]: 1, rows[5]: 1}


def test_empty_input_and_invalid_config(spark):
    assert jaccard_join(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)
