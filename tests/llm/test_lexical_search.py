"""Test that the index stores each posting once and that search matches brute-force scoring."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lexmill.llm.columns import copied
from lexmill.llm.lexical_search import StratifiedIndex
from lexmill.llm.strata import MEMBERSHIP_TERM, Shard
from tests.llm.texts import EDGE_CASE_TEXTS, random_text
from tests.support import bag, scan_metric, table

DUPLICATE_TEXT = random_text(-1, 30, 60)
TEXTS = [
    *[random_text(n, 1 + n % 45, 60) if n % 3 else DUPLICATE_TEXT for n in range(450)],
    *EDGE_CASE_TEXTS,
    "W1,w1_w2 ÉÉ éé İstanbul",
    random_text(1, 60_000, 20_000),
]
DOCUMENTS = [
    *enumerate(TEXTS, -5),
    (-5, DUPLICATE_TEXT),
    (None, DUPLICATE_TEXT),
    (None, "one"),
    (7, "one one"),
]
QUERIES = [
    *enumerate(
        [
            *[random_text(n, n, 80) for n in range(1, 25)],
            *EDGE_CASE_TEXTS,
            DUPLICATE_TEXT,
            "unheard",
            "w1 W1",
        ]
    ),
    *[(None, "w3 w4")] * 2,
    (99, random_text(2, 30_000, 20_000)),
]


def extract_terms(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def compute_document_stats(documents):
    term_counts = [
        (key, Counter(extract_terms(text)))
        for key, text in documents
        if extract_terms(text)
    ]
    total_terms = sum(counts.total() for _, counts in term_counts)
    return [
        (key, counts, 10 + 90 * counts.total() * len(term_counts) // total_terms)
        for key, counts in term_counts
    ]


def reference_search(documents, queries, k):
    corpus = compute_document_stats(documents)
    results = Counter()
    doc_freqs = Counter(term for _, counts, _ in corpus for term in counts)
    idf_ratios = {
        term: (2 * len(corpus) + 2) / (2 * freq + 1) for term, freq in doc_freqs.items()
    }
    for query_id, text in queries:
        terms, scored = set(extract_terms(text)), []
        for key, counts, length_norm in corpus:
            matches = [
                (math.floor(1000 * math.log(idf_ratios[t])), counts[t])
                for t in counts
                if t in terms
            ]
            score = sum(
                idf * (10**9 * tf // (1000 * tf + 8 * length_norm))
                for idf, tf in matches
            )
            scored += [(-score, key is None, key)] if score else []
        ranked = enumerate(sorted(scored)[:k], 1)
        results.update(
            (query_id, rank, key, -neg_score) for rank, (neg_score, _, key) in ranked
        )
    return results


@pytest.fixture(scope="module")
def index(spark):
    docs_df = table(spark, "doc_id bigint, text string", DOCUMENTS)
    return StratifiedIndex.build(docs_df, part_terms=600)


def test_index_stores_each_posting_once_and_splits_large_strata(index):
    rows = index.runs.collect()
    keys_by_part = {
        (row.m, row.part): row["keys"] for row in rows if row.term == MEMBERSHIP_TERM
    }
    postings = Counter(
        (row.term.encode(), row.m, row.tf, keys_by_part[row.m, row.part][member])
        for row in rows
        for member in row.members
    )
    corpus = compute_document_stats(DOCUMENTS)
    assert postings == Counter(
        (t, m, tf, key) for key, counts, m in corpus for t, tf in counts.items()
    )
    assert len({row[:4] for row in rows}) == len(rows)
    assert max(map(len, keys_by_part.values())) < 40


@pytest.mark.parametrize("k, block_terms", [(10, 2**20), (1, 4000), (500, 2**20)])
def test_search_matches_brute_force(spark, index, small_arrow_batches, k, block_terms):
    queries_df = table(spark, "item_id bigint, text string", QUERIES)
    results_df = index.search(queries_df, k=k, block_terms=block_terms)
    assert bag(results_df) == reference_search(DOCUMENTS, QUERIES, k)


def test_multi_stage_query_fan_out_preserves_results(spark, index, monkeypatch):
    monkeypatch.setattr(
        "lexmill.llm.lexical_search.copied", lambda *args: copied(*args, fan_out=2)
    )
    results_df = index.search(
        table(spark, "item_id bigint, text string", QUERIES), block_terms=2000
    )
    assert bag(results_df) == reference_search(DOCUMENTS, QUERIES, 10)


def test_prunes_strata_only_when_upper_bound_is_below_top_k_threshold():
    impacts = [9, 9, 9, *[4] * 60]
    membership_rows = [
        dict(m=m, members=[], keys=[-m], term_id=None, impact=None) for m in range(63)
    ]
    posting_rows = [
        dict(m=m, members=[0], keys=[], term_id=1, impact=x)
        for m, x in enumerate(impacts)
    ]
    shard = Shard(
        pa.RecordBatch.from_pylist(
            [row | {"part": 0} for row in posting_rows + membership_rows]
        )
    )
    doc_indices, scores = shard.best(np.array([1, 2]), 1)
    assert (shard.keys.take(doc_indices).to_pylist(), scores.tolist()) == ([-2], [9])
    assert shard.visits == 3


def test_term_in_every_document_of_large_corpus_has_zero_weight(spark):
    index = StratifiedIndex.build(
        spark.range(3000).selectExpr("id AS doc_id", "'same' AS text")
    )
    assert index.search(
        table(spark, "item_id int, text string", [(1, "same")])
    ).isEmpty()


def test_term_lookup_skips_most_index_pages(spark):
    text = " ".join(f"w{i}" for i in range(300_000))
    index = StratifiedIndex.build(table(spark, "doc_id int, text string", [(1, text)]))
    runs_df = index.runs_of(
        table(spark, "term string", [("w17",), ("w99999",), ("w17",)])
    )
    assert runs_df.count() == 2 and scan_metric(runs_df, "numOutputRows") < 50_000


def test_handles_string_keys_and_column_name_collisions(spark):
    rows = [("b", "x y"), ("a", "x z"), ("c", "z")]
    schema = "m string, term string, text int, key int, `a.b` int"
    input_df = table(spark, schema, [(*row, 1, 2, 3) for row in rows])
    results_df = StratifiedIndex.build(input_df, "m", "term").search(
        input_df, "m", "term"
    )
    assert bag(results_df) == reference_search(rows, rows, 10)


def test_empty_queries_or_index_return_no_results(spark, index):
    empty_df = table(spark, "doc_id bigint, item_id bigint, text string", [])
    queries_df = table(spark, "item_id bigint, text string", QUERIES[:3])
    assert index.search(empty_df).isEmpty()
    assert StratifiedIndex.build(empty_df).search(queries_df).isEmpty()
