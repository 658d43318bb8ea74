"""Test that bucket boundaries minimize padding and batches fit the budget without losing tokens."""

import pickle
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from lexmill.llm.packing import (
    assign_batches,
    split_into_sequences,
    optimal_boundaries,
    stack_batches,
)
from lexmill.llm.tokenizer import Tokenizer
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tests.support import bag, table

SEQUENCES_SCHEMA = "doc_id bigint, piece int, n_tokens bigint"


def total_padding(histogram, bounds):
    return sum(
        n * (min(b for b in bounds if b >= size) - size)
        for size, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_boundaries_minimize_padding(histogram, buckets):
    bounds, (*shorter, longest) = optimal_boundaries(histogram, buckets), sorted(
        histogram
    )
    candidates = combinations(shorter, min(buckets - 1, len(shorter)))
    assert len(bounds) <= buckets and bounds == sorted(set(bounds))
    assert total_padding(histogram, bounds) == min(
        total_padding(histogram, [*c, longest]) for c in candidates
    )


def test_batches_contain_each_token_exactly_once(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *[random_text(n, n) for n in range(60)],
        random_text(0, 20_000),
    ]
    sequences_df = split_into_sequences(
        documents(spark, texts), tokenizer, max_length=64, with_tokens=True
    )
    assigned_df = assign_batches(sequences_df, token_budget=200, buckets=4)
    pieces_by_doc = defaultdict(dict)
    for batch in stack_batches(assigned_df, pad_id=-1).collect():
        assert len(batch.input_ids) * batch.padded_length <= 200
        for ids, length, source in zip(
            batch.input_ids, batch.lengths, batch.sources, strict=True
        ):
            assert ids[length:] == [-1] * (batch.padded_length - length)
            assert source.piece not in pieces_by_doc[source.doc_id]
            pieces_by_doc[source.doc_id][source.piece] = ids[:length]
    for doc_id, text in enumerate(texts):
        reassembled = [
            token for _, ids in sorted(pieces_by_doc[doc_id].items()) for token in ids
        ]
        assert reassembled == [*tokenizer.encode(text or ""), tokenizer.size]


def test_batches_are_full_consecutively_numbered_and_partition_independent(
    spark, many_partitions
):
    rows = [(n, 0, 7 if n % 2 else n % 50 + 1) for n in range(900)]
    sequences_df = table(spark, SEQUENCES_SCHEMA, rows)
    assigned_dfs = [
        assign_batches(sequences_df.repartition(n), token_budget=100, buckets=3)
        for n in (1, 7)
    ]
    assert bag(assigned_dfs[0]) == bag(assigned_dfs[1])
    bounds = optimal_boundaries(Counter(row[2] for row in rows), 3)
    slots_by_batch = defaultdict(list)
    for row in assigned_dfs[0].collect():
        expected_length = min(bound for bound in bounds if bound >= row.n_tokens)
        assert row.padded_length == bounds[row.bucket] == expected_length
        slots_by_batch[row.batch, row.padded_length].append(row.slot)
    assert sorted(batch for batch, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_batch.values()
    )
    partial_lengths = [
        length
        for (_, length), slots in slots_by_batch.items()
        if len(slots) != 100 // length
    ]
    assert len(partial_lengths) == len(set(partial_lengths))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [*[(None, 0, 4, "a", "r")] * 2, (1, 0, None, "b", "r"), (2, 0, 0, "c", "r")]
    assigned_df = assign_batches(
        table(spark, f"{SEQUENCES_SCHEMA}, batch string, rank string", rows)
    )
    expected = {(4, 0, 0, "r"): 1, (4, 0, 1, "r"): 1, (None, None, None, "r"): 2}
    assert bag(assigned_df, "padded_length", "batch", "slot", "rank") == expected
    assert assign_batches(table(spark, SEQUENCES_SCHEMA, [])).count() == 0
    with pytest.raises(ValueError, match="exceeds the budget"):
        assign_batches(table(spark, SEQUENCES_SCHEMA, [(1, 0, 11)]), token_budget=10)


def test_tokenizer_initializes_encoding_lazily(monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(tiktoken, "Encoding", None)
        tokenizer = Tokenizer(b"YQ== 0\nYg== 1\nYWI= 2\n")
        assert tokenizer.size == 3 and pickle.dumps(tokenizer)
    assert tokenizer.encode("aba") == [2, 0]
