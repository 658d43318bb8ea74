"""Test that encoding and decoding full texts matches the sentencepiece library."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lexmill.llm import pair_agenda
from lexmill.llm.pair_agenda import BpeMerger
from lexmill.llm.pieces import (
    DEFAULT_FILE,
    TOKEN_IDS_TYPE,
    LibraryMismatchError,
    PieceModel,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_sorted, random_text
from tests.support import bag, table

FRAGMENTS = [*"aaeeinst  ▁\n\t1é漢🙂́�", "the", " " * 9, "<s>", "<0x41>", "ation" * 11]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
# Synthetic symbols: tags, one that is a prefix of another, two that overlap, and plain letters.
USER_SYMBOLS = ["<turn>", "<turn>user", "[x.]", "tiona", "onat", "▁<b>", "𓀀", "\n\n"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="module", params=[False, True], ids=["unchecked", "checked"])
def model(request):
    return PieceModel.load(check=request.param)


def with_user_symbols(processor, symbols):
    """Return the serialized model proto with a (text, type) record appended for each symbol."""
    records = [
        b"\x0a%c%b\x18\x04" % (len(symbol.encode()), symbol.encode())
        for symbol in symbols
    ]
    return processor.serialized_model_proto() + b"".join(
        b"\x0a%c%b" % (len(r), r) for r in records
    )


def reference_bpe_merge(word, scores):
    symbols = list(word)
    while True:
        pairs = ["".join(symbols[pos : pos + 2]) for pos in range(len(symbols) - 1)]
        candidates = [
            (-scores[pair], pos) for pos, pair in enumerate(pairs) if pair in scores
        ]
        if not candidates:
            return symbols
        pos = min(candidates)[1]
        symbols[pos : pos + 2] = [pairs[pos]]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(-3, 0), min_size=1
    ),
    st.lists(
        st.text("abc", min_size=1, max_size=2 * pair_agenda.MAX_SHORT_WORD_LENGTH),
        max_size=5,
    ),
)
def test_bpe_merges_highest_scoring_pair_with_leftmost_tie_break(scores, words):
    words = [*words, "abc" * pair_agenda.MAX_SHORT_WORD_LENGTH + "".join(words)]
    ids = {piece: piece_id for piece_id, piece in enumerate(scores)}
    code_points = np.array(list(map(ord, "".join(words))))
    merger = BpeMerger(ids, list(scores.values()))
    symbols, counts = merger.merge(code_points, np.array(list(map(len, words))))
    expected = [reference_bpe_merge(word, scores) for word in words]
    assert counts.tolist() == list(map(len, expected))
    actual_pieces = [
        list(ids)[n] if n < len(ids) else chr(n - len(ids)) for n in symbols
    ]
    assert actual_pieces == [piece for word in expected for piece in word]


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_encode_matches_sentencepiece(model, library, texts):
    encoded = model.encode_batch(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == [library.encode(text) for text in texts]


@settings(deadline=None)
@given(st.data())
def test_decode_matches_sentencepiece(model, library, data):
    special_ids = library.piece_to_id(
        ["<unk>", "<s>", "▁", "▁▁", "▁t", "<0x20>", "<0xC3>", "<0xA9>"]
    )
    id_strategy = (
        st.sampled_from(special_ids)
        | st.integers(0, 258)
        | st.integers(0, model.size - 1)
    )
    id_lists = data.draw(st.lists(st.lists(id_strategy, max_size=8), max_size=6))
    decoded = model.decode_batch(pa.array([[5], *id_lists], TOKEN_IDS_TYPE)[1:])
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_edge_case_and_long_texts_round_trip(spark, library, small_arrow_batches):
    long_word = "".join(random.Random(1).choices("aeinrst", k=300_000))
    long_texts = [random_text(1, 200_000), long_word, " " * 50_001, "漢🙂" * 20_000]
    texts = [
        *EDGE_CASE_TEXTS,
        " a  b ",
        "</s><s>",
        *long_texts,
        *[random_text(n % 50, n) for n in range(150)],
    ]
    model = PieceModel.load()
    rows = collect_sorted(
        model.decode(model.encode(documents(spark, texts)), name="decoded")
    )
    assert [row.token_ids for row in rows] == [
        library.encode(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert collect_sorted(model.round_trip(documents(spark, texts))) == rows


@pytest.mark.parametrize("check", [False, True])
@pytest.mark.parametrize(
    "symbols", [USER_SYMBOLS, ["the▁the", "the▁t"]], ids=["tags", "phrases"]
)
def test_user_defined_symbols_match_sentencepiece(spark, library, symbols, check):
    rng = random.Random(4)
    model_proto = with_user_symbols(library, symbols)
    fragments = [
        *FRAGMENTS,
        *[symbol.replace("▁", " ") for symbol in symbols],
        "<turn",
        "[xy]",
    ]
    texts = ["".join(rng.choices(fragments, k=length % 40)) for length in range(300)]
    rows = collect_sorted(
        PieceModel(model_proto, check).round_trip(documents(spark, texts))
    )
    reference = SentencePieceProcessor(model_proto=model_proto)
    assert [row.token_ids for row in rows] == reference.encode(texts)
    assert [row.decoded for row in rows] == [
        reference.decode(row.token_ids) for row in rows
    ]
    assert {n for row in rows for n in row.token_ids} >= set(
        reference.piece_to_id(symbols)
    )


def test_rejects_non_bpe_model_even_with_check_disabled(library):
    # Append a synthetic trainer spec that sets the model type to unigram.
    with pytest.raises(ValueError, match="merge"):
        PieceModel(library.serialized_model_proto() + b"\x12\x02\x18\x01", check=False)


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark, library):
    model = PieceModel.load()
    schema = "doc_id int, text string, token_ids string, `a.b` int"
    encoded_df = model.encode(table(spark, schema, [(None, "Hi", "old", 1)] * 2))
    assert (
        list(map(tuple, encoded_df.collect()))
        == [(None, "Hi", library.encode("Hi"), 1)] * 2
    )
    assert model.decode(model.encode(documents(spark, []))).collect() == []


def test_null_and_out_of_range_ids_decode_as_unknown(spark, library):
    ids_df = table(
        spark, "token_ids array<bigint>", [(None,), ([],), ([None, -1, 32_000, 2**40],)]
    )
    unknown_text = library.decode([library.unk_id()] * 4)
    assert bag(PieceModel.load().decode(ids_df), "text") == {
        ("",): 2,
        (unknown_text,): 1,
    }


def test_check_raises_on_library_mismatch(monkeypatch):
    model = PieceModel.load()
    monkeypatch.setattr(model._agenda, "_pair_pieces", model._agenda._pair_pieces // 2)
    monkeypatch.setattr(model, "_is_spelled", ~model._is_spelled)
    with pytest.raises(LibraryMismatchError, match="encodes"):
        model.encode_batch(pa.array(["some words"]))
    with pytest.raises(LibraryMismatchError, match="decodes"):
        model.decode_batch(pa.array([[261]], TOKEN_IDS_TYPE))


def test_load_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        PieceModel.load()
