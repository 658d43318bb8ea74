"""Test that incremental token counts match re-encoding the edited text from scratch."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexmill.llm.token_counts import CountedText, apply_edits, index_tokens, store_index
from lexmill.sources.workspace import staged
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_sorted, random_text
from tests.support import bag, configured, table

EDITS_SCHEMA = (
    "doc_id bigint, sequence int, start bigint, removed bigint, inserted string"
)
PARTS = [
    " ",
    " ",
    "\n",
    " ",
    "\x1c",
    "the",
    "re",
    "s",
    "ll",
    "'",
    ".",
    "7",
    "é",
    "漢",
    "。",
    "🙂",
]
snippets = st.lists(st.sampled_from(PARTS), max_size=40).map("".join)
edit_lists = st.lists(
    st.tuples(st.integers(0, 70), st.integers(0, 30), snippets), max_size=8
)


@settings(deadline=None, max_examples=600)
@given(snippets, edit_lists, st.integers(1, 9))
def test_subtree_counts_remain_correct_after_edits(tokenizer, text, edits, leaf_chars):
    document = CountedText.build(text, tokenizer, leaf_chars)
    for start, removed, inserted in edits:
        document.replace(start, removed, inserted)
        text = text[:start] + inserted + text[start + removed :]
        document = CountedText.restore(
            str(document), document.tree, tokenizer, leaf_chars
        )
    tree = document.tree
    assert (str(document), tree.tokens[1]) == (text, len(tokenizer.encode(text)))
    for sums in (tree.chars, tree.tokens):
        assert all(
            sums[n] == sums[2 * n] + sums[2 * n + 1] for n in range(1, tree.width)
        )


@pytest.mark.parametrize("run", [" ", "\n", "a", "-"])
def test_long_single_character_run_round_trips(tokenizer, run):
    text = f"before{run * 2_000_001}after"
    assert tokenizer.decode(tokenizer.encode(text)) == text


def test_long_whitespace_encodes_identically_on_both_code_paths(tokenizer):
    prefix = "a" + " \n\n" * 5000 + " b"
    filler = " c" * 300_000
    assert tokenizer.encode(prefix + filler) == tokenizer.encode(
        prefix
    ) + tokenizer.encode(filler)


@pytest.mark.parametrize("edits_per_pass", [100, 4])
def test_edit_log_updates_stored_index_incrementally(spark, tokenizer, edits_per_pass):
    texts, rng, edit_log = (
        [*EDGE_CASE_TEXTS, random_text(1, 50_000)],
        random.Random(3),
        [],
    )
    indexed_df = staged(index_tokens(documents(spark, texts), tokenizer), "indexed")
    texts = [text or "" for text in texts]
    assert [r.n_tokens for r in collect_sorted(indexed_df)] == [
        len(tokenizer.encode(t)) for t in texts
    ]
    for sequence in range(6 * len(texts)):
        doc_id = sequence % len(texts)
        start = rng.randint(0, len(texts[doc_id]))
        removed = rng.randrange(9)
        edit_log.append((doc_id, sequence, start, removed, rng.choice(PARTS) * 3))
        texts[doc_id] = (
            texts[doc_id][:start] + edit_log[-1][-1] + texts[doc_id][start + removed :]
        )
    edits_df = table(spark, EDITS_SCHEMA, edit_log[::-1])
    rows = collect_sorted(
        apply_edits(indexed_df, edits_df, tokenizer, edits_per_pass=edits_per_pass)
    )
    expected = [(text, len(tokenizer.encode(text)), 6) for text in texts]
    assert [(row.text, row.n_tokens, row.n_edits) for row in rows] == expected
    assert 0 < rows[-1].reencoded_chars < len(texts[-1]) / 50


def test_handles_edge_case_edits_duplicate_rows_and_column_name_collisions(
    spark, tokenizer
):
    rows = [
        (1, "abc", "x", 7),
        (1, "abc", "x", 7),
        (None, "no key", "y", 8),
        (2, "idle", "z", 9),
    ]
    input_df = table(
        spark, "doc_id bigint, text string, n_edits string, start int", rows
    )
    indexed_df = index_tokens(input_df, tokenizer)
    edit_log = [
        (1, 1, 99, None, "!"),
        (1, 1, 99, None, "!"),
        (1, 1, 99, None, "?"),
        (1, None, -5, 6, None),
        (1, 2, None, 1, "lost"),
        (None, 1, 0, 1, "lost"),
        (404, 1, 0, 1, "lost"),
    ]
    edited_df = apply_edits(indexed_df, table(spark, EDITS_SCHEMA, edit_log), tokenizer)
    expected = {("bc!?", 3, 7): 2, ("no key", 0, 8): 1, ("idle", 0, 9): 1}
    assert bag(edited_df, "text", "n_edits", "start") == expected
    assert bag(
        apply_edits(indexed_df, table(spark, EDITS_SCHEMA, []), tokenizer), "n_edits"
    ) == {(0,): 4}
    assert (
        apply_edits(
            indexed_df.limit(0), table(spark, EDITS_SCHEMA, edit_log), tokenizer
        ).count()
        == 0
    )


def test_apply_edits_skips_unedited_documents(spark, tokenizer):
    indexed_df = index_tokens(documents(spark, ["one", "two", None]), tokenizer)
    # Restoring the second document would fail because its text no longer matches its token tree.
    stale_df = indexed_df.replace("two", "two more", "text")
    edited_df = apply_edits(
        stale_df, table(spark, EDITS_SCHEMA, [(0, 1, 3, 0, " more")]), tokenizer
    )
    expected = {("one more", 2, 1): 1, ("two more", 1, 0): 1, ("", 0, 0): 1}
    assert bag(edited_df, "text", "n_tokens", "n_edits") == expected


def test_restore_rejects_mismatched_tree(tokenizer):
    with pytest.raises(ValueError, match="index it again"):
        CountedText.restore(
            "longer", CountedText.build("text", tokenizer, 8).tree, tokenizer, 8
        )


def shuffles_text(df, capsys, broadcast_threshold="-1"):
    with configured(
        df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        df.select("*").explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    return any(
        "text#" in columns or "token_tree#" in columns for columns in exchange_inputs
    )


def test_shuffles_text_only_when_edit_log_exceeds_broadcast_threshold(
    spark, tokenizer, capsys
):
    indexed_df = staged(
        index_tokens(documents(spark, EDGE_CASE_TEXTS), tokenizer), "indexed"
    )
    edits_df = table(
        spark, EDITS_SCHEMA, [(doc_id, 1, 2, 1, " and ") for doc_id in range(5)]
    )
    edited_df = apply_edits(indexed_df, edits_df, tokenizer)
    assert not shuffles_text(edited_df, capsys, "10m") and shuffles_text(
        edited_df, capsys, "10"
    )


def test_bucketed_index_applies_edits_without_shuffling_text(
    spark, tokenizer, tmp_path, capsys
):
    spark.sql(f"CREATE DATABASE token_indexes LOCATION '{tmp_path}'")
    texts = [random_text(seed, 50) for seed in range(20)]
    stored_df = store_index(
        index_tokens(documents(spark, texts), tokenizer), "token_indexes.v0", 4
    )
    for version in (1, 2):
        edits_df = table(
            spark,
            EDITS_SCHEMA,
            [(doc_id, 1, 0, 0, "So ") for doc_id in range(0, 20, version)],
        )
        edited_df = apply_edits(stored_df, edits_df, tokenizer)
        assert not shuffles_text(edited_df, capsys)
        stored_df = store_index(
            edited_df, f"token_indexes.v{version}", 4, in_place=True
        )
        assert len(stored_df.inputFiles()) == 4
        texts = [
            "So " * (doc_id % version == 0) + text for doc_id, text in enumerate(texts)
        ]
    expected = [(text, len(tokenizer.encode(text))) for text in texts]
    assert [(row.text, row.n_tokens) for row in collect_sorted(stored_df)] == expected
