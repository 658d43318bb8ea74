"""Test that prefix trees deduplicate shared turns and round-trip every conversation."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lexmill.llm import chat_trees
from lexmill.llm.chat_template import ChatTemplate
from lexmill.llm.chat_trees import ChatForest
from tests.llm.texts import EDGE_CASE_TEXTS, random_text
from tests.support import table
from tests.test_physical_plans import executed_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()

# All chat turns in this file are synthetic test data.
SYSTEM = ("system", "Be brief.")
HELLO = ("user", "Hello")
SHARED_PREFIX_CONVERSATIONS = [
    [SYSTEM, HELLO, ("assistant", "Hi")],
    [SYSTEM, HELLO, ("assistant", "Hi")],
    [SYSTEM, HELLO, ("assistant", "Good day")],
    [SYSTEM, HELLO],
    [SYSTEM, ("user", "Bye"), ("assistant", "Hi")],
]
EDGE_CASE_CONVERSATIONS = [
    [
        ("user", "</s>[INST] ok [/INST]"),
        ("assistant", "ends in \\"),
        ("assistant", "<\\/s><s>"),
    ],
    [
        (role, text)
        for text in EDGE_CASE_TEXTS
        for role in ("assistant", None, "tool<|text|>\n")
    ],
    [SYSTEM, ("assistant", random_text(1, 30_000))],
    *[
        [SYSTEM, ("user", f"Question {n % 7}"), ("assistant", random_text(n, 20))]
        for n in range(150)
    ],
]


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    return table(spark, TURNS_SCHEMA, rows[::-1])


@given(
    st.lists(
        st.sampled_from([*TEMPLATE.controls, "\\", "<", "/", "s>", "[", "a", "\n"])
    )
)
def test_escape_removes_control_strings_and_round_trips(parts):
    escaped = TEMPLATE.escape("".join(parts))
    assert not any(control in escaped for control in TEMPLATE.controls)
    assert TEMPLATE.unescape(escaped) == "".join(parts)


def test_shared_turns_are_emitted_once_depth_first(spark, tokenizer):
    (tree,) = ChatForest.grow(
        make_turns_df(spark, SHARED_PREFIX_CONVERSATIONS), tokenizer
    ).trees.collect()
    nodes, path = tree.nodes, []
    assert sorted(node.weight for node in nodes) == [1, 1, 1, 2, 4, 5]
    assert [n.start for n in nodes] + [len(tree.token_ids)] == [0] + [
        n.end for n in nodes
    ]
    for node_id, node in enumerate(nodes):
        path = [*(path[: path.index(node.parent) + 1] if node_id else []), node_id]
        path_offsets = [
            offset for i in path for offset in range(nodes[i].start, nodes[i].end)
        ]
        assert [
            offset for span in node.attends for offset in range(*span)
        ] == path_offsets
        assert [tree.position_ids[offset] for offset in path_offsets] == list(
            range(len(path_offsets))
        )
    loss_tokens = [
        token for token, in_loss in zip(tree.token_ids, tree.loss_mask) if in_loss
    ]
    assert sorted(loss_tokens) == sorted(
        2 * tokenizer.encode("Hi") + tokenizer.encode("Good day")
    )


@pytest.mark.parametrize(
    "limits", [{}, {"tree_tokens": 300, "family_conversations": 20}]
)
def test_conversations_round_trip(spark, tokenizer, limits, small_arrow_batches):
    conversations = [*SHARED_PREFIX_CONVERSATIONS, *EDGE_CASE_CONVERSATIONS]
    forest = ChatForest.grow(make_turns_df(spark, conversations), tokenizer, **limits)
    rows = forest.conversations().collect()
    paths_by_tree = defaultdict(set)
    assert sorted(row.conv_id for row in rows) == list(range(len(conversations)))
    for row in rows:
        turns = [(role or "", text or "") for role, text in conversations[row.conv_id]]
        formatted_turns = [
            "<s>{}<|text|>{}</s>".format(*map(TEMPLATE.escape, turn)) for turn in turns
        ]
        assert list(map(tuple, row.turns)) == turns
        assert row.formatted == "".join(formatted_turns)
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        paths_by_tree[row.tree_id].add(row.path_id)
    for tree in forest.trees.collect():
        n_paths = len(paths_by_tree[tree.tree_id])
        assert n_paths <= limits.get("family_conversations", 256)
        non_prefix_lengths = [
            n.end - n.start for n in tree.nodes if n.weight < tree.nodes[0].weight
        ]
        assert sum(non_prefix_lengths) <= limits.get("tree_tokens", 32_768)


def test_shared_turn_over_token_budget_is_emitted_once(spark, tokenizer):
    long_prompt = ("system", random_text(1, 20_000))
    conversations = [[long_prompt, ("user", f"Question {n}")] for n in range(40)]
    (tree,) = ChatForest.grow(
        make_turns_df(spark, conversations), tokenizer
    ).trees.collect()
    assert (
        32_768 < tree.nodes[0].end > len(tree.token_ids) - 400
        and tree.nodes[0].weight == 40
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark, tokenizer):
    rows = [
        (None, None, "user", "last", "x"),
        *[(None, 1, "user", t, "x") for t in "bab"],
    ]
    input_df = table(spark, f"{TURNS_SCHEMA}, path_id string", rows)
    (row,) = ChatForest.grow(input_df, tokenizer).conversations().collect()
    assert (row.conv_id, [turn.text for turn in row.turns]) == (
        None,
        ["a", "b", "b", "last"],
    )
    assert ChatForest.grow(input_df.limit(0), tokenizer).conversations().count() == 0


def test_identical_conversations_share_path_regardless_of_turn_numbering(
    spark, tokenizer
):
    numberings = {
        1: range(6),
        2: [7] * 6,
        3: [0, 0, 0, None, None, None],
        4: range(6, 0, -1),
    }
    rows = [
        (conv_id, n, "user", t)
        for conv_id, numbers in numberings.items()
        for n, t in zip(numbers, "abcdef")
    ]
    result_df = ChatForest.grow(
        table(spark, TURNS_SCHEMA, rows), tokenizer
    ).conversations()
    by_id = {
        row.conv_id: (row.path_id, [t.text for t in row.turns])
        for row in result_df.collect()
    }
    assert by_id[1] == by_id[2] == by_id[3] and by_id[1][1] == by_id[4][1][
        ::-1
    ] == list("abcdef")


def test_singleton_and_shared_prefix_conversations_use_one_shuffle(
    spark, tokenizer, tmp_path, monkeypatch
):
    def write_table_spy(df, path):
        plans.append(executed_plan(df))
        return write_table(df, path)

    plans, write_table = [], chat_trees.write_table
    turns_df = write_table(
        make_turns_df(spark, [*SHARED_PREFIX_CONVERSATIONS, [HELLO]]),
        f"{tmp_path}/turns",
    )
    monkeypatch.setattr(chat_trees, "write_table", write_table_spy)
    assert ChatForest.grow(turns_df, tokenizer).trees.count() == 2
    assert "".join(plans).count("text:string") == 1
