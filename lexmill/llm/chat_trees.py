"""Store conversations as prefix trees so that training processes shared leading turns only once.

Each tree is one training sequence whose nodes are turns in depth-first order. Position ids are
sequential within each conversation, and a token attends only to the intervals of its own
conversation, so the model sees every conversation exactly as it would in isolation.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.llm.chat_template import ChatTemplate
from lexmill.llm.columns import as_text
from lexmill.llm.tasks import Batches, batch_rows, map_batches, map_groups
from lexmill.llm.tokenizer import Tokenizer
from lexmill.operators.distribution import join_summary, broadcast_if_small
from lexmill.operators.ordering import number_rows
from lexmill.sources.workspace import Store, new_folder, scratch, write_table

TREE_TOKENS = 32_768
FAMILY_CONVERSATIONS = 256
BATCH_TOKENS = 2**19

INTERVAL = pa.struct({"start": pa.int32(), "end": pa.int32()})
NODE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "parent": pa.int32(),
        "weight": pa.int64(),
        "attends": pa.list_(INTERVAL),
        "path_id": pa.string(),
    }
)
TREES = pa.schema(
    {
        "tree_id": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(NODE),
    }
)
PATHS = pa.schema(
    {
        "path_id": pa.string(),
        "tree_id": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "formatted": pa.string(),
        "loss_text": pa.string(),
        "n_tokens": pa.int64(),
        "shared_tokens": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatForest:
    """Persisted ``trees`` and a ``members`` table mapping each conversation key to its ``path_id``.

    A tree has a ``tree_id``, ``token_ids``, ``position_ids``, a ``loss_mask`` and ``nodes``. Each
    node is one turn, spanning tokens ``[start, end)``, and ``parent`` is its parent's index. Its
    tokens attend causally within the ``attends`` intervals. ``weight`` counts the conversations
    that include the node, and ``path_id`` is set if any end there. The template's special tokens
    use the three ids after the tokenizer's end token.
    """

    trees: DataFrame
    members: DataFrame
    tokenizer: Tokenizer
    template: ChatTemplate

    @classmethod
    def grow(
        cls,
        turns: DataFrame,
        tokenizer: Tokenizer,
        template: ChatTemplate = ChatTemplate(),
        key: str = "conv_id",
        output: str | None = None,
        tree_tokens: int = TREE_TOKENS,
        family_conversations: int = FAMILY_CONVERSATIONS,
    ) -> "ChatForest":
        """Build and write both tables from rows of ``key``, ``turn``, ``role`` and ``text``.

        Identical conversations are deduplicated into one path. Paths with the same first turn are
        sorted, making those with the longest common prefixes adjacent, and assigned to tasks in
        groups of ``family_conversations``. A new tree is started before the current one exceeds
        ``tree_tokens``, and repeats any prefix turns it needs. The prefix common to all of a tree's
        conversations does not count toward the limit, since splitting could not shorten it.
        Conversations are never truncated, regardless of length.

        Planning uses hashes. Each text is shuffled once to group it by conversation, and a second
        time only if it must be grouped with other conversations that have the same first turn.

        Null roles and texts are treated as empty strings. Every row is a turn, including
        duplicates. Ties on turn number are broken by role and text, and null turn numbers sort
        last. Rows with a null key form one conversation. All other columns are ignored, regardless
        of name, and empty input produces no trees.
        """
        output = output or new_folder(turns.sparkSession, "chat-trees")
        message = F.struct(
            as_text("role").alias("role"), as_text("text").alias("text")
        ).alias("said")
        turn_order = F.struct(F.isnull("turn").alias("missing"), "turn").alias("number")
        rows = turns.select(F.col(key).alias("key"), turn_order, message)
        with scratch(turns.sparkSession, "paths") as store:
            paths = _compute_paths(rows, store)
            assigned_paths = _collect_turns(
                rows, _partition_paths(paths, family_conversations, store)
            )
            build = partial(_build_trees, tokenizer, template, tree_tokens)
            single_path_trees = map_batches(
                assigned_paths.filter("rank IS NULL"),
                partial(_build_single_path_trees, build),
                TREES,
            )
            shared_root_trees = map_groups(
                assigned_paths.filter("rank > 0"),
                ["root", "part"],
                "rank",
                build,
                TREES,
            )
            trees = write_table(
                single_path_trees.union(shared_root_trees), f"{output}/trees"
            )
            members = paths.select(F.col("key").alias(key), "path_id")
            return cls(
                trees, write_table(members, f"{output}/members"), tokenizer, template
            )

    def paths(self) -> DataFrame:
        """Reconstruct each distinct conversation from the tokens that its last turn attends to.

        Each row has a ``path_id``, ``tree_id``, ``turns``, the ``formatted`` string, the unescaped
        ``loss_text`` selected by the loss mask, ``n_tokens``, and ``shared_tokens``, the number of
        tokens also used by other conversations.
        """
        return map_batches(
            self.trees, partial(_read_trees, self.tokenizer, self.template), PATHS
        )

    def conversations(self, *columns: Column | str) -> DataFrame:
        """Join each member to the given path columns (all by default), computed once per path."""
        paths_df = self.paths().select("path_id", *columns) if columns else self.paths()
        return join_summary(self.members, paths_df, ["path_id"])


def _compute_paths(rows: DataFrame, store: Store) -> DataFrame:
    """Return the ``path`` of turn hashes, ``root`` (first hash) and ``path_id`` per ``key``."""

    def aggregate_paths(turns: DataFrame, *sort_cols: str) -> DataFrame:
        turn_hash = F.sha2(F.to_json("said"), 256).substr(1, 32).alias("step")
        sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_cols, turn_hash)))
        path = F.concat_ws("/", sorted_turns["step"]).alias("path")
        has_ties = F.size(F.array_distinct(sorted_turns["number"]["turn"])) < F.count(
            "*"
        )
        return store(turns.groupBy("key").agg(path, has_ties.alias("tied")))

    paths = aggregate_paths(rows, "number")
    tied_keys = paths.filter("tied").select("key", "tied")
    if not tied_keys.isEmpty():
        # Ties on turn number can only be broken by message content.
        tied_rows = join_summary(
            rows, broadcast_if_small(store(tied_keys)), ["key"]
        ).filter("tied")
        paths = paths.filter("NOT tied").union(
            aggregate_paths(tied_rows, "number", "said")
        )
    root = F.substring_index("path", "/", 1)
    path_id = F.sha2("path", 256).substr(1, 32)
    return paths.select("key", "path", root.alias("root"), path_id.alias("path_id"))


def _partition_paths(
    paths: DataFrame, family_conversations: int, store: Store
) -> DataFrame:
    """Return one representative ``key`` per distinct path with its partition assignment.

    The ``place`` struct holds ``path_id`` and ``weight``. If another conversation has the same
    first turn, it also holds the ``root`` and the path's ``rank`` and ``part`` within that root.
    """
    shared_roots = store(paths.groupBy("root").count().filter("count > 1"))
    paths_with_counts = join_summary(paths, broadcast_if_small(shared_roots), ["root"])
    grouped_paths = paths_with_counts.filter("count > 1").groupBy(
        "root", "path", "path_id"
    )
    distinct_paths = grouped_paths.agg(
        F.count("*").alias("weight"), F.min("key").alias("key")
    )
    ranked_paths = number_rows(distinct_paths, ["path"], "rank", ["root"])
    singleton_paths = paths_with_counts.filter("count IS NULL").select(
        "key", "path_id", F.lit(1).alias("weight")
    )
    partition_id = F.floor((F.col("rank") - 1) / family_conversations).alias("part")
    assignment = F.struct("path_id", "weight", "root", "rank", partition_id).alias(
        "place"
    )
    return ranked_paths.unionByName(singleton_paths, allowMissingColumns=True).select(
        "key", assignment
    )


def _collect_turns(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Return each assignment's fields with its key's sorted ``turns``, using a single shuffle."""
    turn_struct = F.when(F.isnull("place"), F.struct("number", "said"))
    turns = F.sort_array(F.collect_list(turn_struct))["said"].alias("turns")
    combined_df = rows.unionByName(places, allowMissingColumns=True)
    aggregated_df = combined_df.groupBy("key").agg(
        F.any_value("place", True).alias("place"), turns
    )
    return aggregated_df.filter(F.isnotnull("place")).select("place.*", "turns")


def _build_single_path_trees(
    build: Callable[..., Batches], batches: Batches
) -> Batches:
    return (
        trees for batch in batches for trees in build(batch, np.arange(len(batch) + 1))
    )


class _PrefixTree:
    """An append-only prefix tree. Conversations must be added in sorted order."""

    def __init__(self, tree_id: str):
        self.row = {"tree_id": tree_id, **{name: [] for name in TREES.names[1:]}}
        self._branch: list[tuple[list[int], int]] = []

    def __len__(self) -> int:
        return len(self.row["token_ids"])

    def shared_turns(self, turns: list[tuple[list[int], list[bool]]]) -> int:
        """Count the leading turns of a conversation that are already in the tree."""
        turn_matches = [
            ids == branch_ids for (ids, _), (branch_ids, _) in zip(turns, self._branch)
        ]
        return [*turn_matches, False].index(False)

    def add(
        self, turns: list[tuple[list[int], list[bool]]], path_id: str, weight: int
    ) -> None:
        """Add a conversation, appending only the turns that are not already in the tree."""
        nodes = self.row["nodes"]
        del self._branch[self.shared_turns(turns) :]
        position = sum(len(ids) for ids, _ in self._branch)
        for ids, mask in turns[len(self._branch) :]:
            start, end = len(self), len(self) + len(ids)
            parent = self._branch[-1][1] if self._branch else None
            attention_spans = [] if parent is None else list(nodes[parent]["attends"])
            is_contiguous = attention_spans and attention_spans[-1][1] == start
            attention_spans.append(
                (attention_spans.pop()[0] if is_contiguous else start, end)
            )
            self._branch.append((ids, len(nodes)))
            nodes.append(
                dict(
                    start=start,
                    end=end,
                    parent=parent,
                    weight=0,
                    attends=attention_spans,
                )
            )
            self.row["token_ids"] += ids
            self.row["position_ids"] += range(position, position + len(ids))
            self.row["loss_mask"] += mask
            position += len(ids)
        for _, node_index in self._branch:
            nodes[node_index]["weight"] += weight
        nodes[self._branch[-1][1]]["path_id"] = path_id


def _special_token_ids(tokenizer: Tokenizer) -> range:
    return range(tokenizer.size + 1, tokenizer.size + 4)


def _encode_turn(
    tokenizer: Tokenizer, template: ChatTemplate, role: str, text: str
) -> tuple[list[int], list[bool]]:
    turn_start, role_end, turn_end = _special_token_ids(tokenizer)
    header_ids = [turn_start, *tokenizer.encode(template.escape(role)), role_end]
    body_ids = tokenizer.encode(template.escape(text))
    mask = (
        [False] * len(header_ids)
        + [role in template.trained_roles] * len(body_ids)
        + [False]
    )
    return [*header_ids, *body_ids, turn_end], mask


def _build_trees(
    tokenizer: Tokenizer,
    template: ChatTemplate,
    tree_tokens: int,
    batch: pa.RecordBatch,
    edges: np.ndarray,
) -> Batches:
    def iter_trees() -> Iterator[_PrefixTree]:
        conversations = batch["turns"]
        path_ids = batch["path_id"]
        weights = batch["weight"]
        for start, end in pairwise(edges):
            tree = _PrefixTree(path_ids[start].as_py())
            common_prefix_len = math.inf
            for i in range(start, end):
                turns = [
                    _encode_turn(tokenizer, template, **turn)
                    for turn in conversations[i].as_py()
                ]
                turn_lengths = [len(ids) for ids, _ in turns]
                shared_len = sum(turn_lengths[: tree.shared_turns(turns)])
                common_prefix_len = (
                    min(common_prefix_len, shared_len) if len(tree) else math.inf
                )
                if (
                    len(tree) + sum(turn_lengths) - shared_len - common_prefix_len
                    > tree_tokens
                ):
                    yield tree
                    tree = _PrefixTree(path_ids[i].as_py())
                    common_prefix_len = math.inf
                tree.add(turns, path_ids[i].as_py(), weights[i].as_py())
            yield tree

    return batch_rows(
        ((tree.row, len(tree)) for tree in iter_trees()), TREES, BATCH_TOKENS
    )


def _read_trees(
    tokenizer: Tokenizer, template: ChatTemplate, batches: Batches
) -> Batches:
    trees = (tree for batch in batches for tree in batch.to_struct_array())
    paths = (path for tree in trees for path in _read_tree(tokenizer, template, tree))
    return batch_rows(((path, path["n_tokens"]) for path in paths), PATHS, BATCH_TOKENS)


def _read_tree(
    tokenizer: Tokenizer, template: ChatTemplate, tree: pa.Scalar
) -> Iterator[dict]:
    all_ids, positions, mask = (
        np.asarray(tree[name].values) for name in TREES.names[1:4]
    )
    nodes = tree["nodes"].as_py()
    special_tokens = dict(zip(_special_token_ids(tokenizer), template.marks))
    weights = np.repeat(
        [node["weight"] for node in nodes], [n["end"] - n["start"] for n in nodes]
    )
    for node in (node for node in nodes if node["path_id"]):
        path_indices = np.concatenate(
            [np.arange(span["start"], span["end"]) for span in node["attends"]]
        )
        if (positions[path_indices] != np.arange(len(path_indices))).any():
            raise ValueError(
                f"the positions of path {node['path_id']} do not count up from 0"
            )
        ids = all_ids[path_indices]
        special_indices = np.flatnonzero(ids >= tokenizer.size)
        texts = [
            tokenizer.decode(ids[a + 1 : b].tolist())
            for a, b in pairwise([*special_indices, len(ids)])
        ]
        unescaped_texts = [template.unescape(text) for text in texts]
        yield {
            "path_id": node["path_id"],
            "tree_id": tree["tree_id"].as_py(),
            "turns": list(zip(unescaped_texts[0::3], unescaped_texts[1::3])),
            "formatted": "".join(
                special_tokens[token_id] + text
                for token_id, text in zip(ids[special_indices], texts)
            ),
            "loss_text": template.unescape(
                tokenizer.decode(ids[mask[path_indices]].tolist())
            ),
            "n_tokens": len(ids),
            "shared_tokens": int((weights[path_indices] > 1).sum()),
        }
