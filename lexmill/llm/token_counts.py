"""Incremental token counts that are updated on edits without re-encoding whole documents.

Each document stores a segment tree. Its leaves are chunks of whole pre-tokens, and every node holds
the character and token counts of its subtree. An edit finds the affected leaves, re-encodes only
those, and updates their ancestors. The root always holds the exact count.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.llm.columns import as_text, unused_name, with_struct_fields
from lexmill.llm.tasks import text_udf
from lexmill.llm.tokenizer import Tokenizer, split_at_safe_boundaries
from lexmill.operators.ordering import number_rows
from lexmill.sources.workspace import staged

LEAF_CHARS = 256
EDITS_PER_PASS = 100_000

TOKEN_TREE_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
TOKEN_INDEX_TYPE = pa.struct({"n_tokens": pa.int64(), "token_tree": TOKEN_TREE_TYPE})
EDIT_STATS_TYPE = pa.struct({"n_edits": pa.int64(), "reencoded_chars": pa.int64()})


def index_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    text: str = "text",
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Add ``n_tokens`` and ``token_tree`` columns, which can be persisted with the text.

    Null and empty texts have no tokens. A span with no safe boundary stays in a single leaf,
    regardless of its length.
    """

    def build_index(texts: pa.Array) -> pa.Array:
        counted = (
            CountedText.build(value, tokenizer, leaf_chars)
            for value in texts.to_pylist()
        )
        return pa.array(
            [document.tree.as_row() for document in counted], TOKEN_INDEX_TYPE
        )

    return with_struct_fields(
        documents, text_udf(build_index, TOKEN_INDEX_TYPE)(as_text(text))
    )


def store_index(
    indexed_df: DataFrame,
    table: str,
    num_buckets: int,
    key: str = "doc_id",
    in_place: bool = False,
) -> DataFrame:
    """Save indexed or edited rows as a new catalog table bucketed by ``key``, and return it.

    This is the last shuffle of the texts: ``apply_edits`` joins an edit log of any size to the
    existing buckets. Its result keeps that partitioning, so it can be saved ``in_place`` with the
    same number of buckets. Rows with the same key share a bucket, so the key should be unique per
    document.
    """
    partitioned_df = (
        indexed_df if in_place else indexed_df.repartition(num_buckets, key)
    )
    partitioned_df.write.format("parquet").bucketBy(num_buckets, key).sortBy(
        key
    ).saveAsTable(table)
    return indexed_df.sparkSession.table(table)


def apply_edits(
    indexed_df: DataFrame,
    edits: DataFrame,
    tokenizer: Tokenizer,
    key: str = "doc_id",
    text: str = "text",
    leaf_chars: int = LEAF_CHARS,
    edits_per_pass: int = EDITS_PER_PASS,
) -> DataFrame:
    """Apply an edit log to the output of ``index_tokens``, updating text, tree and ``n_tokens``.

    Each edit has a ``key`` and a ``sequence`` number. It replaces ``removed`` code points at
    ``start``, a zero-based offset into the text after earlier edits, with ``inserted``. The added
    ``n_edits`` and ``reencoded_chars`` columns report the work done by this call. Each pass applies
    at most ``edits_per_pass`` edits per row, so documents with more need extra passes. A row with
    no edits keeps its tree and count, and its text never leaves the JVM.

    The texts are not shuffled if the edits fit within Spark's broadcast threshold or, on the first
    pass, if the rows come from ``store_index``. Otherwise the join shuffles both sides.

    Ranges are clamped to the text. Null text, ``removed`` and ``inserted`` are treated as empty.
    Edits with a null key, a null start or no matching document are ignored, and duplicates are
    applied once. Null sequence numbers sort first, and ties are broken by the other columns. Edits
    apply to every row with a matching key. Existing columns with the output names are overwritten,
    and empty input produces empty output.
    """
    edit_cols = ["start", "removed", "inserted"]
    edit_log = edits.select(
        F.col(key).alias("key"),
        "sequence",
        F.col("start").cast("bigint"),
        F.zeroifnull("removed").cast("bigint").alias("removed"),
        as_text("inserted").alias("inserted"),
    ).dropna(subset=["key", "start"])
    edit_log = number_rows(
        edit_log.distinct(), ["sequence", *edit_cols], "place", ["key"]
    )
    max_edits = edit_log.agg(F.max("place")).first()[0] or 1

    result_type = pa.struct(
        [pa.field(text, pa.string()), *TOKEN_INDEX_TYPE, *EDIT_STATS_TYPE]
    )
    edit_udf = text_udf(
        partial(_edit_texts, tokenizer, leaf_chars, result_type), result_type
    )
    df = indexed_df.withColumns({field.name: F.lit(0) for field in EDIT_STATS_TYPE})
    unchanged = F.struct(
        as_text(text).alias(text), *TOKEN_INDEX_TYPE.names, *EDIT_STATS_TYPE.names
    )
    join_key = unused_name(df, "_key")
    list_col = unused_name(df, "_edits")
    for offset in range(0, max_edits, edits_per_pass):
        batch_df = edit_log.filter(
            F.col("place").between(offset + 1, offset + edits_per_pass)
        )
        edit_lists = batch_df.groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct("place", *edit_cols)))
        )
        # Materialize the lists so their size is known and adaptive execution can split skewed keys.
        edit_lists = staged(edit_lists.toDF(join_key, list_col), "edit-lists")
        df = staged(df, "edited") if offset else df
        joined_df = df.join(edit_lists, F.col(key) == F.col(join_key), "left").drop(
            join_key
        )
        content = F.when(F.isnotnull(list_col), as_text(text)).otherwise("")
        tree_cols = [
            F.when(F.isnotnull(list_col), F.col("token_tree")[name])
            for name in TOKEN_TREE_TYPE.names
        ]
        edited = edit_udf(content, *tree_cols, list_col, *EDIT_STATS_TYPE.names)
        df = with_struct_fields(joined_df, F.coalesce(edited, unchanged)).drop(list_col)
    return df


def _edit_texts(
    tokenizer: Tokenizer, leaf_chars: int, kind: pa.StructType, *columns: pa.Array
) -> pa.Array:
    results = []
    for text, chars, tokens, edits, n_edits, reencoded in zip(
        *[c.to_pylist() for c in columns]
    ):
        if edits is None:
            results.append(None)
            continue
        document = CountedText.restore(
            text, SegmentTree(chars, tokens), tokenizer, leaf_chars
        )
        for edit in edits:
            reencoded += document.replace(
                edit["start"], edit["removed"], edit["inserted"]
            )
            n_edits += 1
        results.append((str(document), *document.tree.as_row(), n_edits, reencoded))
    return pa.array(results, kind)


class SegmentTree:
    """Character and token sums in heap order: node 1 is the root and i has children 2i and 2i+1.

    The second half of each list holds the leaves, some of which may be empty.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.width = len(chars) // 2

    @classmethod
    def over(cls, chars: Sequence[int], tokens: Sequence[int]) -> "SegmentTree":
        """Build a tree from per-leaf character and token counts."""
        width = 1 << max(len(chars) - 1, 0).bit_length()
        sums = [
            [0] * width + [*leaves] + [0] * (width - len(leaves))
            for leaves in (chars, tokens)
        ]
        for values in sums:
            for node in range(width - 1, 0, -1):
                values[node] = values[2 * node] + values[2 * node + 1]
        return cls(*sums)

    def as_row(self) -> tuple[int, tuple[list[int], list[int]]]:
        """Return the total token count and the tree in its storage format."""
        return self.tokens[1], (self.chars, self.tokens)

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at ``position``, clamped to the text."""
        position = max(min(position, self.chars[1] - 1), 0)
        node, offset = 1, 0
        while node < self.width:
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node - self.width, offset

    def update(self, leaf_index: int, chars: int, tokens: int) -> None:
        """Set a leaf's counts and update the sums of its ancestors."""
        node = self.width + leaf_index
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


class CountedText:
    """An editable text, stored as one chunk per leaf of its segment tree."""

    def __init__(
        self,
        leaves: list[str],
        tree: SegmentTree,
        tokenizer: Tokenizer,
        leaf_chars: int,
    ):
        self.tree = tree
        self._leaves = leaves + [""] * (tree.width - len(leaves))
        self._tokenizer = tokenizer
        self._leaf_chars = leaf_chars

    @classmethod
    def build(cls, text: str, tokenizer: Tokenizer, leaf_chars: int) -> "CountedText":
        """Split a text into leaves and encode each one to build its tree."""
        leaves = split_at_safe_boundaries(text, leaf_chars)
        counts = [len(tokenizer.encode(leaf)) for leaf in leaves]
        return cls(
            leaves,
            SegmentTree.over(list(map(len, leaves)), counts),
            tokenizer,
            leaf_chars,
        )

    @classmethod
    def restore(
        cls, text: str, tree: SegmentTree, tokenizer: Tokenizer, leaf_chars: int
    ) -> "CountedText":
        """Split a text into leaves using its stored tree, without re-encoding."""
        if tree.chars[1] != len(text):
            raise ValueError(
                "a text was changed without its token tree; index it again"
            )
        leaves, start = [], 0
        for length in tree.chars[tree.width :]:
            leaves.append(text[start : start + length])
            start += length
        return cls(leaves, tree, tokenizer, leaf_chars)

    def __str__(self) -> str:
        return "".join(self._leaves)

    def replace(self, start: int, removed: int, inserted: str) -> int:
        """Apply one edit and return the number of characters re-encoded."""
        length = self.tree.chars[1]
        start, end = (
            min(max(pos, 0), length) for pos in (start, start + max(removed, 0))
        )
        # Include one unchanged character on each side so both ends remain safe boundaries.
        (first, offset), (last, _) = self.tree.locate(start - 1), self.tree.locate(end)
        old_region = "".join(self._leaves[first : last + 1])
        region = old_region[: start - offset] + inserted + old_region[end - offset :]

        num_slots = last + 1 - first
        fits = len(region) <= 2 * self._leaf_chars * num_slots
        leaves = split_at_safe_boundaries(
            region, len(region) // num_slots + 1 if fits else self._leaf_chars
        )
        leaves += [""] * (num_slots - len(leaves))
        counts = [len(self._tokenizer.encode(leaf)) for leaf in leaves]
        self._leaves[first : last + 1] = leaves
        if len(leaves) == num_slots:
            for slot, (leaf, count) in enumerate(zip(leaves, counts), first):
                self.tree.update(slot, len(leaf), count)
        else:
            old_counts = self.tree.tokens[self.tree.width :]
            self._regrow(old_counts[:first] + counts + old_counts[last + 1 :])
        return len(region)

    def _regrow(self, counts: list[int]) -> None:
        """Rebuild the tree from the non-empty leaves after an insertion has added leaves."""
        nonempty_counts = [count for count, leaf in zip(counts, self._leaves) if leaf]
        leaves = [leaf for leaf in self._leaves if leaf]
        self.tree = SegmentTree.over(list(map(len, leaves)), nonempty_counts)
        self._leaves = leaves + [""] * (self.tree.width - len(leaves))
