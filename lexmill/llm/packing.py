"""Batch sequences of similar length, using the length buckets that minimize padding.

``split_into_sequences`` turns documents into sequences, ``assign_batches`` gives each a bucket and
batch, and ``stack_batches`` builds the padded matrices. The first two need only sequence lengths.
``pack_documents`` converts texts to padded sequences in one step, with token ids packed as bytes.
"""

import struct
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmill.functions.arrays import lengths_to_offsets
from lexmill.llm.columns import as_text, unused_name
from lexmill.llm.tasks import text_udf
from lexmill.llm.tokenizer import Tokenizer
from lexmill.sources.workspace import staged

MAX_LENGTH = 2048
TOKEN_BUDGET = 32_768
BUCKETS = 16
SEQUENCES_PER_RANGE = 2**14


def split_into_sequences(
    documents: DataFrame,
    tokenizer: Tokenizer,
    key: str = "doc_id",
    text: str = "text",
    max_length: int = MAX_LENGTH,
    with_tokens: bool = False,
) -> DataFrame:
    """Split each text's tokens, plus an end token, into sequences of at most ``max_length``.

    The output columns are ``key``, a zero-based ``piece``, ``n_tokens`` and, if ``with_tokens`` is
    set, ``token_ids``. No token is dropped. A null or empty text produces one sequence containing
    only the end token, ``tokenizer.size``.
    """
    extra_columns = {"token_ids": (pa.list_(pa.int32()), list)} if with_tokens else {}
    return _cut(documents.select(key, text), tokenizer, max_length, extra_columns)


def token_type(tokenizer: Tokenizer) -> np.dtype:
    """Return the dtype of ``input_ids`` in ``pack_documents``. Its maximum value is the padding id."""
    return np.dtype("<u2" if tokenizer.size < 2**16 - 1 else "<u4")


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    key: str = "doc_id",
    text: str = "text",
    max_length: int = MAX_LENGTH,
    token_budget: int = TOKEN_BUDGET,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Split and batch documents for training, as in ``split_into_sequences`` and ``assign_batches``.

    ``input_ids`` holds a sequence's token ids, padded to its bucket's length, as ``token_type``
    bytes. Ordering a batch's rows by slot gives its matrix. Tokens are shuffled once, and texts are
    never truncated. Every row is packed, including duplicates. No other column is read, and empty
    input returns no rows.
    """
    dtype = token_type(tokenizer)

    def pack_ids(token_ids: list[int]) -> bytes:
        return struct.pack(f"<{len(token_ids)}{dtype.char}", *token_ids)

    extra_columns = {"input_ids": (pa.binary(), pack_ids)}
    sequences = _cut(documents.select(key, text), tokenizer, max_length, extra_columns)
    assigned_df = assign_batches(
        sequences, [key, "piece"], token_budget=token_budget, buckets=buckets
    )
    num_bytes = (F.col("padded_length") * dtype.itemsize).cast("int")
    padded_ids = F.rpad("input_ids", num_bytes, F.lit(b"\xff")).alias("input_ids")
    return assigned_df.select(*assigned_df.drop("input_ids").columns, padded_ids)


def _cut(
    keyed_texts: DataFrame,
    tokenizer: Tokenizer,
    max_length: int,
    extra_columns: Mapping[str, tuple[pa.DataType, Callable]],
) -> DataFrame:
    """Tokenize and chunk texts. ``extra_columns`` maps names to (type, function of a chunk's ids)."""
    fields = [(name, data_type) for name, (data_type, _) in extra_columns.items()]
    return_type = pa.list_(
        pa.struct([("piece", pa.int32()), ("n_tokens", pa.int64()), *fields])
    )

    def chunk_text(text: str) -> list[tuple]:
        token_ids = [*tokenizer.encode(text), tokenizer.size]
        chunks = (
            token_ids[start : start + max_length]
            for start in range(0, len(token_ids), max_length)
        )
        return [
            (
                index,
                len(chunk),
                *[convert(chunk) for _, convert in extra_columns.values()],
            )
            for index, chunk in enumerate(chunks)
        ]

    key, text = keyed_texts.columns
    chunk_udf = text_udf(
        lambda texts: pa.array(map(chunk_text, texts.to_pylist()), return_type),
        return_type,
    )
    return keyed_texts.select(key, F.inline_outer(chunk_udf(as_text(text))))


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return the upper bounds of at most ``buckets`` buckets that minimize padding for a histogram.

    Dynamic programming adds one bucket at a time. The optimal start of the last bucket is monotonic
    in its end, so divide and conquer over the ends takes O(n log n) steps for n distinct lengths.
    """
    if buckets < 1:
        raise ValueError("there must be at least one bucket")
    lengths = sorted(histogram)
    if len(lengths) <= buckets:
        return lengths
    prefix_counts = lengths_to_offsets(
        np.array([histogram[length] for length in lengths])
    )
    # cost[end] is the minimum padded size of the ``end`` shortest lengths using the buckets so far.
    cost = prefix_counts * np.array([0, *lengths])
    backpointers = []
    for _ in range(buckets - 1):
        next_cost = np.zeros_like(cost)
        best_start = np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low > high:
                continue
            end = (low + high) // 2
            candidates = slice(min_start, min(max_start + 1, end))
            padded_sizes = (
                cost[candidates]
                + (prefix_counts[end] - prefix_counts[candidates]) * lengths[end - 1]
            )
            next_cost[end], best_start[end] = (
                padded_sizes.min(),
                min_start + padded_sizes.argmin(),
            )
            stack += [
                (low, end - 1, min_start, best_start[end]),
                (end + 1, high, best_start[end], max_start),
            ]
        cost = next_cost
        backpointers.append(best_start)
    ends = [len(lengths)]
    for best_start in reversed(backpointers):
        ends.append(best_start[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def assign_batches(
    sequences: DataFrame,
    keys: Sequence[str] = ("doc_id", "piece"),
    length_col: str = "n_tokens",
    token_budget: int = TOKEN_BUDGET,
    buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Add each sequence's ``padded_length`` and its zero-based ``bucket``, ``batch`` and ``slot``.

    A batch holds as many padded sequences from one bucket as fit into ``token_budget``, and only a
    bucket's last batch may hold fewer. Sequences are assigned in the order of a seeded hash of their
    ``keys``, so the result does not depend on partitioning. Large buckets are spread across tasks,
    and only the histogram, of at most ``token_budget`` lengths, is collected to the driver.

    Duplicate rows and rows with null keys get slots like any other. A row without a positive length
    gets nulls, and one longer than the budget raises a ``ValueError``. Existing columns with the
    output names are overwritten, and empty input returns no rows.
    """
    seq_length = F.col(length_col).cast("bigint")
    annotated_df = sequences.select(
        F.struct("*").alias("row"),
        F.when(seq_length > 0, F.least(seq_length, F.lit(token_budget + 1))).alias(
            "length"
        ),
        F.xxhash64(F.lit(seed), *keys).alias("draw"),
        F.monotonically_increasing_id().alias("serial"),
    )
    staged_df = staged(annotated_df, "sequences")
    histogram = dict(
        staged_df.dropna(subset="length").groupBy("length").count().collect()
    )
    if token_budget + 1 in histogram:
        raise ValueError(f"a sequence exceeds the budget of {token_budget} tokens")
    bounds = optimal_boundaries(histogram, buckets)
    exceeded_bounds = F.filter(
        F.lit(bounds).cast("array<int>"), lambda bound: bound < F.col("length")
    )
    bucketed_df = staged_df.withColumn(
        "bucket", F.when(F.col("length") > 0, F.array_size(exceeded_bounds))
    )
    ranked_df = _rank_in_buckets(bucketed_df, sum(histogram.values()))

    bucket_counts = np.zeros(len(bounds), np.int64)
    np.add.at(
        bucket_counts,
        np.searchsorted(bounds, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = token_budget // np.array(bounds, np.int64)
    padded_length, batch_size, first_batch = (
        F.get(F.lit(values).cast("array<bigint>"), F.col("bucket"))
        for values in (
            bounds,
            batch_sizes.tolist(),
            lengths_to_offsets(-(-bucket_counts // batch_sizes)).tolist(),
        )
    )
    position = F.col("rank") - 1
    temp_col = unused_name(sequences, "_placed")
    batch_columns = {
        "bucket": F.col("bucket"),
        "padded_length": padded_length,
        "batch": first_batch + F.floor(position / batch_size),
        "slot": position % batch_size,
    }
    assignment = F.struct(
        *[value.alias(field) for field, value in batch_columns.items()]
    )
    assigned_df = ranked_df.select("row.*", assignment.alias(temp_col))
    return assigned_df.withColumns(
        {field: F.col(temp_col)[field] for field in batch_columns}
    ).drop(temp_col)


def _rank_in_buckets(sequences: DataFrame, num_sequences: int) -> DataFrame:
    """Add each sequence's ``rank`` within its bucket by ``draw``, in one shuffle and without a copy.

    The leading bits of the ``draw`` hash split each bucket into ranges, which are counted
    beforehand to get each range's rank offset.
    """
    prefix_bits = (num_sequences // SEQUENCES_PER_RANGE).bit_length()
    partitioned_df = sequences.withColumn(
        "lot", F.struct("bucket", F.shiftright("draw", 63 - prefix_bits))
    )
    running_count = F.sum("count").over(Window.partitionBy("lot.bucket").orderBy("lot"))
    range_offsets = (
        partitioned_df.groupBy("lot")
        .count()
        .select("lot", (running_count - F.col("count")).alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("lot").orderBy("draw", "length", "serial")
    )
    ranked_df = partitioned_df.withColumn("rank", local_rank).join(range_offsets, "lot")
    return ranked_df.withColumn("rank", F.col("rank") + F.col("before"))


def stack_batches(
    assigned_df: DataFrame, pad_id: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Aggregate sequences with ``token_ids`` into one row per ``batch``, bounded by the token budget.

    ``input_ids`` is the padded matrix. ``lengths`` and ``sources`` (the keys) align with its rows.
    """
    length = F.array_size("token_ids")
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("padded_length") - length).cast("int")
    )
    fields = {
        "input_ids": F.concat("token_ids", padding),
        "lengths": length,
        "sources": F.struct(*keys),
    }
    entry = F.struct("slot", *[value.alias(name) for name, value in fields.items()])
    batches = assigned_df.dropna(subset="batch").groupBy(
        "batch", "bucket", "padded_length"
    )
    stacked_df = batches.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return stacked_df.withColumns(
        {name: F.col("entries")[name] for name in fields}
    ).drop("entries")
