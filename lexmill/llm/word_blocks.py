"""Split a corpus into text blocks and its vocabulary into shards, so no task loads all of either.

Each block dictionary-encodes its texts against its own distinct words. It sends one request per
shard with the words assigned to that shard, and receives one response. Each word is therefore
shuffled once per block that contains it, regardless of frequency, and texts are never shuffled.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. An empty string is appended to each
text as its end-of-text token.
"""

from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from lexmill.llm.packed import (
    compress,
    decompress,
    pack,
    pack_counts,
    unpack,
    unpack_counts,
)
from lexmill.llm.tasks import Batches, map_batches, chunk_texts
from lexmill.llm.words import WHITESPACE_TABLE, Words

BLOCK_BYTES = 24 * 2**20
# Number of hash bits used to assign words to shards; supports up to 16 million shards.
HASH_BITS = 24

BLOCK_FIELDS = {
    "block": pa.int64(),
    "n_words": pa.int64(),
    "words": pa.binary(),
    "hashes": pa.binary(),
    "lengths": pa.binary(),
    "symbols": pa.binary(),
}
SHARD_REQUEST_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "shard": pa.int64(),
        "words": pa.binary(),
        "counts": pa.binary(),
    }
)


def build_word_blocks(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Encode about ``block_bytes`` of non-null ``text`` per row; other columns become lists.

    Each block's ``words`` are sorted by their ``hashes``, so every shard is a contiguous slice.
    """
    extra_fields = texts.drop("text").schema
    schema = pa.schema(
        BLOCK_FIELDS
        | {f.name: pa.list_(to_arrow_type(f.dataType)) for f in extra_fields}
    )

    def encode_partition(batches: Batches) -> Batches:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for chunk in chunk_texts(batch["text"], block_bytes):
                extras, batch = (
                    batch[: len(chunk)].drop_columns("text"),
                    batch[len(chunk) :],
                )
                lists = [
                    pa.ListArray.from_arrays([0, len(chunk)], col)
                    for col in extras.columns
                ]
                row = [[value] for value in (next(block_ids), *_encode_block(chunk))]
                yield pa.record_batch([*row, *lists], schema)

    return map_batches(texts, encode_partition, schema)


def build_shard_requests(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Return one row per ``block`` and ``shard`` with their shared ``words`` and ``counts``."""

    def generate_requests(batches: Batches) -> Batches:
        for block in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            words, counts = unpack_words(block["words"]), np.bincount(
                unpack(block["symbols"])
            )
            shard_ids = (
                np.cumsum(unpack_counts(block["hashes"])) * num_shards >> HASH_BITS
            )
            rows = [
                (
                    block["block"],
                    shard,
                    pack_words(words[span]),
                    pack_counts(counts[span]),
                )
                for shard, span in _iter_runs(shard_ids)
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), SHARD_REQUEST_SCHEMA)

    return map_batches(
        blocks.select("block", "words", "hashes", "symbols"),
        generate_requests,
        SHARD_REQUEST_SCHEMA,
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word. The end-of-text token hashes to 0."""
    hashes = np.zeros(len(words), np.uint64)
    is_word = np.asarray(pc.binary_length(words)) > 0
    hashes[is_word] = Words.split(_join_words(words), WHITESPACE_TABLE).hashes()
    return hashes


def pack_words(words: pa.Array) -> bytes:
    """Serialize and compress a non-empty array of words."""
    return compress(_join_words(words)[0].as_buffer())


def unpack_words(packed: bytes) -> pa.Array:
    """Decode the output of ``pack_words`` into an array of words."""
    return pc.split_pattern(
        pa.array([decompress(packed)], pa.large_string()), " "
    ).flatten()


def _encode_block(texts: pa.Array) -> Sequence:
    tokens, lengths = [], []
    for chunk in chunk_texts(texts):
        words = Words.split(chunk, WHITESPACE_TABLE)
        tokens.append(words.strings(mark_ends=True))
        lengths.append(words.counts + 1)
    encoded = pa.concat_arrays(tokens).dictionary_encode()
    hashes = (word_hashes(encoded.dictionary) >> 64 - HASH_BITS).astype(np.int64)
    order = np.argsort(hashes)
    token_ids = np.argsort(order).astype(np.uint32)[encoded.indices.to_numpy()]
    words = encoded.dictionary.take(order)
    hash_deltas = np.diff(hashes[order], prepend=0)
    packed = [pack(values) for values in (np.concatenate(lengths), token_ids)]
    return len(words), pack_words(words), pack_counts(hash_deltas), *packed


def _join_words(words: pa.Array) -> pa.Array:
    word_list = pa.LargeListArray.from_arrays([0, len(words)], words)
    return pc.binary_join(word_list, pa.scalar(" ", words.type))


def _iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    boundaries = np.flatnonzero(np.diff(values, prepend=-1, append=-1)).tolist()
    return (
        (int(values[start]), slice(start, end)) for start, end in pairwise(boundaries)
    )
