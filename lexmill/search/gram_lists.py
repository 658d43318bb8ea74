"""Build compressed trigram posting lists from numbered lines and decode them into page bitmasks.

Each task builds an inverted index of its own lines in bounded chunks. The subsequent shuffle by
gram therefore moves one row per gram and chunk instead of one row per occurrence.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lexmill.functions.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_slices,
    find_run_offsets,
)
from lexmill.operators.distribution import ship_library
from lexmill.search.patterns import GRAM_SIZE
from lexmill.search.posting_lists import pack_lists, unpack_lists

PAGE_LINES = 64
CHUNK_CHARACTERS = 2**20
CODE_POINT_BITS = 21
PADDING = " " * (GRAM_SIZE - 1)

POSTING_LIST_SCHEMA = pa.schema(
    {"gram": pa.string(), "volume": pa.int64(), "n": pa.int64(), "holders": pa.binary()}
)
PAGE_MASK_SCHEMA = pa.schema(
    {"gram": pa.string(), "volume": pa.int64(), "page": pa.int32(), "mask": pa.int64()}
)

Batches = Iterable[pa.RecordBatch]


def build_posting_lists(
    lines: DataFrame, chunk_size: int = CHUNK_CHARACTERS
) -> DataFrame:
    """Build a posting list per ``gram`` and ``volume`` chunk: ``n`` line IDs packed in ``holders``.

    A gram starts at every character of ``text``, with A-Z lowercased and trailing space padding.
    Lines can span chunks, so a line may appear in several posting lists for the same gram.
    """

    def index_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_volume(batches, chunk_size):
            yield from _build_inverted_index(batch, chunk_size)

    line_id = (F.col("page") * PAGE_LINES + F.col("bit")).alias("line")
    numbered_lines = lines.select(
        "volume", line_id, F.make_valid_utf8("text").alias("text")
    )
    ship_library(lines.sparkSession)
    return numbered_lines.mapInArrow(
        index_partition, from_arrow_schema(POSTING_LIST_SCHEMA)
    )


def build_page_masks(postings: DataFrame) -> DataFrame:
    """Decode each posting list into a ``mask`` of lines per ``gram``, ``volume`` and ``page``."""

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_slices(batch["n"].to_numpy(), CHUNK_CHARACTERS):
                yield _masks(batch[chunk])

    ship_library(postings.sparkSession)
    return postings.select(POSTING_LIST_SCHEMA.names).mapInArrow(
        decode_partition, from_arrow_schema(PAGE_MASK_SCHEMA)
    )


def _rebatch_by_volume(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches by volume and merge a volume's consecutive runs up to ``target_bytes``."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        for start, stop in pairwise(find_run_offsets(batch["volume"].to_numpy())):
            run = batch[start:stop]
            run_bytes = run["text"].nbytes
            if buffer and (
                buffer_bytes + run_bytes > target_bytes
                or buffer[0]["volume"][0] != run["volume"][0]
            ):
                yield pa.concat_batches(buffer)
                buffer, buffer_bytes = [], 0
            buffer.append(run)
            buffer_bytes += run_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def _build_inverted_index(
    lines: pa.RecordBatch, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    padded_text = PADDING.join([*pc.ascii_lower(lines["text"]).to_pylist(), ""])
    line_offsets = lengths_to_offsets(
        pc.utf8_length(lines["text"]).to_numpy() + len(PADDING)
    )
    line_ids = lines["line"].to_numpy()
    text_end = len(padded_text) - len(PADDING)
    for start in range(0, text_end, chunk_size):
        stop = min(start + chunk_size, text_end)
        row_indices = lengths_to_segment_ids(np.diff(line_offsets.clip(start, stop)))
        in_text = np.arange(start, stop) < line_offsets[row_indices + 1] - len(PADDING)
        codes = _encode_grams(padded_text[start : stop + len(PADDING)])
        grams = pa.array(codes[in_text]).dictionary_encode()
        entries = (
            grams.indices.to_numpy().astype(np.int64) << 32
            | line_ids[row_indices[in_text]]
        )
        entries.sort()
        entries = entries[find_run_offsets(entries)[:-1]]
        list_offsets = find_run_offsets(entries >> 32)
        volumes = pa.repeat(lines["volume"][0], len(grams.dictionary))
        postings = pack_lists(entries.astype(np.uint32), list_offsets)
        gram_strings = _decode_grams(grams.dictionary.to_numpy())
        yield pa.record_batch(
            [gram_strings, volumes, np.diff(list_offsets), postings],
            POSTING_LIST_SCHEMA,
        )


def _encode_grams(text: str) -> np.ndarray:
    """Bit-pack the code points of each complete gram in ``text`` into a single integer."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    count = len(code_points) - GRAM_SIZE + 1
    return sum(
        code_points[i : i + count] << CODE_POINT_BITS * i for i in range(GRAM_SIZE)
    )


def _decode_grams(codes: np.ndarray) -> list[str]:
    code_points = (
        codes[:, None] >> CODE_POINT_BITS * np.arange(GRAM_SIZE)
    ) % 2**CODE_POINT_BITS
    text = code_points.astype("<u4").tobytes().decode("utf-32-le")
    return [text[start : start + GRAM_SIZE] for start in range(0, len(text), GRAM_SIZE)]


def _masks(postings: pa.RecordBatch) -> pa.RecordBatch:
    line_ids, offsets = unpack_lists(postings["holders"])
    row_indices, (pages, bits) = lengths_to_segment_ids(np.diff(offsets)), np.divmod(
        line_ids, PAGE_LINES
    )
    run_starts = find_run_offsets(row_indices, pages)[:-1]
    keys = postings.select(["gram", "volume"]).take(row_indices[run_starts])
    masks = np.bitwise_or.reduceat(1 << bits, run_starts)
    return pa.record_batch(
        [*keys.columns, pages[run_starts].astype(np.int32), masks], PAGE_MASK_SCHEMA
    )
