"""Posting list compression using delta and varint encoding of sorted integers.

Each delta is stored seven bits per byte, least significant first, with the continuation bit set on
all but the last byte. The posting list of a frequent key thus takes about one byte per entry.
"""

import numpy as np
import pyarrow as pa

from lexmill.functions.arrays import lengths_to_offsets, concat_ranges

VARINT_PAYLOAD_BITS = 7
CONTINUATION_BIT = 1 << VARINT_PAYLOAD_BITS


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode ascending lists of non-negative integers, delimited by ``offsets``, as binary."""
    deltas = np.diff(values.astype(np.int64), prepend=0)
    list_starts = offsets[offsets < len(values)]
    deltas[list_starts] = values[list_starts]
    byte_counts = np.ones(len(deltas), np.int8)
    for shift in range(
        VARINT_PAYLOAD_BITS,
        int(deltas.max(initial=0)).bit_length(),
        VARINT_PAYLOAD_BITS,
    ):
        byte_counts += deltas >= 1 << shift

    byte_offsets = lengths_to_offsets(byte_counts)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(deltas):
        remaining = np.flatnonzero(deltas >= CONTINUATION_BIT)
        data[positions] = deltas
        data[positions[remaining]] |= CONTINUATION_BIT
        deltas = deltas[remaining] >> VARINT_PAYLOAD_BITS
        positions = positions[remaining] + 1
    buffers = [None, pa.py_buffer(byte_offsets[offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_lists(postings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_lists`` into the original values and offsets."""
    packed = postings.to_pylist()
    data = np.frombuffer(b"".join(packed), np.uint8)
    byte_offsets = np.append(0, np.flatnonzero(data < CONTINUATION_BIT) + 1)
    payloads = (data % CONTINUATION_BIT).astype(
        np.int64
    ) << VARINT_PAYLOAD_BITS * concat_ranges(0, np.diff(byte_offsets))
    prefix_sums = lengths_to_offsets(payloads)[byte_offsets]
    offsets = np.searchsorted(
        byte_offsets, lengths_to_offsets(np.fromiter(map(len, packed), np.int64))
    )
    return prefix_sums[1:] - prefix_sums[offsets[:-1]].repeat(np.diff(offsets)), offsets
