"""Serialize arrays as compressed bytes, which are cheap for Spark to shuffle and store."""

import numpy as np
import pyarrow as pa

# Counts below this value take one byte. All others get this marker and are stored separately.
OVERFLOW_MARKER = 255


def pack(values: np.ndarray, dtype: str = "<u4") -> bytes:
    """Compress unsigned integers after grouping their bytes by significance (byte shuffling)."""
    byte_planes = (
        values.astype(dtype).view(np.uint8).reshape(-1, np.dtype(dtype).itemsize).T
    )
    return compress(byte_planes.tobytes())


def unpack(packed: bytes, dtype: str = "<u4") -> np.ndarray:
    """Decode the integers serialized by ``pack``."""
    byte_planes = np.frombuffer(decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.ascontiguousarray(byte_planes.T).view(dtype).ravel()


def pack_counts(counts: np.ndarray) -> bytes:
    """Serialize counts of any magnitude and shape, in a format optimized for mostly small values."""
    clipped = np.minimum(counts, OVERFLOW_MARKER).astype(np.uint8)
    compressed = compress(clipped.tobytes())
    return (
        len(compressed).to_bytes(8)
        + compressed
        + pack(counts[clipped == OVERFLOW_MARKER], "<u8")
    )


def unpack_counts(packed: bytes) -> np.ndarray:
    """Decode the counts serialized by ``pack_counts`` into a flat array."""
    overflow_offset = 8 + int.from_bytes(packed[:8])
    clipped = np.frombuffer(decompress(packed[8:overflow_offset]), np.uint8)
    counts = clipped.astype(np.int64)
    counts[clipped == OVERFLOW_MARKER] = unpack(packed[overflow_offset:], "<u8")
    return counts


def compress(data: bytes | pa.Buffer) -> bytes:
    """Compress bytes with zstd and prefix them with the uncompressed length."""
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def decompress(packed: bytes) -> bytes:
    """Decompress the output of ``compress``."""
    return pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd", asbytes=True)
