"""NumPy helpers for hashing, chunking and connected components."""

from collections.abc import Iterable, Iterator

import numpy as np

# The odd number nearest to 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects all output bits."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    return values ^ (values >> 32)


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of equal-length integer columns."""
    hashes = GOLDEN_RATIO_64
    for column in columns:
        hashes = (hashes ^ column.astype(np.uint64, copy=False)) * GOLDEN_RATIO_64
        hashes ^= hashes >> 29
    return mix64(hashes)


def chunk_sequences(
    offsets: np.ndarray, limit: int
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Split concatenated non-empty sequences into chunks of at most ``limit`` elements.

    Yields the element slice, the slice of overlapping sequences, and their offsets in the chunk.
    """
    for low in range(0, offsets[-1], limit):
        high = min(low + limit, offsets[-1])
        first = np.searchsorted(offsets, low, "right") - 1
        end = np.searchsorted(offsets, high)
        yield slice(low, high), slice(first, end), np.clip(
            offsets[first : end + 1], low, high
        ) - low


def label_components(num_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex with the lowest id in its connected component; edges are undirected."""
    roots = np.arange(num_vertices)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
