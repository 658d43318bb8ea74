"""Hashed word shingles, with text digests, MinHash sketches and exact intersection sizes."""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lexmill.functions.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_slices,
    concat_ranges,
)
from lexmill.llm.arrays import hash_rows, mix64
from lexmill.llm.words import WHITESPACE_TABLE, Words

SKETCH_TOKENS = 128
SKETCH_TOKEN_DTYPE = np.dtype("<u2")

# Compute sketches over this many shingles at a time so that they fit in the CPU cache.
CACHED_SHINGLES = 2**15
PRODUCT_COLUMNS = 4096


@dataclass(frozen=True)
class Shingles:
    """A batch's 64-bit shingle ``hashes`` in text order, with per-text offsets in ``edges``.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text that is empty or shorter than
    the shingle width produces one shingle, so no set is empty.
    """

    hashes: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Hash every sliding window of ``width`` words."""
        words = Words.split(texts, WHITESPACE_TABLE)
        # Zero-pad each text so that short texts still fill one shingle.
        offsets = lengths_to_offsets(words.counts + width)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, 1)
        hashes = hash_rows(
            padded[i : len(padded) - width + 1 + i] for i in range(width)
        )
        return cls(
            hashes[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)
        )

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per text that identifies its exact word sequence."""
        return [
            hashlib.sha256(self.hashes[a:b]).digest()[:16]
            for a, b in pairwise(self.edges)
        ]

    def sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes."""
        sorted_hashes = (
            np.sort(self.hashes[start:end]) for start, end in pairwise(self.edges)
        )
        return [
            hashes[np.append(True, hashes[1:] != hashes[:-1])]
            for hashes in sorted_hashes
        ]

    def sketches(self) -> list[bytes]:
        """Return each text's MinHash sketch as ``SKETCH_TOKENS`` packed 16-bit values.

        The fraction of positions where two sketches match estimates the texts' Jaccard similarity.
        """
        multipliers = (
            mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        min_hashes = np.empty((SKETCH_TOKENS, len(self.edges) - 1), np.uint32)
        for chunk in chunk_slices(np.diff(self.edges), CACHED_SHINGLES):
            start = self.edges[chunk.start]
            end = self.edges[chunk.stop]
            hashes = self.hashes[start:end].astype(np.uint32)
            offsets = self.edges[chunk] - start
            for i, multiplier in enumerate(multipliers):
                min_hashes[i, chunk] = np.minimum.reduceat(hashes * multiplier, offsets)
        return [sketch.tobytes() for sketch in min_hashes.T.astype(SKETCH_TOKEN_DTYPE)]


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes for the sets indexed by ``left`` and ``right``.

    Entries that compare a set with itself are not meaningful.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = lengths_to_segment_ids(np.array([len(s) for s in sets]))[order]
    is_first = np.append(True, elements[1:] != elements[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    sizes = np.zeros((len(left), len(right)), np.int64)
    block_offsets = np.flatnonzero(
        np.diff(columns // PRODUCT_COLUMNS, prepend=-1, append=-1)
    )
    for start, end in pairwise(block_offsets):
        block_columns = columns[start:end] % PRODUCT_COLUMNS
        incidence = np.zeros((len(sets), block_columns[-1] + 1), np.float32)
        incidence[set_ids[start:end], block_columns] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes
