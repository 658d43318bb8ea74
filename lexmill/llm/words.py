"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts.

Texts are normalized with a byte translation table that lowercases A-Z and maps every separator to
a space. Separators are always ASCII, so multi-byte characters are never split.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lexmill.functions.arrays import lengths_to_offsets, concat_ranges
from lexmill.llm.arrays import GOLDEN_RATIO_64, mix64

SPACE = ord(" ")
CHUNK_BYTES = 8


def _build_translation_table(separators: Iterable[int]) -> bytes:
    separator_codes = set(separators)
    return bytes(
        SPACE if code in separator_codes else code for code in range(256)
    ).lower()


WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


@dataclass(frozen=True)
class Words:
    """Normalized texts concatenated into the byte array ``data``, with the offsets of their words.

    Text i starts at byte ``origins[i]`` and spans word indices ``edges[i]`` to ``edges[i + 1]``.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edges: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation: bytes) -> "Words":
        """Tokenize non-null texts using the given byte translation table."""
        raw = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(
            b" ".join([*raw, b" " * CHUNK_BYTES]).translate(translation), np.uint8
        )
        text_offsets = lengths_to_offsets(
            np.fromiter(map(len, raw), np.int64, len(raw)) + 1
        )
        boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.edges)

    def strings(self, mark_ends: bool = False) -> pa.Array:
        """Return all words in order, adding an empty string after each text if ``mark_ends``."""
        lengths = self.ends - self.starts
        if mark_ends:
            lengths = np.insert(lengths, self.edges[1:], 0)
        offsets, content = map(
            pa.py_buffer, (lengths_to_offsets(lengths), self.data[self.data != SPACE])
        )
        return pa.LargeStringArray.from_buffers(len(lengths), offsets, content)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        lengths = self.ends - self.starts
        num_chunks = -(-lengths // CHUNK_BYTES)
        offsets = np.repeat(self.starts, num_chunks) + CHUNK_BYTES * concat_ranges(
            0, num_chunks
        )
        remaining = (np.repeat(self.ends, num_chunks) - offsets).astype(np.uint64)
        uint64_view = np.ndarray(
            len(self.data) - CHUNK_BYTES + 1, "<u8", self.data, strides=1
        )
        chunks = uint64_view[offsets] << (
            8 * (CHUNK_BYTES - np.minimum(remaining, CHUNK_BYTES))
        )
        return np.add.reduceat(
            mix64(chunks + remaining * GOLDEN_RATIO_64),
            lengths_to_offsets(num_chunks)[:-1],
        )


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and byte offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return np.frombuffer(data_buffer or b"", np.uint8), offsets
