"""Byte-pair encoding (BPE): merge characters into the pieces of a scored vocabulary.

A word's merge candidates are its adjacent symbol pairs that form a piece. The pair whose piece
scores highest is merged, the leftmost on a tie, and the two resulting pairs are considered as new
candidates. This repeats until no candidates remain.

A symbol is a piece id or, for an out-of-vocabulary character, ``size`` plus its code point.
"""

import sys
from array import array
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd

from lexmill.functions.arrays import lengths_to_offsets, concat_ranges

# Up to this length, a vectorized scan over many words is faster than one heap per word.
MAX_SHORT_WORD_LENGTH = 48
WORD_BOUNDARY = 2**31 - 1
NO_PAIR = 2**31 - 1


class BpeMerger:
    """Applies a vocabulary's BPE merges, given the ids of its normal ``pieces`` and each id's score."""

    def __init__(self, pieces: Mapping[str, int], scores: Sequence[float]):
        self.size = len(scores)
        self._characters = np.arange(sys.maxunicode + 1, dtype=np.int32) + self.size
        char_symbols = {
            char: self.size + ord(char) for piece in pieces for char in piece
        }
        symbols = char_symbols | dict(pieces)
        self._pieces = {}
        for piece, piece_id in pieces.items():
            if len(piece) == 1:
                self._characters[ord(piece)] = piece_id
            for split in range(1, len(piece)):
                if piece[:split] in symbols and piece[split:] in symbols:
                    self._pieces[
                        symbols[piece[:split]] << 32 | symbols[piece[split:]]
                    ] = piece_id

        # Rank 0 is the highest score. The appended entries are sentinels for pairs that are not found.
        self._ranks = np.unique(np.negative(scores), return_inverse=True)[1].tolist()
        self._pairs = pd.Index(list(self._pieces), np.int64)
        merged_ids = list(self._pieces.values())
        self._pair_pieces = np.array([*merged_ids, WORD_BOUNDARY], np.int32)
        self._pair_ranks = np.array(
            [*[self._ranks[piece_id] for piece_id in merged_ids], NO_PAIR], np.int32
        )

    def merge(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE to concatenated non-empty words; return the final symbols and the count per word."""
        symbols = self._characters[code_points]
        offsets = lengths_to_offsets(lengths)
        results = self._merge_short(symbols, offsets, lengths)
        for word_id in np.flatnonzero(lengths > MAX_SHORT_WORD_LENGTH):
            results.append(
                (
                    [word_id],
                    self._merge_long(symbols[offsets[word_id] : offsets[word_id + 1]]),
                )
            )

        counts = np.zeros(len(lengths), np.int64)
        for word_ids, rows in results:
            counts[word_ids] = rows.shape[-1]
        merged = np.empty(counts.sum(), np.int32)
        output_offsets = lengths_to_offsets(counts)
        for word_ids, rows in results:
            merged[concat_ranges(output_offsets[word_ids], counts[word_ids])] = (
                rows.ravel()
            )
        return merged, counts

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._pairs.get_indexer(keys.ravel()).reshape(keys.shape)

    def _merge_short(
        self, symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> list:
        """Apply merges to all short words at once, using a matrix of pair ranks with a row per word.

        A merge shortens a word by one symbol, so it is next processed with the words of that length.
        """
        word_ids, results = np.empty(0, np.int64), []
        rows, ranks = (
            np.empty((0, MAX_SHORT_WORD_LENGTH + padding), np.int32)
            for padding in (2, 1)
        )
        for length in range(MAX_SHORT_WORD_LENGTH, 0, -1):
            new_word_ids = np.flatnonzero(lengths == length)
            new_rows = np.full((len(new_word_ids), length + 2), WORD_BOUNDARY, np.int32)
            new_rows[:, 1:-1] = symbols[offsets[new_word_ids, None] + np.arange(length)]
            new_ranks = self._pair_ranks[self._find(new_rows[:, :-1], new_rows[:, 1:])]
            array_pairs = zip(
                (word_ids, rows, ranks), (new_word_ids, new_rows, new_ranks)
            )
            word_ids, rows, ranks = map(np.concatenate, array_pairs)

            best_pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(word_ids)), best_pos] < NO_PAIR
            results.append((word_ids[~can_merge], rows[~can_merge, 1:-1]))
            row = np.flatnonzero(can_merge)
            pos = best_pos[can_merge]
            piece_ids = self._pair_pieces[
                self._find(rows[row, pos], rows[row, pos + 1])
            ]
            rows[row, pos + 1] = piece_ids
            ranks[row, pos - 1] = self._pair_ranks[
                self._find(rows[row, pos - 1], piece_ids)
            ]
            ranks[row, pos + 1] = self._pair_ranks[
                self._find(piece_ids, rows[row, pos + 2])
            ]
            keep_mask = np.repeat(can_merge[:, None], length + 2, axis=1)
            keep_mask[row, pos] = False
            word_ids = word_ids[can_merge]
            rows = rows[keep_mask].reshape(-1, length + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, length)
        return results

    def _merge_long(self, word: np.ndarray) -> np.ndarray:
        """Apply merges to one word using a heap of candidate pairs, skipping stale entries."""
        symbols = array("i", np.pad(word, 1, constant_values=WORD_BOUNDARY).tobytes())
        prev_pos, next_pos = (
            array("i", range(step, len(symbols) + step)) for step in (-1, 1)
        )

        def get_merged_id(pos: int) -> int | None:
            return self._pieces.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def make_heap_entry(pos: int) -> int:
            piece_id = get_merged_id(pos)
            return 0 if piece_id is None else self._ranks[piece_id] << 32 | pos

        heap = list(filter(None, map(make_heap_entry, range(1, len(word)))))
        heapify(heap)
        while heap:
            best_entry = heappop(heap)
            left = best_entry % 2**32
            if make_heap_entry(left) == best_entry:
                right = next_pos[left]
                symbols[left], symbols[right] = get_merged_id(left), WORD_BOUNDARY
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for new_entry in filter(
                    None, map(make_heap_entry, (prev_pos[left], left))
                ):
                    heappush(heap, new_entry)
        merged = np.frombuffer(symbols, np.int32)
        return merged[merged != WORD_BOUNDARY]
