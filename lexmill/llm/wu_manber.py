"""Multi-pattern matching (Wu and Manber, "A Fast Algorithm for Multi-Pattern
Searching", 1994) over integer symbols instead of characters."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lexmill.functions.arrays import concat_ranges
from lexmill.llm.arrays import hash_rows

BLOCK_SYMBOLS = 3
MAX_TABLE_BITS = 24
# The input is split into lanes of this many positions; all cursors advance in one vectorized step.
LANE_POSITIONS = 256


class WuManber:
    """Wu-Manber matcher for ``patterns``, a symbol matrix with one pattern per row."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.width = patterns.shape[1]
        self._block = min(BLOCK_SYMBOLS, (self.width + 1) // 2)
        self._bits = min(patterns.size.bit_length() + 4, MAX_TABLE_BITS)

        max_shift = self.width - self._block + 1
        self._shifts = np.full(2**self._bits, max_shift, np.min_scalar_type(max_shift))
        # Blocks closer to a pattern's end are written later, so each slot keeps its minimum shift.
        for end in range(self._block, self.width + 1):
            self._shifts[self._slots(patterns[:, end - self._block : end])] = (
                self.width - end
            )

        keys = self._bucket_keys(patterns)
        self._bucket_patterns = np.argsort(keys)
        self._sorted_keys = keys[self._bucket_patterns]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match. Matches may overlap."""
        if len(symbols) < self.width:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = sliding_window_view(symbols, self.width)
        candidates = self._stops(windows)
        keys = self._bucket_keys(windows[candidates])
        starts = np.searchsorted(self._sorted_keys, keys, "left")
        sizes = np.searchsorted(self._sorted_keys, keys, "right") - starts
        positions = np.repeat(candidates, sizes)
        pattern_ids = self._bucket_patterns[concat_ranges(starts, sizes)]
        is_match = (windows[positions] == self.patterns[pattern_ids]).all(axis=1)
        return positions[is_match], pattern_ids[is_match]

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the candidate match positions that the shift table cannot rule out."""
        cursors = np.arange(0, len(windows), LANE_POSITIONS)
        lane_ends = np.minimum(cursors + LANE_POSITIONS, len(windows))
        candidates = []
        while len(cursors):
            shifts = self._shifts[self._slots(windows[cursors, -self._block :])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidates)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return hash_rows(blocks.T) >> (64 - self._bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Build keys that bucket by the suffix block's slot and sort each bucket by prefix hash.

        A suffix shared by thousands of patterns therefore costs only a binary search.
        """
        suffix_slots = self._slots(windows[:, -self._block :])
        prefix_hashes = hash_rows([suffix_slots, *windows[:, : -self._block].T])
        return (suffix_slots << (64 - self._bits)) | (prefix_hashes >> self._bits)
