"""Exact integer inner products using lookup tables (the Method of Four Russians).

Vectors are stored as two's complement bit planes, sign plane first. Each byte of a plane is a
bitmask over eight dimensions. For each anchor, all 256 subset sums of every group of eight
components are precomputed, so a single lookup by that byte replaces eight multiplications.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lexmill.functions.arrays import lengths_to_segment_ids, concat_ranges
from lexmill.llm.words import string_bytes

GROUP = 8
# Number of pairs per batch, chosen so that their partial sums fit in the CPU cache.
CACHED_PAIRS = 2**16


@dataclass(frozen=True)
class PlaneLayout:
    """Packed vector layout: ``bits`` planes of ``groups`` bytes, one byte per dimension group."""

    bits: int
    groups: int

    @classmethod
    def holding(cls, dimensions: int, max_abs: int) -> "PlaneLayout":
        """Return a layout for the given maximum vector length and absolute component value."""
        return cls(max_abs.bit_length() + 1, max(-(-dimensions // GROUP), 1))

    @property
    def size(self) -> int:
        """Size of one packed vector in bytes."""
        return self.bits * self.groups

    def pack(self, vectors: pa.ListArray) -> pa.Array:
        """Pack each integer vector into bytes, zero-padding shorter vectors."""
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(vectors), GROUP * self.groups), np.int64)
        matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
            vectors.flatten().to_numpy()
        )
        bits = reversed(range(self.bits))
        planes = [
            np.packbits((matrix >> bit) & 1, axis=1, bitorder="little") for bit in bits
        ]
        return pa.array([row.tobytes() for row in np.hstack(planes)], pa.binary())

    def planes(self, packed: pa.Array) -> np.ndarray:
        """Return packed vectors as a byte array with axes (vector, plane, group)."""
        data, offsets = string_bytes(packed)
        return data[offsets[0] : offsets[-1]].reshape(
            len(packed), self.bits, self.groups
        )

    def unpack(self, planes: np.ndarray) -> np.ndarray:
        """Decode bit planes into components with axes (vector, group, dimension)."""
        weights = 1 << np.arange(self.bits)[::-1]
        weights[0] *= -1
        bits = np.unpackbits(planes[..., None], axis=-1, bitorder="little")
        return np.einsum("vpgd,p->vgd", bits, weights)


class SubsetSums:
    """Subset-sum lookup tables for an array of anchors with axes (anchor, group, dimension)."""

    def __init__(self, anchors: np.ndarray):
        # Plane sums are bounded by the anchor's L1 norm, so the smallest dtype holding it is exact.
        dtype = np.min_scalar_type(-int(np.abs(anchors).sum(axis=(1, 2)).max()) - 1)
        components = anchors.transpose(1, 2, 0).astype(dtype)
        self.tables = np.zeros((len(components), 2**GROUP, len(anchors)), dtype)
        for dimension in range(GROUP):
            prev_sums = self.tables[:, : 2**dimension]
            component = components[:, dimension, None]
            self.tables[:, 2**dimension : 2 ** (dimension + 1)] = prev_sums + component

    def inner_products(self, planes: np.ndarray) -> np.ndarray:
        """Return exact inner products, with one row per anchor and one column per candidate."""
        num_anchors = self.tables.shape[-1]
        scores = np.empty((num_anchors, len(planes)), np.int64)
        batch_size = CACHED_PAIRS // num_anchors + 1
        for start in range(0, len(planes), batch_size):
            sign_plane, *value_planes = planes[start : start + batch_size].transpose(
                1, 2, 0
            )
            total = -self._plane_sums(sign_plane).astype(np.int64)
            for plane in value_planes:
                total <<= 1
                total += self._plane_sums(plane)
            scores[:, start : start + batch_size] = total.T
        return scores

    def _plane_sums(self, plane: np.ndarray) -> np.ndarray:
        sums = self.tables[0].take(plane[0], axis=0)
        for table, bitmasks in zip(self.tables[1:], plane[1:]):
            sums += table.take(bitmasks, axis=0)
        return sums
