"""Variational E-step of latent Dirichlet allocation (LDA) for the documents in one task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lexmill.functions.arrays import lengths_to_offsets, chunk_slices, concat_ranges

# Convergence threshold for the mean absolute change in a document's gamma per iteration.
TOLERANCE = 1e-3
# Documents are updated in batches that fit in the CPU cache. Those that have not converged are
# rebatched, with more iterations each round.
BATCH_VALUES = 2**18
FIRST_STEPS = 8
MORE_STEPS = 4
TINY = 1e-100


class Documents(NamedTuple):
    """CSR document-term matrix. Document i has the entries from ``edges[i]`` to ``edges[i + 1]``.

    For each entry, ``counts`` holds the term count and ``places`` holds an index into ``terms``,
    the sorted term ids used by these documents.
    """

    terms: np.ndarray
    edges: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, lengths: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> "Documents":
        """Build the matrix from document lengths and flattened term ids and counts."""
        used = np.zeros(ids.max() + 1, bool)
        used[ids] = True
        indices = np.cumsum(used, dtype=np.int32)[ids] - 1
        return cls(
            np.flatnonzero(used).astype(np.int32),
            lengths_to_offsets(lengths),
            indices,
            counts,
        )

    def mixtures(
        self,
        beta_t: np.ndarray,
        doc_indices: np.ndarray,
        start: np.ndarray,
        prior: float,
    ) -> np.ndarray:
        """Return each selected document's converged, unnormalized ``gamma``, starting at ``start``.

        ``beta_t`` has one row per entry of ``terms`` and one column per topic.
        """
        lengths = np.diff(self.edges)
        gamma = np.tile(start, (len(lengths), 1))
        pending = doc_indices[np.argsort(-lengths[doc_indices], kind="stable")]
        max_iter = FIRST_STEPS
        while len(pending):
            batches = _batch_by_length(pending, lengths, BATCH_VALUES // len(start))
            unconverged = [
                self._refine(batch, beta_t, gamma, prior, max_iter) for batch in batches
            ]
            pending, max_iter = np.concatenate(unconverged), max_iter + MORE_STEPS
        return gamma[doc_indices]

    def expected_counts(
        self, beta: np.ndarray, doc_weights: np.ndarray, start: np.ndarray, prior: float
    ) -> np.ndarray:
        """Return the expected topic-term counts, with the same shape as ``beta``.

        ``beta`` has one row per topic and one column per entry of ``terms``. Documents are weighted
        by ``doc_weights``, and their topic mixtures are inferred from the initial value ``start``.
        """
        sampled = np.flatnonzero(doc_weights)
        beta_t = np.ascontiguousarray(beta.T)
        theta = np.exp(digamma(self.mixtures(beta_t, sampled, start, prior)))
        lengths = np.diff(self.edges)[sampled]
        totals = np.zeros(beta.shape)
        for chunk in chunk_slices(lengths, BATCH_VALUES // len(beta)):
            batch, sizes = sampled[chunk], lengths[chunk]
            entries = concat_ranges(self.edges[batch], sizes)
            indices = self.places[entries].astype(np.intp)
            thetas = theta[chunk].repeat(sizes, axis=0)
            phi_norm = np.einsum("ck,ck->c", thetas, beta_t.take(indices, axis=0))
            ratios = (
                self.counts[entries]
                / (phi_norm + TINY)
                * doc_weights[batch].repeat(sizes)
            )
            # Allocate a new array to guarantee NumPy's fast path; an unpickled array may miss it.
            updates = np.multiply(
                thetas.T, ratios, out=np.empty((len(beta), len(entries)))
            )
            for topic_totals, topic_updates in zip(totals, updates):
                np.add.at(topic_totals, indices, topic_updates)
        return beta * totals

    def _refine(
        self,
        batch: np.ndarray,
        beta_t: np.ndarray,
        gamma: np.ndarray,
        prior: float,
        max_iter: int,
    ) -> np.ndarray:
        """Update ``gamma`` in place for a longest-first batch and return unconverged documents."""
        starts = self.edges[batch, None]
        ends = self.edges[batch + 1, None]
        entries = starts + np.arange(ends[0, 0] - starts[0, 0])
        counts = np.where(
            entries < ends, self.counts.take(entries, mode="clip"), np.float64(0)
        )
        weights = (
            beta_t.take(self.places.take(entries, mode="clip"), axis=0)
            .swapaxes(1, 2)
            .copy()
        )
        batch_gamma = gamma[batch]
        unconverged = np.ones(len(batch), bool)
        for _ in range(max_iter):
            theta = np.exp(digamma(batch_gamma))
            ratios = (theta[:, None] @ weights)[:, 0]
            ratios += TINY
            np.divide(counts, ratios, out=ratios)
            new_gamma = theta * np.vecdot(weights, ratios[:, None]) + prior
            change = np.abs(new_gamma - batch_gamma).sum(axis=1)
            np.copyto(batch_gamma, new_gamma, where=unconverged[:, None])
            unconverged &= change > TOLERANCE * batch_gamma.shape[1]
            if not unconverged.any():
                break
        gamma[batch] = batch_gamma
        return batch[unconverged]


def digamma(values: np.ndarray) -> np.ndarray:
    """Compute the derivative of the log-gamma function for positive values."""
    # Apply the recurrence six times, in pairs, to reach where the asymptotic series is accurate.
    product = values * (values + 5)
    correction = (2 * values + 5) * (
        1 / product + 1 / (product + 4) + 1 / (product + 6)
    )
    shifted = values + 6
    inv_square = 1 / (shifted * shifted)
    series = 1 / 12
    for coefficient in (-691 / 32760, 1 / 132, -1 / 240, 1 / 252, -1 / 120, 1 / 12):
        series = series * inv_square + coefficient
    return np.log(shifted) - 0.5 / shifted - series * inv_square - correction


def _batch_by_length(
    longest_first: np.ndarray, lengths: np.ndarray, max_entries: int
) -> Iterator[np.ndarray]:
    while len(longest_first):
        max_length = lengths[longest_first[0]]
        batch_size = max(max_entries // max_length, 1)
        # End a full batch before the first document that would be more than one-third padding.
        if batch_size <= len(longest_first):
            batch_size = np.count_nonzero(
                3 * lengths[longest_first[:batch_size]] >= 2 * max_length
            )
        yield longest_first[:batch_size]
        longest_first = longest_first[batch_size:]
