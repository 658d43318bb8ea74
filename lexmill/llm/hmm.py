"""Forward-backward algorithm for hidden Markov models, with scaling as in Rabiner (1989).

Sequences are passed as a flat ``symbols`` array and their ``lengths``, which must be positive. They
are batched so that each time step takes only a few matrix operations. Long sequences batch poorly,
so they are split into chunks with exact forward and backward probabilities at the boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lexmill.functions.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_slices,
    concat_ranges,
)

# Approximate symbols per block. The backward pass stores one probability per state for each symbol.
BLOCK_SYMBOLS = 2**20
LONG_SEQUENCE = 2**14
PIECE_SYMBOLS = 2**11
# A high initial self-transition probability lets a few dozen words of context separate the states
# within two or three iterations. Uniform transitions need dozens of iterations.
FIRST_PERSISTENCE = 0.95
PSEUDO_COUNT = 0.5


class _PackedSequences(NamedTuple):
    """Time-major ``symbols`` with their sequence indices (``owners``) and step offsets (``edges``).

    Sequences are sorted longest first, so the active ones are always a prefix of the previous step.
    """

    symbols: np.ndarray
    owners: np.ndarray
    edges: list[int]

    @property
    def members(self) -> np.ndarray:
        return self.owners[: self.edges[1]]


class _SequenceChunks(NamedTuple):
    """Chunk ``lengths``, with each chunk's sequence index and boundary probabilities.

    ``entering`` is P(first state | symbols before the chunk). ``onward`` is proportional to
    P(symbols after the chunk | first state after the chunk).
    """

    lengths: np.ndarray
    sequences: np.ndarray
    entering: np.ndarray
    onward: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters: P(first state), P(next state | state) by row, P(symbol | state) by column."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_moves(
        cls, counts: np.ndarray, emission: np.ndarray
    ) -> "HiddenMarkovModel":
        """Build a model from start and transition counts, smoothed to avoid zero probabilities."""
        smoothed = counts + PSEUDO_COUNT / counts.shape[1]
        probs = smoothed / smoothed.sum(axis=1, keepdims=True)
        return cls(probs[0], probs[1:], emission)

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's log10 likelihood, marginalised over all state paths."""
        totals = np.zeros(len(lengths))
        chunks = self._cut(symbols, lengths)
        for block in _pack_sequences(symbols, chunks.lengths):
            scales = np.empty(len(block.symbols))
            for step, _, scale in self._forward(block, chunks):
                scales[step] = scale
            totals += np.bincount(
                chunks.sequences[block.owners], np.log10(scales), len(lengths)
            )
        return totals

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, parts: int | None = None
    ) -> np.ndarray:
        """Return expected start, transition and emission counts, with one column per state.

        The rows are the start counts, then one per source state, then one per symbol. If ``parts``
        is set, posteriors are rounded to multiples of ``1 / parts`` before emissions are summed.
        """
        start_counts = np.zeros_like(self.start)
        transition_counts = np.zeros_like(self.transition)
        emission_counts = np.zeros(self.emission.shape[::-1])
        chunks = self._cut(symbols, lengths)
        is_first = np.diff(chunks.sequences, prepend=-1) > 0
        for block in _pack_sequences(symbols, chunks.lengths):
            posteriors, block_transitions = self._smooth(block, chunks)
            start_counts += is_first[block.members] @ posteriors[: block.edges[1]]
            transition_counts += block_transitions
            if parts:
                posteriors *= parts
                posteriors = np.rint(posteriors, out=posteriors).astype(
                    np.min_scalar_type(parts)
                )
            symbol_ids = block.symbols.astype(np.intp)
            for state_counts, state_posteriors in zip(emission_counts, posteriors.T):
                state_counts += np.bincount(
                    symbol_ids, state_posteriors, len(state_counts)
                )
        return np.vstack(
            [start_counts, transition_counts, emission_counts.T / (parts or 1)]
        )

    def _smooth(
        self, block: _PackedSequences, chunks: _SequenceChunks
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's posteriors, P(state | full sequence), and expected transition counts."""
        probs = np.empty((len(block.symbols), len(self.start)))
        scales = np.empty(len(probs))
        transition_t = np.ascontiguousarray(self.transition.T)
        for step, alpha, scale in self._forward(block, chunks):
            probs[step], scales[step] = alpha, scale

        ids = block.members
        last_alpha = probs[
            np.take(block.edges, chunks.lengths[ids] - 1) + np.arange(len(ids))
        ]
        suffix_probs = chunks.onward[ids]
        suffix_probs /= (last_alpha @ self.transition * suffix_probs).sum(
            axis=1, keepdims=True
        )
        has_next = np.append(chunks.sequences, -1)[ids + 1] == chunks.sequences[ids]
        counts = last_alpha[has_next].T @ suffix_probs[has_next]
        beta = suffix_probs @ transition_t

        # The backward pass converts the forward probabilities to state posteriors in place.
        weighted_beta = beta[:0]
        for end, start in pairwise(reversed(block.edges)):
            counts += np.dot(probs[start : start + len(weighted_beta)].T, weighted_beta)
            beta[: len(weighted_beta)] = np.dot(weighted_beta, transition_t)
            probs[start:end] *= beta[: end - start]
            weighted_beta = self.emission.take(block.symbols[start:end], axis=0)
            weighted_beta /= scales[start:end, None]
            weighted_beta *= beta[: end - start]
        return probs, counts * self.transition

    def _forward(
        self, block: _PackedSequences, chunks: _SequenceChunks
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each step's slice, P(state | symbols so far) and P(symbol | previous symbols)."""
        predicted = chunks.entering[block.members]
        ones = np.ones_like(self.start)
        for start, end in pairwise(block.edges):
            alpha = self.emission.take(block.symbols[start:end], axis=0)
            alpha *= predicted[: end - start]
            scale = np.dot(alpha, ones)
            alpha /= scale[:, None]
            predicted = np.dot(alpha, self.transition)
            yield slice(start, end), alpha, scale

    def _cut(self, symbols: np.ndarray, lengths: np.ndarray) -> _SequenceChunks:
        is_long = lengths > LONG_SEQUENCE
        chunk_counts = np.where(is_long, -(-lengths // PIECE_SYMBOLS), 1)
        seq_ids = lengths_to_segment_ids(chunk_counts)
        sizes = (lengths[seq_ids] + concat_ranges(0, chunk_counts)) // chunk_counts[
            seq_ids
        ]
        start_probs = np.tile(self.start, (len(sizes), 1))
        suffix_probs = np.ones_like(start_probs)
        ids = np.flatnonzero(is_long[seq_ids])
        transfer = dict(
            zip(ids, self._through(symbols[is_long.repeat(lengths)], sizes[ids]))
        )
        boundaries = np.flatnonzero(np.diff(seq_ids) == 0)
        for chunk in boundaries:
            start_probs[chunk + 1] = _normalize_weights(
                start_probs[chunk] @ transfer[chunk]
            )
        for chunk in boundaries[::-1]:
            suffix_probs[chunk] = _normalize_weights(
                transfer[chunk + 1] @ suffix_probs[chunk + 1]
            )
        return _SequenceChunks(sizes, seq_ids, start_probs, suffix_probs)

    def _through(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return chunk transfer matrices, proportional to P(symbols, next state | first state)."""
        states = len(self.start)
        matrices = np.tile(np.eye(states), (len(lengths), 1, 1))
        for block in _pack_sequences(symbols, lengths):
            transfer = matrices[block.members]
            for start, end in pairwise(block.edges):
                weighted = (
                    transfer[: end - start]
                    * self.emission[block.symbols[start:end], None]
                )
                weighted /= weighted.sum(axis=(1, 2), keepdims=True)
                propagated = np.dot(weighted.reshape(-1, states), self.transition)
                transfer[: end - start] = propagated.reshape(weighted.shape)
            matrices[block.members] = transfer
        return matrices


def initial_transitions(states: int) -> np.ndarray:
    """Return the start and transition probabilities used to initialise training."""
    transitions = FIRST_PERSISTENCE * np.eye(states) + (1 - FIRST_PERSISTENCE) / states
    return np.vstack([np.full(states, 1 / states), transitions])


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum()


def _pack_sequences(
    symbols: np.ndarray, lengths: np.ndarray
) -> Iterator[_PackedSequences]:
    """Batch sequences of similar length into time-major blocks."""
    if not len(lengths):
        return
    offsets = lengths_to_offsets(lengths)
    longest_first = np.argsort(-lengths, kind="stable")
    for block in chunk_slices(lengths[longest_first], BLOCK_SYMBOLS):
        indices = longest_first[block]
        batch_sizes = len(indices) - np.cumsum(np.bincount(lengths[indices]))[:-1]
        seq_ids = indices[concat_ranges(0, batch_sizes)]
        packed_symbols = symbols[offsets[seq_ids] + lengths_to_segment_ids(batch_sizes)]
        yield _PackedSequences(
            packed_symbols, seq_ids, lengths_to_offsets(batch_sizes).tolist()
        )
