"""Tests that the batched E-step matches a per-document loop and uses bounded memory."""

import tracemalloc

import numpy as np

from lexmill.functions import variational
from lexmill.functions.arrays import lengths_to_offsets
from lexmill.functions.variational import Documents, digamma

VOCABULARY_SIZE = 300
INITIAL_GAMMA = np.array([0.9, 1.0, 1.1])


def random_corpus(num_docs):
    rng = np.random.default_rng(num_docs)
    lengths = rng.integers(1, 200, num_docs)
    term_indices = np.concatenate(
        [rng.choice(VOCABULARY_SIZE, length, replace=False) for length in lengths]
    )
    counts = rng.integers(1, 9, len(term_indices))
    documents = Documents(
        np.arange(VOCABULARY_SIZE), lengths_to_offsets(lengths), term_indices, counts
    )
    return (
        documents,
        rng.dirichlet([0.2] * VOCABULARY_SIZE, len(INITIAL_GAMMA)),
        rng.poisson(1, num_docs),
    )


def test_batched_expected_counts_match_per_document_loop(monkeypatch):
    monkeypatch.setattr(variational, "BATCH_VALUES", 2**11)
    documents, beta, sample_weights = random_corpus(40)
    expected = np.zeros(beta.shape)
    for start, end, weight in zip(documents.edges, documents.edges[1:], sample_weights):
        term_indices = documents.places[start:end]
        counts = documents.counts[start:end]
        gamma, mean_change = INITIAL_GAMMA, 1
        while True:
            topic_term_counts = np.exp(digamma(gamma))[:, None] * beta[:, term_indices]
            topic_term_counts *= counts / topic_term_counts.sum(axis=0)
            if mean_change <= variational.TOLERANCE:
                break
            new_gamma = topic_term_counts.sum(axis=1) + 0.25
            gamma, mean_change = new_gamma, np.abs(new_gamma - gamma).mean()
        expected[:, term_indices] += weight * topic_term_counts
    np.testing.assert_allclose(
        documents.expected_counts(beta, sample_weights, INITIAL_GAMMA, 0.25), expected
    )


def test_expected_counts_does_not_allocate_corpus_sized_arrays(monkeypatch):
    monkeypatch.setattr(variational, "BATCH_VALUES", 2**13)
    documents, beta, sample_weights = random_corpus(3000)
    tracemalloc.start()
    try:
        documents.expected_counts(beta, sample_weights, INITIAL_GAMMA, 0.25)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * len(documents.places)
