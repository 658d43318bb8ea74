"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Each word is represented by its embedding concatenated with the sum of its character n-gram
embeddings. One GRU layer processes a window of words forward and another backward. Attention pools
their hidden states, and a linear layer maps the weighted mean to the window's logit.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lexmill.llm.arrays import chunk_sequences

Parameters = dict[str, np.ndarray]

# Number of windows per inference batch, chosen so that their hidden states fit in the CPU cache.
WINDOWS_AT_ONCE = 512
# Number of n-grams summed per chunk, which bounds memory use for very long words.
GRAMS_AT_ONCE = 2**18


class WindowBatch(NamedTuple):
    """A batch of equal-length windows over a list of distinct words.

    Distinct word i has embedding index ``words[i]`` and n-gram embedding indices
    ``grams[gram_edges[i]:gram_edges[i + 1]]``. ``places`` has axes (time step, window) and holds
    indices into the distinct words, or -1 for padding in short windows.
    """

    words: np.ndarray
    grams: np.ndarray
    gram_edges: np.ndarray
    places: np.ndarray


class _StepActivations(NamedTuple):
    """Activations for one time step, with axes ([gate,] direction, window, unit)."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def initial_parameters(
    num_embeddings: int, embedding_dim: int, units: int, rng: np.random.Generator
) -> Parameters:
    """Initialize a network whose logits are all 0. Gate order is update, reset, candidate."""
    parameters = {
        "words": np.zeros((num_embeddings, embedding_dim)),
        "grams": np.zeros((num_embeddings, embedding_dim)),
        "input": rng.normal(
            0, (2 * embedding_dim) ** -0.5, (3, 2, 2 * embedding_dim, units)
        ),
        "input_bias": np.zeros((3, 2, 1, units)),
        "recurrent": rng.normal(0, 0.5 * units**-0.5, (3, 2, units, units)),
        "heads": np.zeros((2, units, 2)),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in parameters.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def window_logits(parameters: Parameters, windows: WindowBatch) -> np.ndarray:
    """Run the forward pass and return one logit per window."""
    projections = _project_inputs(parameters, _embed_words(parameters, windows))
    logits = np.empty(windows.places.shape[1], projections.dtype)
    for start in range(0, len(logits), WINDOWS_AT_ONCE):
        batch_slice = slice(start, start + WINDOWS_AT_ONCE)
        word_indices = windows.places[:, batch_slice]
        states = np.stack(
            [
                step.state
                for step in _run_recurrence(parameters, projections, word_indices)
            ]
        )
        logits[batch_slice] = _attention_pool(parameters, states, word_indices)[0]
    return logits


def gradients(
    parameters: Parameters,
    windows: WindowBatch,
    labels: np.ndarray,
    label_noise: float = 0,
) -> tuple[float, Parameters]:
    """Return the mean binary cross-entropy loss over the windows and its gradients.

    Each label is assumed to be flipped with probability ``label_noise``. This down-weights labels
    that the network confidently contradicts, which would otherwise produce the largest gradients.
    """
    inputs = _embed_words(parameters, windows)
    word_indices = windows.places
    projections = _project_inputs(parameters, inputs)
    steps = list(_run_recurrence(parameters, projections, word_indices))
    states = np.stack([step.state for step in steps])
    logits, weights, values = _attention_pool(parameters, states, word_indices)

    losses, targets = _label_loss_and_posterior(logits, labels, label_noise)
    d_logits = ((sigmoid(logits) - targets) / len(labels)).astype(states.dtype)
    d_values = weights * d_logits
    d_heads = np.stack(
        [d_values * (values - logits + parameters["bias"]), d_values], axis=-1
    )
    d_heads = np.stack([d_heads, d_heads[::-1]], axis=1)
    d_states = d_heads @ parameters["heads"].mT

    d_input_proj = np.empty((3, len(steps), *states.shape[1:]), states.dtype)
    d_recurrent = np.zeros_like(parameters["recurrent"])
    d_state = 0
    for t, (prev_state, gates, hidden_proj, candidate, _) in reversed(
        list(enumerate(steps))
    ):
        update, reset = gates
        d_state = d_state + d_states[t]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = (
            [d_state * (prev_state - candidate), d_candidate * hidden_proj]
            * gates
            * (1 - gates)
        )
        d_input_proj[:2, t], d_input_proj[2, t] = d_gates, d_candidate
        d_hidden_proj = np.stack([*d_gates, d_candidate * reset])
        d_recurrent += prev_state.mT @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ parameters["recurrent"].mT).sum(
            axis=0
        )

    rows = _projection_indices(word_indices, len(inputs)).ravel()
    units = states.shape[-1]
    d_projections = [
        _scatter_add_rows(rows, gate.reshape(-1, units), 2 * len(inputs))
        for gate in d_input_proj
    ]
    d_projections = np.reshape(d_projections, (3, 2, len(inputs), units))
    d_words, d_grams = np.hsplit(
        (d_projections @ parameters["input"].mT).sum(axis=(0, 1))[1:], 2
    )
    d_grams = np.repeat(d_grams, np.diff(windows.gram_edges), axis=0)
    return float(losses.mean()), {
        "words": _scatter_add_rows(windows.words, d_words, len(parameters["words"])),
        "grams": _scatter_add_rows(windows.grams, d_grams, len(parameters["grams"])),
        "input": inputs.T @ d_projections,
        "input_bias": d_projections.sum(axis=2, keepdims=True),
        "recurrent": d_recurrent,
        "heads": (states.mT @ d_heads).sum(axis=0),
        "bias": d_logits.sum(keepdims=True),
    }


class Adam:
    """Adam optimizer with a single second-moment estimate per parameter array.

    Per-element scaling would update the embedding of a word seen once as much as any other,
    causing the network to overfit its training examples.
    """

    def __init__(self, parameters: Parameters, learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = dict.fromkeys(parameters, 0.0)

    def step(self, grads: Parameters) -> None:
        """Apply one descent step. Each array's update has a norm of about the learning rate."""
        self._steps += 1
        for name, grad in grads.items():
            self._means[name] += 0.1 * (grad - self._means[name])
            self._squares[name] += 0.001 * (
                float(np.vdot(grad, grad)) - self._squares[name]
            )
            scale = (self._squares[name] / (1 - 0.999**self._steps)) ** 0.5 + 1e-8
            step_size = self._rate / (1 - 0.9**self._steps) / scale
            self._parameters[name] -= step_size * self._means[name]


def _embed_words(parameters: Parameters, windows: WindowBatch) -> np.ndarray:
    """Return embeddings: a zero row for padding, followed by one row per distinct word."""
    word_embeddings = parameters["words"].take(windows.words, 0)
    ngram_sums = np.zeros_like(word_embeddings)
    for chunk, chunk_words, offsets in chunk_sequences(
        windows.gram_edges, GRAMS_AT_ONCE
    ):
        ngram_embeddings = parameters["grams"].take(windows.grams[chunk], 0)
        ngram_sums[chunk_words] += np.add.reduceat(ngram_embeddings, offsets[:-1])
    return np.pad(np.hstack([word_embeddings, ngram_sums]), ((1, 0), (0, 0)))


def _project_inputs(parameters: Parameters, inputs: np.ndarray) -> np.ndarray:
    """Compute each gate's input projections: forward-layer rows, then backward-layer rows."""
    projections = inputs @ parameters["input"] + parameters["input_bias"]
    # Saturate the update gate at 1 for padding, so the hidden state carries over unchanged.
    projections[0, :, 0] = np.inf
    return projections.reshape(3, 2 * len(inputs), -1)


def _projection_indices(places: np.ndarray, num_inputs: int) -> np.ndarray:
    return np.stack([places + 1, places[::-1] + 1 + num_inputs], axis=1)


def _run_recurrence(
    parameters: Parameters, projections: np.ndarray, places: np.ndarray
) -> Iterator[_StepActivations]:
    state = np.zeros((2, places.shape[1], projections.shape[-1]), projections.dtype)
    for rows in _projection_indices(places, projections.shape[1] // 2):
        input_proj = projections.take(rows, axis=1)
        hidden_proj = state @ parameters["recurrent"]
        update, reset = gates = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        prev_state = state
        state = candidate + update * (state - candidate)
        yield _StepActivations(prev_state, gates, hidden_proj[2], candidate, state)


def _attention_pool(
    parameters: Parameters, states: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logits, attention weights and per-word output layer values."""
    heads = states @ parameters["heads"]
    scores, values = np.moveaxis(heads[:, 0] + heads[::-1, 1], -1, 0)
    scores = np.where(places >= 0, scores, -np.inf)
    weights = np.exp(scores - scores.max(axis=0))
    weights /= weights.sum(axis=0)
    return (weights * values).sum(axis=0) + parameters["bias"], weights, values


def _label_loss_and_posterior(
    logits: np.ndarray, labels: np.ndarray, label_noise: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each label's negative log-likelihood and the posterior that its true value is 1."""
    with np.errstate(divide="ignore"):
        log_clean, log_flip = np.log([1 - label_noise, label_noise])
    log_pos = logits + np.where(labels, log_clean, log_flip)
    log_neg = np.where(labels, log_flip, log_clean)
    return np.logaddexp(0, logits) - np.logaddexp(log_pos, log_neg), sigmoid(
        log_pos - log_neg
    )


def _scatter_add_rows(indices: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    width = rows.shape[1]
    sums = np.zeros(count * width, rows.dtype)
    np.add.at(sums, (indices[:, None] * width + np.arange(width)).ravel(), rows.ravel())
    return sums.reshape(count, width)
