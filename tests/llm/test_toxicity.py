"""Test the GRU forward and backward passes and toxicity detection at any position in unseen text."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lexmill.llm import gru
from lexmill.llm.toxicity import (
    ToxicityModel,
    select_training_examples,
    collect_training_examples,
)
from tests.llm.texts import documents, collect_sorted, random_text
from tests.support import bag, table

LABELS_SCHEMA = "doc_id bigint, toxic int"
WINDOWS = gru.WindowBatch(
    words=np.array([0, 3, 3, 5]),
    grams=np.array([1, 2, 2, 4, 0, 5, 1]),
    gram_edges=np.array([0, 2, 3, 6, 7]),
    places=np.array([[0, 1, 3], [2, 1, -1], [1, 0, -1], [3, -1, -1]]),
)


def example(seed):
    """Return a (text, is_toxic) pair, injecting two synthetic insults for every fourth seed."""
    rng, is_toxic = random.Random(seed), seed % 4 == 0
    words = random_text(seed, rng.randint(20, 200), 2000).split()
    for _ in range(2 * is_toxic):
        words[rng.randrange(len(words))] = "grumble" + rng.choice(
            ["r", "d", "face", "bag"]
        )
    return " ".join(words), is_toxic


@pytest.fixture
def parameters():
    rng = np.random.default_rng(2)
    initial_params = gru.initial_parameters(6, 2, 3, rng)
    return {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_params.items()
    }


@pytest.fixture(scope="module")
def model():
    texts, labels = zip(*map(example, range(400)))
    return ToxicityModel.fit(
        pa.table({"text": [*texts, "", "?"], "toxic": [*labels, True, False]})
    )


def test_forward_pass_matches_reference_gru(parameters):
    def iter_hidden_states(inputs, direction):
        state, w, b, u = np.zeros(3), *(
            parameters[n][:, direction] for n in param_names
        )
        for x in inputs:
            z, r = (
                1 / (1 + np.exp(-(x @ w[g] + b[g, 0] + state @ u[g]))) for g in (0, 1)
            )
            state = z * state + (1 - z) * np.tanh(
                x @ w[2] + b[2, 0] + r * (state @ u[2])
            )
            yield state

    param_names = ("input", "input_bias", "recurrent")
    expected = []
    ngram_embeddings = np.split(
        parameters["grams"][WINDOWS.grams], WINDOWS.gram_edges[1:-1]
    )
    embeddings = np.hstack(
        [
            parameters["words"][WINDOWS.words],
            [emb.sum(axis=0) for emb in ngram_embeddings],
        ]
    )
    attention, output = parameters["heads"].reshape(6, 2).T
    for word_indices in WINDOWS.places.T:
        inputs = embeddings[word_indices[word_indices >= 0]]
        hidden = np.hstack(
            [
                list(iter_hidden_states(inputs, 0)),
                list(iter_hidden_states(inputs[::-1], 1))[::-1],
            ]
        )
        weights = np.exp(hidden @ attention)
        expected.append(
            weights / weights.sum() @ hidden @ output + parameters["bias"][0]
        )
    np.testing.assert_allclose(gru.window_logits(parameters, WINDOWS), expected)


@pytest.mark.parametrize("noise", [0, 0.1])
def test_gradients_match_finite_differences(parameters, noise):
    args = WINDOWS, np.array([1, 0, 1]), noise
    loss, gradient = gru.gradients(parameters, *args)
    for name, values in parameters.items():
        for index in np.ndindex(values.shape):
            perturbed = values.copy()
            perturbed[index] += 1e-7
            numerical_grad = (
                gru.gradients({**parameters, name: perturbed}, *args)[0] - loss
            ) / 1e-7
            assert gradient[name][index] == pytest.approx(numerical_grad, abs=1e-5), (
                name,
                index,
            )


@pytest.mark.parametrize("noise", [0, 0.1])
def test_loss_matches_cross_entropy_with_symmetric_label_noise(parameters, noise):
    labels = np.array([1, 0, 1])
    clean_probs = gru.sigmoid(gru.window_logits(parameters, WINDOWS))
    noisy_probs = clean_probs * (1 - noise) + (1 - clean_probs) * noise
    expected = -np.log(np.where(labels, noisy_probs, 1 - noisy_probs)).mean()
    assert gru.gradients(parameters, WINDOWS, labels, noise)[0] == pytest.approx(
        expected
    )


def test_training_is_robust_to_label_noise():
    texts, labels = zip(*map(example, range(400)))
    noisy_labels = [label != (i % 19 == 0) for i, label in enumerate(labels)]
    examples = pa.table({"text": texts, "toxic": noisy_labels})
    held_out_texts, held_out_labels = zip(*map(example, range(1000, 1400)))
    scores = (
        ToxicityModel.fit(examples)
        .score_texts(pa.array(held_out_texts))
        .field("score")
        .to_numpy()
    )
    assert np.mean((scores >= 0.7) == held_out_labels) >= 0.98
    with pytest.raises(ValueError):
        ToxicityModel.fit(examples, label_noise=0.5)


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*map(example, range(1000, 1300)))
    rows = collect_sorted(model.score(documents(spark, texts)))
    assert (
        np.mean([(row.score >= 0.7) == label for row, label in zip(rows, labels)])
        >= 0.98
    )


def test_detects_unseen_insult_at_any_position_in_long_text(spark, model):
    words = random_text(5000, 60_000, 2000).split()
    positions = [0, 47, 48, 30_000, 60_000]
    texts = [
        " ".join([*words[:pos], "GRUMBLEHEAD!", *words[pos:]]) for pos in positions
    ]
    *toxic_rows, clean_row = collect_sorted(
        model.score(documents(spark, [*texts, " ".join(words)]))
    )
    assert clean_row.score < 0.7 and clean_row.n_windows == 1667
    for pos, row in zip(positions, toxic_rows):
        assert row.score >= 0.7 and row.worst_word <= pos < row.worst_word + 48


def test_chunked_ngram_summation_preserves_scores(model, monkeypatch):
    texts = pa.array([random_text(1, 90), "", "a " + "long" * 50, random_text(2, 9)])
    expected = model.score_texts(texts).field("score")
    monkeypatch.setattr(gru, "GRAMS_AT_ONCE", 7)
    np.testing.assert_allclose(
        model.score_texts(texts).field("score"), expected, atol=1e-5
    )


def test_peak_memory_is_bounded_for_very_long_word(model):
    word = pa.array(["abcde" * 2**22])
    tracemalloc.start()
    try:
        n_windows = model.score_texts(word)[0]["n_windows"]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_windows.as_py() == 1 and peak_bytes < 12 * word.nbytes


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark, model):
    rows = [(None, None, "a"), (None, None, "a"), (1, "", "b"), (2, "?!", "c")]
    input_df = table(spark, "doc_id bigint, text string, score string", rows)
    assert bag(model.score(input_df), "score", "n_windows", "worst_word") == {
        (0, 0, None): 4
    }
    toxic_df = table(
        spark, "doc_id bigint, text string, score string", [(3, example(0)[0], "d")]
    )
    assert bag(model.drop_toxic(input_df.union(toxic_df))) == bag(input_df)
    assert model.score(input_df.limit(0)).count() == 0


def test_training_sample_respects_limits_and_handles_null_and_conflicting_labels(spark):
    docs_df = documents(spark, [random_text(n, 20, 10) for n in range(100)])
    labels_df = table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(500)])
    sample = collect_training_examples(docs_df, labels_df, max_examples=7)
    assert sorted(sample["toxic"].to_pylist()) == [False] * 7 + [True] * 7
    assert sample == collect_training_examples(
        docs_df.repartition(5), labels_df.repartition(3), max_examples=7
    )
    assert len(collect_training_examples(docs_df, labels_df, max_bytes=200)) == 6
    dirty_labels_df = table(
        spark, LABELS_SCHEMA, [(1, 0), (1, 1), (2, None), (None, 1)]
    )
    assert collect_training_examples(docs_df.union(docs_df), dirty_labels_df)[
        "toxic"
    ].to_pylist() == [True]


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_score_is_neutral_when_training_data_lacks_a_class(spark, labels):
    docs_df = documents(spark, ["some words"])
    model = ToxicityModel.fit(
        collect_training_examples(docs_df, table(spark, LABELS_SCHEMA, labels))
    )
    assert model.score(docs_df).first().score == 0.5


def test_executor_training_matches_driver_fit_without_collecting_text(
    spark, monkeypatch
):
    texts, labels = zip(*map(example, range(40)))
    input_dfs = documents(spark, texts), table(
        spark, LABELS_SCHEMA, list(enumerate(map(int, labels)))
    )
    expected = ToxicityModel.fit(
        collect_training_examples(*input_dfs), epochs=1
    ).parameters
    examples_df = select_training_examples(*input_dfs)
    untrained = ToxicityModel.train(examples_df.limit(0))
    assert untrained.score_texts(pa.array(["some words"])).field(
        "score"
    ).to_pylist() == [0.5]
    monkeypatch.setattr(type(examples_df), "toArrow", None)
    np.testing.assert_equal(
        ToxicityModel.train(examples_df, epochs=1).parameters, expected
    )


def test_save_and_load_preserve_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/network")
    docs_df = documents(spark, [None, *[example(seed)[0] for seed in range(500, 508)]])
    loaded = ToxicityModel.load(spark, f"{tmp_path}/network")
    assert bag(loaded.score(docs_df)) == bag(model.score(docs_df))
