"""Test the HMM against brute-force path enumeration and the model against a unigram baseline."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from lexmill.llm import hmm
from lexmill.llm.hmm import HiddenMarkovModel
from lexmill.llm.language_model import LanguageModel
from lexmill.llm.packed import pack_counts, unpack_counts
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_sorted, random_text
from tests.support import assert_same_table, bag, table

SEQUENCES = [[0, 2, 1], [3], [1, 1, 0, 3, 2], [2, 0, 1]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array(list(map(len, SEQUENCES)))
TRAINING_TEXTS = [
    *[random_text(n, 300, 150, "ab"[n % 2]) for n in range(120)],
    *EDGE_CASE_TEXTS,
    "x" * 100,
]
HELD_OUT_TEXTS = [random_text(1000, 200, 150, "a"), random_text(1001, 200, 150, "b")]


@pytest.fixture
def chain():
    dirichlet = np.random.default_rng(5).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


@pytest.fixture(scope="module")
def model(spark):
    """Return a model trained across multiple blocks and shards."""
    training_df = documents(spark, TRAINING_TEXTS)
    return LanguageModel.fit(training_df, states=4, block_bytes=9000, shard_words=900)


def paths(chain, sequence):
    for states in product(range(3), repeat=len(sequence)):
        transition_prob = math.prod(chain.transition[pair] for pair in pairwise(states))
        yield states, chain.start[states[0]] * transition_prob * chain.emission[
            sequence, states
        ].prod()


def split_tokens(text):
    return [*(word.decode() for word in (text or "").encode().lower().split()), ""]


@pytest.mark.parametrize("piece", [1, 2, 1000])
@pytest.mark.parametrize("block", [4, 1000])
def test_likelihoods_and_expected_counts_match_brute_force(
    chain, block, piece, monkeypatch
):
    monkeypatch.setattr(hmm, "BLOCK_SYMBOLS", block)
    monkeypatch.setattr(hmm, "LONG_SEQUENCE", 2)
    monkeypatch.setattr(hmm, "PIECE_SYMBOLS", piece)
    likelihoods = [sum(p for _, p in paths(chain, seq)) for seq in SEQUENCES]
    counts = np.zeros((8, 3))
    for sequence, likelihood in zip(SEQUENCES, likelihoods):
        for states, probability in paths(chain, sequence):
            rows = [
                0,
                *[1 + state for state in states[:-1]],
                *[4 + symbol for symbol in sequence],
            ]
            np.add.at(counts, (rows, 2 * states), probability / likelihood)
    np.testing.assert_allclose(
        chain.log10_likelihoods(SYMBOLS, LENGTHS), np.log10(likelihoods)
    )
    np.testing.assert_allclose(chain.expected_counts(SYMBOLS, LENGTHS), counts)


def test_each_em_iteration_increases_likelihood(chain):
    symbols = np.tile(SYMBOLS, 500)
    lengths = np.tile(LENGTHS, 500)
    history = []
    for _ in range(8):
        history.append(chain.log10_likelihoods(symbols, lengths).sum())
        transitions, emissions = np.split(chain.expected_counts(symbols, lengths), [4])
        chain = HiddenMarkovModel.from_moves(
            transitions, emissions / emissions.sum(axis=0)
        )
    assert history == sorted(set(history))


def test_packed_counts_round_trip():
    for counts in ([], [0, 254, 255, 256, 2**62]):
        assert unpack_counts(pack_counts(np.array(counts, np.int64))).tolist() == counts


def test_sharded_model_matches_single_shard_model(spark, model):
    unsharded = LanguageModel.fit(
        documents(spark, TRAINING_TEXTS).coalesce(1), states=4
    )
    assert (unsharded.shards, model.shards > 3) == (1, True)
    docs_df = documents(spark, [*HELD_OUT_TEXTS, *TRAINING_TEXTS])
    scored_dfs = [
        unsharded.score(docs_df),
        model.score(docs_df, block_bytes=2000, shard_words=500),
    ]
    np.testing.assert_allclose(
        *[[row.score for row in collect_sorted(df)] for df in scored_dfs], 1e-4
    )


def test_scores_match_reference_forward_algorithm(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in split_tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    vocabulary = model.vocabulary().collect()
    emission = {word.token: np.array(word.emission) for word in vocabulary}
    assert {word.token: word.n for word in vocabulary} == counts and len(
        vocabulary
    ) == len(counts)
    np.testing.assert_allclose(sum(emission.values()) + 0.5 / total, 1)

    chain = model.chain.over(np.zeros((0, 4)))
    texts = [
        *HELD_OUT_TEXTS,
        *EDGE_CASE_TEXTS,
        "A1 unseen b2 " + "X" * 100,
        random_text(7, 30_000, 300, "a"),
    ]
    for text, row in zip(
        texts, collect_sorted(model.score(documents(spark, texts))), strict=True
    ):
        tokens, state_probs, score = split_tokens(text), chain.start, 0
        for token in tokens:
            state_probs = state_probs * emission.get(token, 0.5 / total)
            score += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ chain.transition
        unigram_score = sum(
            math.log10((counts[token] + 0.5) / total) for token in tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (unigram_score, score), rel=1e-9
        )


def test_hidden_states_learn_word_cooccurrence(spark, model):
    mixed_text = " ".join(
        word for pair in zip(*map(str.split, HELD_OUT_TEXTS)) for word in pair
    )
    topic_a, topic_b, mixed = collect_sorted(
        model.score(documents(spark, [*HELD_OUT_TEXTS, mixed_text]))
    )
    assert min(row.score - row.base_score for row in (topic_a, topic_b)) > 0.25 * 200
    assert mixed.score < topic_a.score + topic_b.score - 0.25 * 400


def test_learns_topics_from_rare_words_in_large_vocabulary(spark):
    # Each of the 20,000 background words is more frequent than any word in either topic.
    word_ids = np.random.default_rng(1).permutation(np.arange(20_000).repeat(30))
    background_texts = [
        " ".join(f"c{n}" for n in pair) for pair in word_ids.reshape(-1, 2)
    ]
    topic_texts = [random_text(n, 300, 400, "ab"[n % 2]) for n in range(36)]
    assert max(Counter(" ".join(topic_texts).split()).values()) < 30
    model = LanguageModel.fit(
        documents(spark, [*background_texts, *topic_texts]), iterations=6
    )
    held_out = [random_text(1000, 200, 400, "a"), random_text(1001, 200, 400, "b")]
    mixed_text = " ".join(
        word for pair in zip(*map(str.split, held_out)) for word in pair
    )
    topic_a, topic_b, mixed = collect_sorted(
        model.score(documents(spark, [*held_out, mixed_text]))
    )
    assert mixed.score < topic_a.score + topic_b.score - 0.1 * 400


def test_handles_duplicate_rows_and_column_name_collisions(spark, model):
    rows = [
        (None, "a1 rarity", "x", 5),
        (None, "a1 rarity", "x", 5),
        (None, "b1", "y", 6),
    ]
    scored_df = model.score(
        table(spark, "doc_id bigint, text string, score string, _scan int", rows)
    )
    assert bag(scored_df, "_scan", "n_tokens", "n_known") == {
        (5, 3, 2): 2,
        (6, 2, 2): 1,
    }
    assert dict(scored_df.dtypes)["score"] == "double"


def test_scores_out_of_vocabulary_words_in_empty_shards(spark):
    training_df = documents(spark, ["a"] * 9)
    model = LanguageModel.fit(training_df, iterations=1, block_bytes=1, shard_words=1)
    row = model.score(documents(spark, [f"a {random_text(1, 50)}"])).first()
    assert (model.shards, row.n_tokens, row.n_known) == (18, 52, 2)


def test_fit_and_score_handle_empty_input(spark):
    model = LanguageModel.fit(documents(spark, []), iterations=1)
    row = model.score(documents(spark, ["two words"])).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (
        3,
        0,
        0,
        pytest.approx(0),
    )
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize("trained", [True, False])
def test_save_and_load_preserve_scores(spark, model, tmp_path, trained):
    saved = model if trained else LanguageModel.fit(documents(spark, []), iterations=1)
    saved.save(spark, str(tmp_path))
    loaded = LanguageModel.load(spark, str(tmp_path))
    docs_df = documents(spark, [*HELD_OUT_TEXTS, *EDGE_CASE_TEXTS])
    assert_same_table(loaded.score(docs_df).toArrow(), saved.score(docs_df).toArrow())
