"""Tests for the topic jobs: fit quality and consistency with the saved model tables."""

import random
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from lexmill.functions.assignment import max_weight_assignment
from lexmill.operators.lda import TrainingSet
from lexmill.plans import news_topics
from lexmill.plans.shared_sql import ARCHIVE_COUNTS_CTE, CHAPTER_COUNTS_CTE, WORDS_EXPR
from tests.awkward import write_tables
from tests.support import run_sql, table

CHAPTER = ["book_id", "chapter"]


def chapter_counts(input_dir):
    sql = f"""WITH {CHAPTER_COUNTS_CTE}
        SELECT chapter_counts.*, shelf FROM chapter_counts LEFT JOIN book_catalog USING (book_id)"""
    return run_sql(sql, input_dir).to_pandas()


def archive_counts(input_dir):
    return run_sql(
        f"WITH {ARCHIVE_COUNTS_CTE} FROM archive_counts", input_dir
    ).to_pandas()


def read_stored_model(output_dir):
    return pd.read_parquet(f"{output_dir}/beta"), pd.read_parquet(f"{output_dir}/gamma")


def max_rows_per_group(pdf, group_by, value_col):
    return pdf[pdf[value_col] == pdf.groupby(group_by)[value_col].transform("max")]


def assert_rows(actual, expected):
    def normalize(pdf):
        pdf = pdf[actual.columns].sort_values(actual.columns, ignore_index=True)
        return pdf.where(pdf.notna(), np.nan)

    pd.testing.assert_frame_equal(
        normalize(actual.toPandas()), normalize(expected), check_dtype=False
    )


@pytest.mark.parametrize("size", range(7))
def test_max_weight_assignment_matches_brute_force(size):
    for weights in np.random.default_rng(size).integers(0, 6, (40, size, size)) / 7:
        totals = {
            perm: weights[range(size), perm].sum() for perm in permutations(range(size))
        }
        assert totals[tuple(max_weight_assignment(weights))] == pytest.approx(
            max(totals.values())
        )


def test_news_document_topics(spark, awkward_folder):
    topics_by_doc = (
        news_topics.news_document_topics(spark, awkward_folder)
        .toPandas()
        .groupby("doc_id")
    )
    doc_lengths = archive_counts(awkward_folder).groupby("doc_id").n.sum()
    assert topics_by_doc.words.first().to_dict() == doc_lengths.to_dict()
    np.testing.assert_allclose(topics_by_doc.gamma.sum(), 1)


def test_news_topic_exemplars(spark, sample_folder, tmp_path):
    actual_df = news_topics.news_topic_exemplars(
        spark, sample_folder, output=str(tmp_path)
    )
    top_docs = max_rows_per_group(read_stored_model(tmp_path)[1], "topic", "gamma")
    exemplars = top_docs.sort_values("doc_id").drop_duplicates("topic")
    assert exemplars.doc_id.nunique() == 2 and exemplars.gamma.min() > 0.75
    counts = exemplars.merge(archive_counts(sample_folder)).rename(
        columns={"word": "term"}
    )
    counts = counts.sort_values(["n", "term"], ascending=[False, True])
    assert_rows(actual_df, counts.assign(place=counts.groupby("topic").cumcount() + 1))


def test_news_topic_contrast(spark, sample_folder, tmp_path):
    actual_df = news_topics.news_topic_contrast(
        spark, sample_folder, output=str(tmp_path)
    )
    beta_wide = read_stored_model(tmp_path)[0].pivot(
        index="word", columns="topic", values="beta"
    )
    common_terms = (
        beta_wide[beta_wide.max(axis="columns") > 0.001]
        .add_prefix("beta")
        .reset_index(names="term")
    )
    common_terms["log_ratio"] = np.log2(common_terms.beta2 / common_terms.beta1)
    top = common_terms.nlargest(10, "log_ratio", keep="all").assign(side="top")
    bottom = common_terms.nsmallest(10, "log_ratio", keep="all").assign(side="bottom")
    assert top.log_ratio.min() > 1 and bottom.log_ratio.max() < -1
    assert_rows(actual_df, pd.concat([top, bottom]).rename_axis(columns=None))


def test_held_out_perplexity_beats_unigram_baseline(spark, sample_folder):
    counts = archive_counts(sample_folder)
    train = counts[counts.doc_id % 5 != 0]
    test = counts[counts.doc_id % 5 == 0]
    unigram_probs = train.groupby("word").n.sum() / train.n.sum()
    test = test[test.word.isin(unigram_probs.index)]
    baseline = np.exp(-np.average(np.log(test.word.map(unigram_probs)), weights=test.n))

    actual = (
        news_topics.compare_topic_counts(spark, sample_folder).orderBy("k").collect()
    )
    expected = (train.doc_id.nunique(), test.n.sum(), pytest.approx(baseline))
    assert [row[:4] for row in actual] == [(k, *expected) for k in (2, 4, 8)]
    assert min(row.perplexity for row in actual) < baseline


def test_document_completion_scores_each_half_with_mixture_of_other_half(spark):
    def make_counts(*documents):
        rows = [
            (doc, word, 30)
            for doc, text in enumerate(documents)
            for word in text.split()
        ]
        return table(spark, "doc int, word string, n long", rows)

    model = TrainingSet(make_counts(*["a c", "b d"] * 8), ["doc"]).fit(2).model
    completion = model.complete(make_counts("a aa b c d", "a"), ["doc"], "word")
    mixtures = {(row.doc, row.half): row.gamma for row in completion.mixtures.collect()}
    reference = (
        model.infer(make_counts("a c", "b d"), ["doc"])
        .mixtures.orderBy("doc")
        .collect()
    )
    expected = {
        (0, 0): reference[0].gamma,
        (0, 1): reference[1].gamma,
        (1, 1): [0.5, 0.5],
    }
    assert mixtures == {key: pytest.approx(gamma) for key, gamma in expected.items()}
    beta = {row.word: row.beta for row in model.terms.collect()}
    scored_words = [
        ((0, 1), "a"),
        ((0, 0), "b"),
        ((0, 1), "c"),
        ((0, 0), "d"),
        ((1, 1), "a"),
    ]
    log_probs = [
        np.log(np.dot(expected[half], beta[word])) for half, word in scored_words
    ]
    assert tuple(completion.perplexity().first()) == pytest.approx(
        (150, 4, np.exp(-np.mean(log_probs)))
    )


def test_score_story_topics_with_saved_model(spark, awkward_folder, tmp_path):
    scores = news_topics.score_story_topics(
        spark, awkward_folder, output=str(tmp_path)
    ).toPandas()
    rescored_df = news_topics.score_story_topics(
        spark, awkward_folder, model=f"{tmp_path}/model"
    )
    assert_rows(rescored_df, scores)

    vocabulary = set(archive_counts(awkward_folder).word)
    sql = f"SELECT story_id, {WORDS_EXPR} AS words FROM newswire"
    stories = run_sql(sql, awkward_folder).to_pylist()
    mixtures = {}
    for story in stories:
        rows = scores[scores.story_id == story["story_id"]].sort_values("topic")
        words = tuple(word for word in story["words"] or [] if word in vocabulary)
        assert rows.topic.tolist() == [1, 2] and set(rows.known_words) == {len(words)}
        if words:
            assert rows.gamma.sum() == pytest.approx(1)
            np.testing.assert_allclose(
                rows.gamma, mixtures.setdefault(words, rows.gamma)
            )
        else:
            assert rows.gamma.isna().all()
