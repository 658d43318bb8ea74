"""Tests for LDA training, and for topic operators on hand-written models with known results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from lexmill.operators import distribution, lda, sharded_lda, topics
from lexmill.operators.matrix import build_count_vectors
from lexmill.sources.workspace import write_table
from tests.support import bag, configured, table

COUNTS_SCHEMA = "doc string, word string, n long"
THEMES = "abcd"


def make_synthetic_counts(seed, docs_per_theme):
    """Return word counts for documents sampled from one 30-word theme each, plus a shared word."""
    rng = random.Random(seed)
    return [
        (f"{theme}-{i}", word, n)
        for theme in THEMES
        for i in range(docs_per_theme)
        for words in [[f"{theme}{rng.randrange(30)}" for _ in range(60)]]
        for word, n in Counter([*words, "shared"]).items()
    ]


def dominant_topics(doc_topics):
    return {row.doc: int(np.argmax(row.gamma)) for row in doc_topics.mixtures.collect()}


@pytest.fixture(scope="module")
def fit(spark):
    rows = make_synthetic_counts(1, 10) + [("isolated", "unique", 3)]
    return lda.TrainingSet(table(spark, COUNTS_SCHEMA, rows), ["doc"]).fit(4, starts=3)


def test_beta_and_gamma_are_complete_and_sum_to_one(fit):
    assert fit.model.fitted.vocabSize() == 122
    beta = fit.model.beta().toPandas().groupby("topic").beta
    assert beta.size().to_dict() == dict.fromkeys([1, 2, 3, 4], 122)
    assert beta.sum().tolist() == pytest.approx([1] * 4)
    assert fit.gamma().toPandas().groupby("doc").gamma.sum().tolist() == pytest.approx(
        [1] * 41
    )


def test_fit_recovers_synthetic_themes_for_all_words(fit):
    theme_topics = {
        (doc[0], topic)
        for doc, topic in dominant_topics(fit).items()
        if doc != "isolated"
    }
    assert len(theme_topics) == len({topic for _, topic in theme_topics}) == 4
    theme_terms = [row for row in fit.model.terms.collect() if row.word[0] in THEMES]
    assert {(row.word[0], np.argmax(row.beta)) for row in theme_terms} == theme_topics


def test_saved_model_classifies_held_out_documents(spark, fit, tmp_path):
    fit.model.save(str(tmp_path))
    rows = make_synthetic_counts(2, 3) + [
        ("a-0", "unseen", 500),
        ("unreadable", "unseen", 1),
    ]
    inferred = lda.TopicModel.load(spark, str(tmp_path)).infer(
        table(spark, COUNTS_SCHEMA, rows), ["doc"]
    )

    actual = dominant_topics(inferred)
    assert len(actual) == 12 and actual.items() <= dominant_topics(fit).items()
    token_count, baseline, perplexity = inferred.perplexity().first()
    assert token_count == 12 * 61
    assert 30 < perplexity < 36 and baseline > 115


def test_fit_uses_all_counts_and_recovers_themes_from_rare_words(spark):
    rng = random.Random(4)
    common_words = [f"common{i}" for i in range(20)]
    rows = [
        (f"{theme}-{i}", word, 1)
        for theme in "ab"
        for i in range(300)
        for rare_words in [[f"{theme}{word}" for word in rng.sample(range(400), 60)]]
        for word in [*common_words, *rare_words, f"once-{theme}-{i}"]
    ]
    training_set = lda.TrainingSet(table(spark, COUNTS_SCHEMA, rows), ["doc"])
    assert sum(
        row.features.numNonzeros() for row in training_set.vectors.collect()
    ) == len(rows)
    fit = training_set.fit(2)
    assert (fit.model.fitted.vocabSize(), fit.model.fitted.getSubsamplingRate()) == (
        1420,
        1,
    )
    theme_topics = {(doc[0], topic) for doc, topic in dominant_topics(fit).items()}
    assert len(theme_topics) == len({topic for _, topic in theme_topics}) == 2


def test_fit_is_deterministic_across_parallelism_and_row_order(spark, monkeypatch):
    def fit_gamma(rows, cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.leafNodeDefaultParallelism",
        )
        with configured(spark, dict.fromkeys(conf_keys, str(cores))):
            training_set = lda.TrainingSet(table(spark, COUNTS_SCHEMA, rows), ["doc"])
            assert training_set.vectors.rdd.getNumPartitions() == lda.MIN_PARTITIONS
            return (
                training_set.fit(3, iterations=3)
                .gamma()
                .orderBy("doc", "topic")
                .toPandas()
                .gamma
            )

    rows = make_synthetic_counts(3, 4)
    np.testing.assert_allclose(fit_gamma(rows, 2), fit_gamma(rows[::-1], 19), atol=1e-9)


@pytest.mark.parametrize("share", [0, 0.005, 2])
def test_stored_counts_produce_same_vectors_without_restaging(
    spark, tmp_path, monkeypatch, share
):
    counts_df = write_table(
        table(spark, COUNTS_SCHEMA, make_synthetic_counts(1, 3)), f"{tmp_path}/counts"
    )
    expected = lda.TrainingSet(counts_df, ["doc"]).vectors.collect()
    monkeypatch.setattr(distribution, "COMMON_SHARE", share)
    training_set = lda.TrainingSet(counts_df, ["doc"], stored=True)
    assert training_set.vectors.collect() == expected
    assert (
        training_set.fit(2, iterations=1).cells.inputFiles() == counts_df.inputFiles()
    )


def test_sharded_fit_trains_on_executors_and_matches_mllib(
    spark, monkeypatch, tmp_path
):
    counts_df = table(
        spark,
        COUNTS_SCHEMA,
        make_synthetic_counts(1, 4) + [("isolated", "unique", 70_000)],
    )
    expected = lda.TrainingSet(counts_df, ["doc"]).fit(3, iterations=4)

    driver_iterations, original_fit = [], lda.LDA._fit
    monkeypatch.setattr(
        lda.LDA,
        "_fit",
        lambda self, df: driver_iterations.append(self.getMaxIter())
        or original_fit(self, df),
    )
    monkeypatch.setattr(lda, "SMALL_CELLS", 0)
    monkeypatch.setattr(sharded_lda, "BLOCK_TERMS", 50)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    actual = lda.TrainingSet(counts_df, ["doc"]).fit(3, iterations=4)
    assert driver_iterations == [0]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids

    weights = [
        result.model.fitted.topicsMatrix().toArray() for result in (actual, expected)
    ]
    np.testing.assert_allclose(*weights, rtol=1e-8)
    actual.model.save(str(tmp_path))
    reloaded = lda.TopicModel.load(spark, str(tmp_path)).infer(counts_df, ["doc"])
    gammas = [
        result.gamma().orderBy("doc", "topic").toPandas()
        for result in (expected, actual, reloaded)
    ]
    for gamma in gammas[1:]:
        np.testing.assert_allclose(gamma.gamma, gammas[0].gamma, rtol=1e-8)


def test_sharded_fit_avoids_row_by_row_document_serialization(spark, monkeypatch):
    monkeypatch.setattr(lda, "SMALL_CELLS", 0)
    training_set = lda.TrainingSet(
        table(spark, COUNTS_SCHEMA, make_synthetic_counts(1, 10)), ["doc"]
    )
    captured_dfs = []
    original_fit = lda.LDA._fit
    df_class = type(training_set.vectors)
    original_rdd = df_class.rdd.func
    monkeypatch.setattr(
        lda.LDA,
        "_fit",
        lambda self, df: captured_dfs.append(df) or original_fit(self, df),
    )
    monkeypatch.setattr(
        df_class,
        "rdd",
        property(lambda df: captured_dfs.append(df) or original_rdd(df)),
    )
    assert training_set.fit(2, iterations=1).model.fitted.vocabSize() == 121
    assert captured_dfs[0].count() == 1
    assert max(df.count() for df in captured_dfs) <= lda.MIN_PARTITIONS


def test_sharded_fit_infers_mixtures_in_arrow_batches(
    spark, monkeypatch, small_arrow_batches
):
    monkeypatch.setattr(lda, "SMALL_CELLS", 0)
    rows = make_synthetic_counts(1, 150) + [(None, "shared", 2)]
    training_set = lda.TrainingSet(table(spark, COUNTS_SCHEMA, rows), ["doc"])
    fit = training_set.fit(3, seed=5, iterations=2)
    assert "MapInArrow" in fit.mixtures._jdf.queryExecution().sparkPlan().toString()
    actual, expected = (
        df.orderBy("doc").collect()
        for df in (fit.mixtures, fit.model.mixtures(training_set.vectors))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    gammas = [[row.gamma for row in result] for result in (actual, expected)]
    np.testing.assert_allclose(*gammas, rtol=1e-8)


def test_fit_rejects_model_exceeding_memory_limit(spark, monkeypatch):
    monkeypatch.setattr(lda, "MAX_MATRIX_BYTES", 1000)
    with pytest.raises(ValueError, match="4 topics over 121 words"):
        lda.TrainingSet(
            table(spark, COUNTS_SCHEMA, make_synthetic_counts(1, 10)), ["doc"]
        ).fit(4)


def test_counts_are_aggregated_into_vectors_only_after_shuffle(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    counts_df = table(spark, COUNTS_SCHEMA, make_synthetic_counts(1, 1))
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    assert lda.TrainingSet(counts_df, ["doc"]).vectors.count() == 4
    (aggregation_plan,) = [plan for plan in plans if "collect_list" in plan]
    assert aggregation_plan.index("partial_collect_list") < aggregation_plan.index(
        "Exchange"
    )


def test_vector_indices_are_sorted_without_collecting_structs(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, path)

    max_size = 2**31 - 1
    rows = [("a", max_size - 1, 2.0**40), ("a", 0, 0.5), (None, 3, 1.0), ("a", 7, 3.0)]
    counts_df = table(spark, "doc string, term_id long, n double", rows)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    vectors = {
        row.doc: row.features
        for row in build_count_vectors(counts_df, ["doc"], max_size, 2).collect()
    }
    assert {
        doc: list(zip(vector.indices, vector.values)) for doc, vector in vectors.items()
    } == {
        "a": [(0, 0.5), (7, 3), (max_size - 1, 2**40)],
        None: [(3, 1)],
    }
    assert (
        "collect_list(struct" not in plans[0]
        and "collect_list(named_struct" not in plans[0]
    )


def test_empty_corpus_produces_empty_model(spark, tmp_path):
    empty_fit = lda.TrainingSet(table(spark, COUNTS_SCHEMA, []), ["doc"]).fit(2)
    assert empty_fit.gamma().isEmpty()
    empty_fit.model.save(str(tmp_path))
    model = lda.TopicModel.load(spark, str(tmp_path))
    inferred = model.infer(table(spark, COUNTS_SCHEMA, [("doc", "word", 1)]), ["doc"])
    assert tuple(inferred.perplexity().first()) == (0, None, None)


def long_table(spark, key_col, value_col, topic_probs):
    rows = [
        (key, topic, p)
        for key, probs in topic_probs.items()
        for topic, p in enumerate(probs, start=1)
    ]
    return table(spark, f"{key_col} string, topic int, {value_col} double", rows[::-1])


def test_assign_words_selects_most_likely_topic(spark):
    beta_df = long_table(
        spark, "word", "beta", {"tie": [0.25, 0.75], "second": [0.0, 0.25]}
    )
    gamma_df = long_table(spark, "doc", "gamma", {"d": [0.75, 0.25]})
    rows = [
        ("d", "tie", 1),
        ("d", "second", 2),
        ("d", "unknown", 3),
        ("other", "tie", 4),
    ]
    assigned_df = topics.assign_words(
        table(spark, COUNTS_SCHEMA, rows), beta_df, gamma_df, ["doc"]
    )
    assert set(bag(assigned_df, "n", "topic", "gamma", "beta")) == {
        (1, 1, 0.75, 0.25),
        (2, 2, 0.25, 0.25),
        (3, None, None, None),
        (4, None, None, None),
    }


@pytest.mark.parametrize("share", [0, 0.3, 2])
def test_assign_words_is_independent_of_common_word_threshold(
    spark, monkeypatch, share
):
    monkeypatch.setattr(distribution, "COMMON_SHARE", share)
    beta_by_word = {"common": [0.9, 0.5], "rare": [0.0, 0.2], None: [0.1, 0.3]}
    beta_df = long_table(spark, "word", "beta", beta_by_word)
    gamma_df = long_table(spark, "doc", "gamma", {"d": [0.5, 0.5]})
    counts_df = table(
        spark, COUNTS_SCHEMA, [("d", word, 1) for word in [*beta_by_word, "unknown"]]
    )
    expected = [
        ("common", 1, 0.9),
        ("rare", 2, 0.2),
        (None, 2, 0.3),
        ("unknown", None, None),
    ]
    assigned_df = topics.assign_words(counts_df, beta_df, gamma_df, ["doc"])
    assert bag(assigned_df, "word", "topic", "beta") == Counter(expected)


def test_assign_words_avoids_shuffle_for_common_words(spark):
    beta_df = long_table(spark, "word", "beta", {"common": [0.9, 0.5]})
    gamma_df = long_table(spark, "doc", "gamma", {"d": [0.5, 0.5]})
    counts_df = table(spark, COUNTS_SCHEMA, [("d", "common", 1)])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            topics.assign_words(counts_df, beta_df, gamma_df, ["doc"])
            ._jdf.queryExecution()
            .sparkPlan()
        )
    # Only the join for rare words requires a shuffle.
    assert plan.toString().count("SortMergeJoin") == 1


def test_assign_words_avoids_extra_semi_join_for_common_words(spark):
    beta_df = long_table(spark, "word", "beta", {"common": [0.9, 0.5]})
    gamma_df = long_table(spark, "doc", "gamma", {"d": [0.5, 0.5]})
    assigned_df = topics.assign_words(
        table(spark, COUNTS_SCHEMA, [("d", "common", 1)]), beta_df, gamma_df, ["doc"]
    )
    assert "LeftSemi" not in assigned_df._jdf.queryExecution().sparkPlan().toString()
    assert bag(assigned_df, "word", "topic") == Counter([("common", 1)])


def test_correctly_assigned_words_are_filtered_before_aggregation(spark, monkeypatch):
    captured_dfs = []
    original_count_by = topics.count_by
    monkeypatch.setattr(
        topics,
        "count_by",
        lambda df, *args: captured_dfs.append(df) or original_count_by(df, *args),
    )
    consensus_df = table(
        spark, "consensus string, topic int", [("x", 1), ("y", 2), ("z", 2)]
    )
    rows = [
        ("x", "home", 5, 1),
        ("x", "away", 2, 2),
        ("y", "both", 3, 2),
        ("y", "lost", 1, 3),
    ]
    assigned_df = table(spark, "shelf string, word string, n long, topic int", rows)
    misassigned_df = topics.count_misassigned_words(assigned_df, consensus_df, "shelf")
    expected = [("away", "y", 2), ("away", "z", 2), ("both", "z", 3)]
    assert bag(misassigned_df, "word", "consensus", "n") == Counter(expected)
    assert set(bag(captured_dfs[0], "word")) == {("away",), ("both",)}


def test_mixture_join_avoids_sort_when_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(distribution, "BROADCAST_BYTES", 0)
    beta_df = long_table(spark, "word", "beta", {"common": [0.9, 0.5]})
    gamma_df = long_table(spark, "doc", "gamma", {"d": [0.5, 0.5], "e": [0.1, 0.9]})
    counts_df = table(
        spark, COUNTS_SCHEMA, [(doc, "common", 1) for doc in ("d", "e", None)]
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assigned_df = topics.assign_words(counts_df, beta_df, gamma_df, ["doc"])
        assert (
            assigned_df._jdf.queryExecution()
            .sparkPlan()
            .toString()
            .count("SortMergeJoin")
            == 1
        )
        assert bag(assigned_df, "doc", "topic") == Counter(
            [("d", 1), ("e", 2), (None, None)]
        )


def test_select_exemplars_breaks_ties_by_lowest_document_key(spark):
    gamma_df = long_table(
        spark, "doc", "gamma", {"a": [0.5, 0.5], "b": [0.9, 0.1], "c": [0.9, 0.1]}
    )
    assert set(bag(topics.select_exemplars(gamma_df, ["doc"]))) == {
        (1, "b", 0.9),
        (2, "a", 0.5),
    }


def test_contrast_excludes_rare_and_zero_probability_words(spark):
    beta_by_word = {"up": [0.1, 0.4], "tie": [0.05, 0.2], "down": [0.4, 0.2]}
    beta_by_word |= {"rare": [1e-9, 1e-3], "absent1": [0.0, 0.2], "absent2": [0.2, 0.0]}
    contrast_df = topics.contrast_topics(
        long_table(spark, "word", "beta", beta_by_word), k=1
    )
    expected = [("top", "up", 2), ("top", "tie", 2), ("bottom", "down", -1)]
    assert bag(contrast_df, "side", "word", "log_ratio") == Counter(expected)


def test_topics_can_have_multiple_or_no_consensus_labels(spark):
    rows = [("x", 1), ("x", 1), ("x", 3), ("y", 1), ("y", 2)]
    classified_df = table(spark, "shelf string, topic int", rows)
    consensus_df = topics.consensus_topics(classified_df, "shelf")
    assert set(bag(consensus_df)) == {("x", 1), ("y", 1), ("y", 2)}

    flagged_df = topics.mark_misclassified(classified_df, consensus_df, "shelf").filter(
        "shelf = 'x'"
    )
    expected = {(1, "x", False): 2, (1, "y", True): 2, (3, None, False): 1}
    assert bag(flagged_df, "topic", "consensus", "misclassified") == expected

    assigned_rows = [("x", "a", 1, 1), ("x", "b", 2, 2), ("x", "c", 9, 3)]
    assigned_df = table(
        spark, "shelf string, word string, n long, topic int", assigned_rows
    )
    confusion_df = topics.confusion_matrix(assigned_df, consensus_df, "shelf")
    assert set(bag(confusion_df)) == {("x", "x", 1, 0.25), ("x", "y", 3, 0.75)}
    misassigned_df = topics.count_misassigned_words(assigned_df, consensus_df, "shelf")
    assert set(bag(misassigned_df, "word", "consensus", "n")) == {
        ("a", "y", 1),
        ("b", "y", 2),
    }
