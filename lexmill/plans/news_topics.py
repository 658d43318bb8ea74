"""Topic modelling jobs for the news archive."""

from collections.abc import Sequence
from functools import reduce
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.operators.distribution import (
    join_summary,
    broadcast_if_small,
    run_concurrently,
)
from lexmill.operators.lda import DocumentTopics, FitOptions, TopicModel, TrainingSet
from lexmill.operators.matrix import rank_terms
from lexmill.operators.ranking import top_k_per_group
from lexmill.operators.tokens import count_words
from lexmill.operators.topics import contrast_topics, select_exemplars
from lexmill.sources.corpus import Corpus, Folder
from lexmill.sources.workspace import checkpointed, new_folder

ITEM = ("doc_id",)
HOLD_OUT_EVERY = 5


def _fit_archive(
    spark: SparkSession, folder: Folder, topics: int, options: FitOptions
) -> DocumentTopics:
    return TrainingSet(Corpus(spark, folder).archive_counts(), ITEM).fit(
        topics, **options
    )


def news_topic_model(
    spark: SparkSession,
    folder: Folder,
    *,
    topics: int = 2,
    k: int = 10,
    output: str | None = None,
    **options: Unpack[FitOptions],
) -> DataFrame:
    """Fit an LDA model, write ``beta`` and ``gamma``, and return beta with top terms flagged."""
    fit_result = _fit_archive(spark, folder, topics, options)
    beta = fit_result.write_tables(output or new_folder(spark, "news-topics")).beta
    top_terms = top_k_per_group(beta, F.col("beta"), k, ["topic"])
    with_cutoff = join_summary(
        beta, top_terms.groupBy("topic").agg(F.min("beta").alias("cutoff")), ["topic"]
    )
    is_top_term = (F.col("beta") >= F.col("cutoff")).alias("top_term")
    return with_cutoff.select("topic", F.col("word").alias("term"), "beta", is_top_term)


def news_document_topics(
    spark: SparkSession,
    folder: Folder,
    *,
    topics: int = 2,
    **options: Unpack[FitOptions],
) -> DataFrame:
    """Return the topic distribution of each document in the archive."""
    gamma = _fit_archive(spark, folder, topics, options).gamma()
    return gamma.select("doc_id", "topic", "words", "gamma")


def news_topic_contrast(
    spark: SparkSession,
    folder: Folder,
    *,
    k: int = 10,
    min_beta: float = 0.001,
    output: str | None = None,
    **options: Unpack[FitOptions],
) -> DataFrame:
    """Fit two topics, write ``beta`` and ``gamma``, and return the common terms that differ most."""
    fit_result = _fit_archive(spark, folder, 2, options)
    beta = fit_result.write_tables(output or new_folder(spark, "news-topics")).beta
    return contrast_topics(beta, min_beta=min_beta, k=k).withColumnRenamed(
        "word", "term"
    )


def news_topic_exemplars(
    spark: SparkSession,
    folder: Folder,
    *,
    topics: int = 2,
    output: str | None = None,
    **options: Unpack[FitOptions],
) -> DataFrame:
    """Fit an LDA model and return the terms of each topic's most representative document.

    Also writes ``beta`` and ``gamma``. Use ``news_matrix_to_table`` to look up the terms of any
    other document by ID.
    """
    fit_result = _fit_archive(spark, folder, topics, options)
    gamma = fit_result.write_tables(output or new_folder(spark, "news-topics")).gamma
    # Safe to broadcast: there is only one exemplar per topic.
    exemplar_counts = fit_result.cells.join(
        F.broadcast(select_exemplars(gamma, ITEM)), list(ITEM)
    )
    return rank_terms(exemplar_counts, ["topic"]).select(
        "topic", *ITEM, "term", "gamma", "n", "place"
    )


def compare_topic_counts(
    spark: SparkSession,
    folder: Folder,
    *,
    sizes: Sequence[int] = (2, 4, 8),
    **options: Unpack[FitOptions],
) -> DataFrame:
    """Compare models with different numbers of topics by held-out perplexity.

    Every fifth document ID is held out and the rest are used for training. Each held-out document
    is split into two halves by term ID, and each half is scored using the topic distribution
    inferred from the other. Lower is better; the baseline is the perplexity of a unigram model of
    the training set.
    """
    corpus = Corpus(spark, folder)
    vocabulary = broadcast_if_small(corpus.table("news_terms").toDF("column", "word"))
    counts = checkpointed(corpus.archive_counts().join(vocabulary, "word"))
    is_held_out = F.col("doc_id") % HOLD_OUT_EVERY == 0
    train = counts.filter(~is_held_out)
    test = counts.filter(is_held_out)
    training_set = TrainingSet(train, ITEM)

    def evaluate(k: int) -> DataFrame:
        inferred = training_set.fit(k, **options).model.complete(test, ITEM, "column")
        return inferred.perplexity().withColumn("k", F.lit(k))

    scores = reduce(DataFrame.unionByName, run_concurrently(spark, evaluate, sizes))
    train_documents = (
        train.agg(F.count_distinct("doc_id")).scalar().alias("train_documents")
    )
    test_words = F.col("words").alias("test_words")
    return scores.select(
        "k", train_documents, test_words, "baseline_perplexity", "perplexity"
    )


def score_story_topics(
    spark: SparkSession,
    folder: Folder,
    *,
    model: str | None = None,
    topics: int = 2,
    output: str | None = None,
    **options: Unpack[FitOptions],
) -> DataFrame:
    """Infer each newswire story's topic distribution using the model saved at ``model``.

    If ``model`` is omitted, a model is first fitted on the archive and saved to ``<output>/model``.
    Stories with no in-vocabulary words get null probabilities.
    """
    if model is None:
        model = f"{output or new_folder(spark, 'news-topics')}/model"
        _fit_archive(spark, folder, topics, options).model.save(model)
    topic_model = TopicModel.load(spark, model)
    corpus = Corpus(spark, folder)
    inferred = topic_model.infer(
        count_words(corpus.stories(), ["story_id"]), ["story_id"]
    )
    stories = join_summary(
        corpus.table("newswire").select("story_id"), inferred.mixtures, ["story_id"]
    )
    topic_ids = F.explode(F.sequence(F.lit(1), F.lit(topic_model.topics)))
    return stories.withColumn("topic", topic_ids).select(
        "story_id",
        "topic",
        F.zeroifnull("words").alias("known_words"),
        F.try_element_at("gamma", F.col("topic")).alias("gamma"),
    )
