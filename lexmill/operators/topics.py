"""Topic model analysis: contrasts, classification, word assignments and confusion matrices.

These operators take DataFrames, so they work with both saved models and models from other tools.
``beta`` has one row per ``topic`` and ``word``; ``gamma`` has one per document and ``topic``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.assignment import max_weight_assignment
from lexmill.operators.distribution import (
    join_summary,
    skew_join_summary,
    broadcast_if_small,
    hint_hash_join,
)
from lexmill.operators.frequency import add_group_share
from lexmill.operators.ranking import bottom_k_overall, top_k_overall, top_k_per_group
from lexmill.operators.reshape import pivot_wider
from lexmill.operators.tokens import count_by
from lexmill.sources.workspace import staged


def contrast_topics(
    beta: DataFrame,
    first: int = 1,
    second: int = 2,
    min_beta: float = 0.001,
    k: int = 10,
) -> DataFrame:
    """Return common words with the highest and lowest ``log_ratio``, log2(``beta2`` / ``beta1``).

    ``side`` is ``top`` for the ``k`` most specific to the second topic, ``bottom`` for the first.
    """
    pivoted = pivot_wider(beta, ["word"], "topic", [first, second], "beta").toDF(
        "word", "beta1", "beta2"
    )
    common_words = pivoted.filter(F.greatest("beta1", "beta2") > min_beta)
    ratios = common_words.withColumn(
        "log_ratio", F.log2(F.try_divide("beta2", "beta1"))
    )
    top = top_k_overall(ratios, F.col("log_ratio"), k).withColumn("side", F.lit("top"))
    bottom = bottom_k_overall(ratios, F.col("log_ratio"), k).withColumn(
        "side", F.lit("bottom")
    )
    return top.unionByName(bottom).select("side", *ratios.columns)


def classify(gamma: DataFrame, document_keys: Sequence[str]) -> DataFrame:
    """Return each document's most probable topic, including ties."""
    return top_k_per_group(gamma, F.col("gamma"), 1, document_keys).drop("rank")


def select_exemplars(gamma: DataFrame, document_keys: Sequence[str]) -> DataFrame:
    """Return the document with the highest ``gamma`` per topic, breaking ties by lowest key."""
    best = F.min(F.struct(-F.col("gamma"), *document_keys, "gamma")).alias("best")
    exemplars = gamma.groupBy("topic").agg(best)
    return exemplars.select(
        "topic", *[f"best.{name}" for name in (*document_keys, "gamma")]
    )


def consensus_topics(classified: DataFrame, label: str) -> DataFrame:
    """Map each label, returned as ``consensus``, to the most frequent ``topic`` of its documents.

    Ties are kept, so a label may map to several topics. A topic may have several labels or none.
    """
    top_topics = top_k_per_group(
        count_by(classified, [label, "topic"]), F.col("n"), 1, [label]
    )
    return top_topics.select(F.col(label).alias("consensus"), "topic")


def mark_misclassified(
    classified: DataFrame, consensus: DataFrame, label: str
) -> DataFrame:
    """Join each document to its topic's consensus labels and flag mismatches with its own label."""
    is_mismatch = F.coalesce(F.col("consensus") != F.col(label), F.lit(False))
    with_consensus = classified.join(broadcast_if_small(consensus), "topic", "left")
    return with_consensus.withColumn("misclassified", is_mismatch)


def assign_words(
    counts: DataFrame, beta: DataFrame, gamma: DataFrame, document_keys: Sequence[str]
) -> DataFrame:
    """Assign each document-word pair the ``topic`` that maximizes ``gamma`` times ``beta``.

    Ties go to the lowest topic. All three columns are null for a word or document not in the model.
    ``counts`` is scanned twice, for common and for rare words, so it should be materialized.
    """

    def stage_topic_arrays(
        rows: DataFrame, keys: Sequence[str], value: str
    ) -> DataFrame:
        pairs = F.sort_array(F.collect_list(F.struct("topic", value)))
        arrays = pairs["topic"].alias("_topics"), pairs[value].alias(f"_{value}s")
        return staged(
            rows.groupBy(*keys).agg(*arrays, F.avg(value).alias("_mean")), f"{value}s"
        )

    betas = stage_topic_arrays(beta, ["word"], "beta")
    gammas = stage_topic_arrays(gamma, document_keys, "gamma").drop("_topics", "_mean")
    joined = skew_join_summary(
        counts,
        betas,
        "word",
        F.col("_mean"),
        lambda rows: join_summary(rows, hint_hash_join(gammas), document_keys),
    )
    # One product expression per topic allows codegen; a lambda would be interpreted for every row.
    topic_indices = range(gammas.agg(F.max(F.size("_gammas"))).first()[0] or 1)
    products = F.array(
        *[F.get("_gammas", i) * F.get("_betas", i) for i in topic_indices]
    )
    best_index = F.array_position("_products", F.array_max("_products")) - 1
    return (
        joined.withColumn("_products", products)
        .withColumn("_best", best_index)
        .select(
            *counts.columns,
            *[
                F.get(f"_{name}s", "_best").alias(name)
                for name in ("topic", "gamma", "beta")
            ],
        )
    )


def confusion_matrix(
    assignments: DataFrame, consensus: DataFrame, label: str
) -> DataFrame:
    """Return the count ``n`` and ``share`` of each label's word occurrences by consensus label."""
    return add_group_share(
        _claimed(assignments, consensus, [label]), [label], "share"
    ).drop("total")


def count_misassigned_words(
    assignments: DataFrame, consensus: DataFrame, label: str
) -> DataFrame:
    """Count misassigned occurrences as ``n`` per true label, consensus label and word."""
    topic_labels = broadcast_if_small(
        consensus.select("consensus", F.col("topic").alias("_claimed"))
    )
    is_misassigned = (F.col("topic") == F.col("_claimed")) & (
        F.col(label) != F.col("consensus")
    )
    # Most words are assigned correctly, so filter them out before aggregating by word.
    misassigned = assignments.join(topic_labels, is_misassigned, "left_semi")
    counts = _claimed(misassigned, consensus, [label, "word"])
    return counts.filter(F.col(label) != F.col("consensus"))


def compute_perplexities(word_counts: DataFrame, corpus_words: Column) -> DataFrame:
    """Return one row with total ``words``, model ``perplexity`` and a unigram baseline perplexity.

    Each input row has a count ``n``, the word's ``corpus_n``, and ``beta`` and ``gamma`` arrays.
    """

    def perplexity(probability: Column) -> Column:
        return F.exp(-F.sum(F.col("n") * F.log(probability)) / F.sum("n"))

    products = F.zip_with("gamma", "beta", lambda gamma, beta: gamma * beta)
    word_probability = F.aggregate(
        products, F.lit(0.0), lambda acc, product: acc + product
    )
    return word_counts.agg(
        F.zeroifnull(F.sum("n")).alias("words"),
        perplexity(F.col("corpus_n") / corpus_words).alias("baseline_perplexity"),
        perplexity(word_probability).alias("perplexity"),
    )


def compute_training_perplexity(
    counts: DataFrame, beta: DataFrame, gamma: DataFrame, document_keys: Sequence[str]
) -> DataFrame:
    """Run ``compute_perplexities`` on a model's training counts, using its saved tables."""
    joined = join_summary(
        counts, _collect_topic_arrays(beta, ["word", "corpus_n"], "beta"), ["word"]
    )
    joined = join_summary(
        joined, _collect_topic_arrays(gamma, document_keys, "gamma"), document_keys
    )
    return compute_perplexities(joined, counts.agg(F.sum("n")).scalar())


def match_topics(beta: DataFrame, other_beta: DataFrame) -> DataFrame:
    """Match each ``topic`` to a ``matched_topic`` in another model with the same number of topics.

    A pair's ``overlap`` is the sum over words of the smaller of the two probabilities. The matching
    is one-to-one and maximizes total overlap. Only the topic-by-topic overlaps are collected to
    the driver.
    """
    renamed = other_beta.select("word", "topic", "beta").toDF(
        "word", "matched_topic", "other_beta"
    )
    pairs = beta.join(renamed, "word").groupBy("topic", "matched_topic")
    overlap_rows = pairs.agg(F.sum(F.least("beta", "other_beta"))).collect()
    num_topics = max((topic for topic, _, _ in overlap_rows), default=0)
    overlaps = np.zeros((num_topics, num_topics))
    for topic, matched, overlap in overlap_rows:
        overlaps[topic - 1, matched - 1] = overlap
    source, matched = np.array(
        [range(num_topics), max_weight_assignment(overlaps)], np.int32
    )
    columns = {
        "topic": source + 1,
        "matched_topic": matched + 1,
        "overlap": overlaps[source, matched],
    }
    return beta.sparkSession.createDataFrame(pa.table(columns))


def _collect_topic_arrays(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    sorted_pairs = F.sort_array(F.collect_list(F.struct("topic", value)))
    return rows.groupBy(*keys).agg(sorted_pairs[value].alias(value))


def _claimed(
    assignments: DataFrame, consensus: DataFrame, keys: Sequence[str]
) -> DataFrame:
    topic_counts = count_by(assignments, [*keys, "topic"], "n")
    with_consensus = topic_counts.join(broadcast_if_small(consensus), "topic")
    return count_by(with_consensus, [*keys, "consensus"], "n")
