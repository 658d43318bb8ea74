"""Lexicon-based sentiment analysis.

A labelled lexicon has the columns ``word`` and ``sentiment``, a scored one ``word`` and ``score``.
A word may have several rows, and unless stated otherwise every matching row counts.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numeric import round_score, pearson
from lexmill.functions.text import words
from lexmill.operators.distribution import join_summary, broadcast_if_small
from lexmill.operators.ngrams import filter_bigrams
from lexmill.operators.ranking import first_k_rows
from lexmill.operators.reshape import pivot_wider
from lexmill.operators.tokens import count_by, flag_words

POLARITIES = ("positive", "negative")
# Words that reverse the meaning of the word after them.
NEGATORS = ("not", "no", "never", "without")


def match_lexicon(
    tokens: DataFrame, lexicon: DataFrame, word_col: str = "word"
) -> DataFrame:
    """Inner-join tokens to the lexicon, returning one row per token and matching lexicon row."""
    return tokens.join(
        broadcast_if_small(lexicon.withColumnRenamed("word", word_col)), word_col
    )


def count_labels(
    tokens: DataFrame,
    lexicon: DataFrame,
    by: Sequence[str],
    labels: Sequence[str] = POLARITIES,
) -> DataFrame:
    """Count lexicon matches, with one row per matched group and one column per label."""
    matched = match_lexicon(tokens, lexicon.filter(F.col("sentiment").isin(*labels)))
    return pivot_wider(matched, by, "sentiment", labels, F.lit(1), fill=0)


def net_sentiment(
    tokens: DataFrame, lexicon: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ``positive``, ``negative`` and their difference, ``sentiment``, per matched group."""
    label_counts = count_labels(tokens, lexicon, by)
    return label_counts.withColumn("sentiment", F.col("positive") - F.col("negative"))


def scored_sentiment(
    tokens: DataFrame, lexicon: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sum the lexicon scores as ``sentiment`` for each group with a match."""
    return (
        match_lexicon(tokens, lexicon)
        .groupBy(*by)
        .agg(F.sum("score").alias("sentiment"))
    )


def sentiment_by_lexicon(
    tokens: DataFrame, lexicons: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute sentiment per group and ``lexicon`` for several lexicons in one pass.

    Every lexicon row has either a score or a polarity. Scored lexicons return the sum of the scores
    with null ``positive`` and ``negative``; labelled lexicons behave as in ``net_sentiment``.
    """
    polarity_counts = [
        F.sum((F.col("sentiment") == label).cast("int")).alias(label)
        for label in POLARITIES
    ]
    groups = match_lexicon(tokens, lexicons).groupBy(*by, "lexicon")
    return (
        groups.agg(*polarity_counts, F.sum("score").alias("_score"))
        .withColumn(
            "sentiment", F.coalesce("_score", F.col("positive") - F.col("negative"))
        )
        .drop("_score")
    )


def arc_agreement(
    arcs: DataFrame, by: Sequence[str], step_col: str, lexicons: Sequence[str]
) -> DataFrame:
    """Compute Pearson's ``r`` per group and lexicon pair, over the ``n`` steps scored by both."""
    lexicon_pairs = [
        F.struct(
            F.lit(first).alias("lexicon1"),
            F.lit(second).alias("lexicon2"),
            F.col(first).alias("_x"),
            F.col(second).alias("_y"),
        )
        for first, second in combinations(sorted(lexicons), 2)
    ]
    return (
        pivot_wider(arcs, [*by, step_col], "lexicon", lexicons, "sentiment")
        .select(*by, F.inline(F.array(*lexicon_pairs)))
        .dropna(subset=["_x", "_y"])
        .groupBy(*by, "lexicon1", "lexicon2")
        .agg(F.count("*").alias("n"), pearson("_x", "_y").alias("r"))
    )


def count_listed_words(
    tokens: DataFrame, word_list: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count total ``words`` and ``listed`` words per group, ignoring duplicates in the list."""
    groups = flag_words(tokens, word_list, "_is_listed").groupBy(*by)
    return groups.agg(
        F.count_if("_is_listed").alias("listed"), F.count("*").alias("words")
    )


def count_negated(
    rows: DataFrame, lexicon: DataFrame, negators: Sequence[str] = NEGATORS
) -> DataFrame:
    """Count scored words that follow a negator, grouped by ``word1``, ``word2`` and ``score``."""
    negated_bigrams = filter_bigrams(rows.select("text"), "word1", negators)
    return count_by(
        match_lexicon(negated_bigrams, lexicon, "word2"), ["word1", "word2", "score"]
    )


def flag_negated_matches(
    rows: DataFrame,
    lexicon: DataFrame,
    by: Sequence[str],
    negators: Sequence[str] = NEGATORS,
) -> DataFrame:
    """Return each lexicon match's ``score``, flagged as ``negated`` if it follows a negator."""
    tokenized = rows.select(*by, words("text").alias("word"))
    previous_words = F.array_prepend("word", "").alias("_previous")
    tokens = tokenized.select(*by, F.inline(F.arrays_zip("word", previous_words)))
    is_negated = F.col("_previous").isin(*negators).alias("negated")
    return match_lexicon(tokens, lexicon).select(*by, "score", is_negated)


def adjust_for_negation(matches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate ``flag_negated_matches`` output into raw and adjusted ``sentiment`` per group.

    ``negated`` counts the matches after a negator; ``adjusted`` sums with their signs flipped.
    """
    is_negated = F.col("negated")
    score = F.col("score")
    return matches.groupBy(*by).agg(
        F.sum(score).alias("sentiment"),
        F.count_if(is_negated).alias("negated"),
        F.sum(F.when(is_negated, -score).otherwise(score)).alias("adjusted"),
    )


def contrast_labels(matrix: DataFrame, labels: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` words of a word-by-label matrix most strongly associated with one label.

    ``sentiment`` is the label under which the word has its highest rate, with ties broken by name,
    and ``deviation`` is that rate minus the word's mean rate.
    """
    labels = sorted(labels)
    totals = matrix.agg(*[F.sum(label).alias(f"_all_{label}") for label in labels])
    rates = [F.zeroifnull(F.try_divide(label, f"_all_{label}")) for label in labels]
    max_rate = F.array_max(F.array(*rates))
    deviations = join_summary(matrix, totals).select(
        "word",
        F.get(F.lit(labels), F.array_position(F.array(*rates), max_rate) - 1).alias(
            "sentiment"
        ),
        (max_rate - sum(rates) / len(labels)).alias("deviation"),
    )
    return first_k_rows(
        deviations, [round_score(F.col("deviation")).desc(), "word"], k
    ).drop("place")
