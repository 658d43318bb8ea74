"""Stop word lists and sentiment lexicons as small lookup tables for the operators."""

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def word_list(spark: SparkSession, words: Iterable[str]) -> DataFrame:
    """Create a DataFrame with a single ``word`` column from the given words."""
    word_array = F.lit(list(words)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(word_array).alias("word"))


def standard_stop_words(
    spark: SparkSession, language: str = "english", extra_words: Iterable[str] = ()
) -> DataFrame:
    """Return Spark's default stop words for a language, plus any ``extra_words``."""
    return word_list(
        spark, [*StopWordsRemover.loadDefaultStopWords(language), *extra_words]
    )


def labelled_lexicon(
    lexicons: DataFrame, name: str, labels: Sequence[str] | None = None
) -> DataFrame:
    """Return a lexicon's ``word`` and non-null ``sentiment``, optionally filtered to ``labels``."""
    has_label = (
        F.isnotnull("sentiment") if labels is None else F.col("sentiment").isin(*labels)
    )
    return lexicons.filter((F.col("lexicon") == name) & has_label).select(
        "word", "sentiment"
    )


def scored_lexicon(lexicons: DataFrame, name: str) -> DataFrame:
    """Return a lexicon's ``word`` and ``score``, excluding rows with a null score."""
    scored = lexicons.filter((F.col("lexicon") == name) & F.isnotnull("score"))
    return scored.select("word", "score")


def valued_lexicons(lexicons: DataFrame, scored_name: str = "scored") -> DataFrame:
    """Return ``lexicon``, ``word`` and a numeric sentiment ``value`` for every row.

    The ``scored_name`` lexicon uses its score. All others map positive labels to 1 and negative
    labels to -1. Any remaining rows default to 0.
    """
    label = F.col("sentiment")
    polarity = F.when(label == "positive", 1).when(label == "negative", -1)
    value = F.when(F.col("lexicon") == scored_name, F.col("score")).otherwise(polarity)
    return lexicons.select("lexicon", "word", F.zeroifnull(value).alias("value"))
