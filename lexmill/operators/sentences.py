"""Sentence segmentation and scoring for text stored as wrapped lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.text import WORD
from lexmill.operators.distribution import broadcast_if_small
from lexmill.operators.ordering import add_running_totals
from lexmill.operators.structure import BOOK_KEY, OFFSET_COLUMN
from lexmill.sources.workspace import checkpointed

# Titles whose full stop does not end a sentence.
ABBREVIATIONS = ("mr", "mrs", "dr")


def score_sentences(
    lines: DataFrame,
    lexicon: DataFrame,
    by: Sequence[str] = BOOK_KEY,
    position_col: str = OFFSET_COLUMN,
    abbreviations: Sequence[str] = ABBREVIATIONS,
) -> DataFrame:
    """Return each ``sentence`` with its ``first_line``, ``last_line``, ``words`` and ``sentiment``.

    Sentences are numbered from 1 and end at ``.``, ``!``, ``?`` or a line without words, but not at
    a line break. Sentiment is the sum of the scores of all matching rows in a scored lexicon.

    Each line is aggregated to per-fragment counts before any sorting. Fragments are grouped by the
    number of preceding sentence boundaries, so the sentence text is never reassembled.
    """
    title_patterns = [rf"\Q{title}\E\.(?!\p{{L}})" for title in abbreviations]
    tokens = F.regexp_extract_all(
        F.lower("text"), F.lit("|".join([*title_patterns, WORD, "[.!?]"])), 0
    )
    # Every token is prefixed with a space, so punctuation after a space marks a sentence boundary.
    fragments = F.split(F.concat_ws(" ", F.lit(""), tokens), " [.!?]")
    scores = broadcast_if_small(
        lexicon.groupBy("word").agg(F.sum("score").alias("score"))
    )
    fragment_stats = (
        lines.select(
            *by, position_col, F.posexplode_outer(fragments).alias("piece", "text")
        )
        .withColumn(
            "word",
            F.explode_outer(F.regexp_extract_all("text", F.lit("[^ ]*[^ .]"), 0)),
        )
        .join(scores, "word", "left")
        .groupBy(*by, position_col, "piece")
        .agg(
            F.count("word").alias("words"),
            F.zeroifnull(F.sum("score")).alias("sentiment"),
        )
    )
    nonempty_fragment = F.when(
        F.col("words") > 0, F.struct("piece", "words", "sentiment")
    )
    line_stats = fragment_stats.groupBy(*by, position_col).agg(
        F.when(F.sum("words") > 0, F.max("piece")).otherwise(1).alias("ends"),
        F.collect_list(nonempty_fragment).alias("pieces"),
    )
    increments = {"linenumber": F.lit(1), "ends_so_far": F.col("ends")}
    sentences = (
        add_running_totals(checkpointed(line_stats), by, position_col, increments)
        .select("*", F.inline("pieces"))
        .groupBy(
            *by,
            (F.col("ends_so_far") - F.col("ends") + F.col("piece")).alias(
                "ends_before"
            ),
        )
        .agg(
            F.min("linenumber").alias("first_line"),
            F.max("linenumber").alias("last_line"),
            F.sum("words").alias("words"),
            F.sum("sentiment").alias("sentiment"),
        )
    )
    numbered = add_running_totals(
        checkpointed(sentences), by, "ends_before", {"sentence": F.lit(1)}
    )
    return numbered.select(
        *by, "sentence", "first_line", "last_line", "words", "sentiment"
    )
