"""Leftmost-longest matching for lexicons with multi-word entries.

Each line is scanned left to right, separately for each lexicon. The longest phrase starting at the
current word matches, and the scan resumes after it, so "not good" overrides both "not" and "good".

Little of this has to run sequentially. A single-word match advances by one word, just like a
non-match, so it never affects another match. Single words are therefore counted directly, and those
inside selected phrases are subtracted afterwards. Only the positions of multi-word phrases are
shuffled, and only overlapping ones are scanned in order. Lexicons are joined, so any size works.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmill.functions.text import words
from lexmill.operators.distribution import broadcast_if_small
from lexmill.operators.tokens import count_by
from lexmill.sources.workspace import staged


def build_phrase_entries(lexicons: DataFrame) -> DataFrame:
    """Aggregate ``lexicon``, ``word`` and ``value`` rows into one row per lexicon and ``phrase``.

    A phrase is an entry's words joined by single spaces, so "Well-known" becomes "well known". Its
    values are summed, including those of duplicate rows. Entries without words are dropped.
    """
    phrase = F.array_join(words("word"), " ").alias("phrase")
    entries = lexicons.groupBy("lexicon", phrase).agg(F.sum("value").alias("value"))
    return entries.filter(F.col("phrase") != "")


def match_phrases(
    lines: DataFrame, lexicons: DataFrame, by: Sequence[str], line_cols: Sequence[str]
) -> DataFrame:
    """Count matches ``n`` and sum their ``contribution`` per group, ``lexicon`` and ``phrase``.

    ``lexicons`` is passed to ``build_phrase_entries``. ``line_cols`` uniquely identifies a row
    within a group; a match never spans rows. Each ``text`` is read once and never shuffled.
    """
    entries = staged(build_phrase_entries(lexicons), "phrases")
    lexicon_phrases = broadcast_if_small(entries.select("lexicon", "phrase"))
    is_multiword = F.col("length") > 1
    span = F.when(
        is_multiword, F.struct(F.struct(*line_cols).alias("line"), "start", "length")
    )
    occurrences = _occurrences(
        lines.select(*by, *line_cols, "text"), entries
    ).withColumn("_place", span)
    counts = staged(count_by(occurrences, [*by, "phrase", "_place"]), "phrase-places")
    counts = counts.join(lexicon_phrases, "phrase")

    keys = [*by, "lexicon", "phrase"]
    spans = counts.filter(F.isnotnull("_place")).select(*keys, "_place.*")
    # Increment the count of each selected phrase (position 0) and decrement those of its words.
    phrase_and_words = F.posexplode(
        F.array_prepend(F.split("phrase", " "), F.col("phrase"))
    )
    count_deltas = (
        select_leftmost_longest(spans, [*by, "lexicon", "line"])
        .select(*by, "lexicon", "n", phrase_and_words.alias("_inner", "phrase"))
        .select(
            *keys,
            F.when(F.col("_inner") > 0, -F.col("n")).otherwise(F.col("n")).alias("n")
        )
    )
    unigram_counts = counts.filter(F.isnull("_place")).select(*keys, "n")
    match_counts = count_by(unigram_counts.union(count_deltas), keys, "n").filter(
        F.col("n") > 0
    )
    with_values = match_counts.join(broadcast_if_small(entries), ["lexicon", "phrase"])
    return with_values.select(
        *keys, "n", (F.col("n") * F.col("value")).alias("contribution")
    )


def select_leftmost_longest(
    spans: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Select non-overlapping spans, leftmost and longest first, and count them as ``n``.

    Each span has a ``phrase``, ``start`` and ``length``. A span that overlaps no earlier one starts
    a new chain, and chains are resolved independently. Returns a row per chain and selected phrase.
    """
    end = F.col("start") + F.col("length")
    window = Window.partitionBy(*partition_cols).orderBy("start", F.desc("length"))
    max_prior_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    span = F.struct(
        "start", (-F.col("length")).alias("order"), end.alias("end"), "phrase"
    )
    chains = (
        spans.withColumn(
            "_begins", F.coalesce(max_prior_end <= F.col("start"), F.lit(True))
        )
        .withColumn("_chain", F.count_if("_begins").over(window))
        .groupBy(*partition_cols, "_chain")
        .agg(F.sort_array(F.collect_list(span)).alias("_spans"))
        .withColumn("phrase", F.explode(F.array_distinct("_spans.phrase")))
    )

    def advance_scan(state: Column, span: Column) -> Column:
        n = state["n"] + (span["phrase"] == F.col("phrase")).cast("bigint")
        next_state = F.struct(span["end"].alias("free"), n.alias("n"))
        return F.when(span["start"] >= state["free"], next_state).otherwise(state)

    initial_state = F.struct(
        F.get("_spans", 0)["start"].alias("free"), F.lit(0).cast("bigint").alias("n")
    )
    n = F.aggregate("_spans", initial_state, advance_scan)["n"]
    return chains.select(*partition_cols, "phrase", n.alias("n")).filter(F.col("n") > 0)


def _occurrences(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Find the ``start`` and ``length`` of every occurrence of a lexicon ``phrase`` in each line.

    Each word is checked once per distinct length of the phrases it starts, not once per phrase.
    """
    phrase_words = F.split("phrase", " ")
    first_words = entries.select(
        F.get(phrase_words, 0).alias("_word"), F.size(phrase_words).alias("length")
    ).distinct()
    max_length = entries.agg(F.zeroifnull(F.max(F.size(phrase_words)))).first()[0]
    return (
        lines.withColumn("_words", words("text"))
        .select("*", F.posexplode("_words").alias("start", "_word"))
        .withColumn("_ahead", F.slice("_words", F.col("start") + 1, max_length))
        .join(broadcast_if_small(first_words), "_word")
        .withColumn("phrase", F.array_join(F.slice("_ahead", 1, F.col("length")), " "))
        .join(broadcast_if_small(entries.select("phrase")), "phrase", "left_semi")
    )
