"""Term frequency, tf-idf, Zipf's law and comparisons between corpora.

Unless stated otherwise, ``counts`` has one row per document and word, with the count ``n``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmill.functions.numeric import round_score, has_multiple_values
from lexmill.functions.text import first_letters
from lexmill.operators.distribution import join_summary
from lexmill.operators.ordering import number_rows
from lexmill.operators.ranking import top_k_per_group
from lexmill.operators.reshape import complete
from lexmill.operators.statistics import correlation_test
from lexmill.operators.tokens import count_by
from lexmill.sources.workspace import checkpointed


def add_group_share(counts: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Add each group's ``total`` count and the row's share of it as column ``name``."""
    totals = counts.groupBy(*by).agg(F.sum("n").alias("total"))
    return join_summary(counts, totals, by).withColumn(name, F.try_divide("n", "total"))


def term_frequency(counts: DataFrame, doc_cols: Sequence[str]) -> DataFrame:
    """Add the document's ``total`` word count and the term frequency ``tf`` (n / total)."""
    return add_group_share(counts, doc_cols, "tf")


def tf_idf(
    counts: DataFrame, doc_cols: Sequence[str], term_col: str = "word"
) -> DataFrame:
    """Add ``total``, ``tf``, ``idf``, ``tf_idf`` and ``corpus_n``, the term's overall count.

    idf is ln(documents / documents with the term), without smoothing, so a term in every document
    scores exactly 0. Filtering before this step changes the scores; filtering after it does not.
    """
    # Every branch reads ``n``, so that all share one shuffle and the text is tokenized once.
    nonzero_count = F.count_if(F.col("n") > 0)
    totals = count_by(counts, doc_cols, "n")
    num_docs = totals.agg(nonzero_count).scalar()
    term_stats = (
        counts.groupBy(term_col)
        .agg(F.sum("n").alias("corpus_n"), nonzero_count.alias("_documents"))
        .select(
            term_col,
            "corpus_n",
            F.log(F.try_divide(num_docs, "_documents")).alias("idf"),
        )
    )
    # Join on the document key last, so a downstream top-k can reuse the partitioning.
    joined = join_summary(
        join_summary(counts, term_stats, [term_col]),
        totals.withColumnRenamed("n", "total"),
        doc_cols,
    )
    tf = F.try_divide("n", "total")
    return joined.withColumns({"tf": tf, "tf_idf": tf * F.col("idf")})


def distinctive_terms(scores: DataFrame, doc_cols: Sequence[str], k: int) -> DataFrame:
    """Return each document's top ``k`` words, ties included, with ``n``, ``tf_idf`` and ``rank``."""
    top_terms = top_k_per_group(scores, round_score(F.col("tf_idf")), k, doc_cols)
    return top_terms.select(*doc_cols, "word", "n", "tf_idf", "rank")


def frequency_ranks(
    counts: DataFrame, name: str, by: Sequence[str] = (), term_col: str = "word"
) -> DataFrame:
    """Rank each group's terms from 1 by descending count, breaking ties in code point order."""
    return number_rows(counts, [F.desc("n"), term_col], name, by)


def fit_zipf(
    counts: DataFrame, doc_cols: Sequence[str], above: int, below: int
) -> DataFrame:
    """Fit one least-squares line of log10 tf on log10 rank, for ``above < rank < below``.

    Words with equal counts have equal tf, so their order does not matter and only the distinct
    counts are ranked. A document of T words has at most sqrt(2T) distinct counts.
    """
    doc_window = Window.partitionBy(*doc_cols)
    last_rank = F.sum("words").over(doc_window.orderBy(F.desc("n")))
    count_histogram = counts.groupBy(*doc_cols, "n").agg(F.count("*").alias("words"))
    rank_ranges = count_histogram.select(
        (F.col("n") / F.sum(F.col("n") * F.col("words")).over(doc_window)).alias("tf"),
        F.greatest(last_rank - F.col("words") + 1, F.lit(above + 1)).alias("first"),
        F.least(last_rank, F.lit(below - 1)).alias("last"),
    )
    points = rank_ranges.filter(F.col("first") <= F.col("last")).select(
        "tf", F.explode(F.sequence("first", "last")).alias("rank")
    )
    y, x = F.log10("tf"), F.log10("rank")
    return points.agg(
        F.when(has_multiple_values("rank"), F.regr_intercept(y, x)).alias("intercept"),
        F.when(has_multiple_values("rank"), F.regr_slope(y, x)).alias("slope"),
        F.count("*").alias("n"),
    )


def trim_to_letters(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Trim words to their first run of letters and recount; words with no letters become null."""
    return count_by(
        counts.withColumn("word", first_letters("word")), [*by, "word"], "n"
    )


def compare_proportions(counts: DataFrame, corpus_col: str, baseline: str) -> DataFrame:
    """Return every word's ``proportion`` in each corpus along with its ``baseline_proportion``.

    If a word is missing from a corpus, its proportion and ``abs_diff`` are null, not 0.
    """
    proportions = checkpointed(
        add_group_share(counts, [corpus_col], "proportion").drop("n", "total")
    )
    baseline_df, comparison_df = _split_baseline(
        proportions, corpus_col, baseline, "proportion"
    )
    words = join_summary(proportions.select("word").distinct(), baseline_df, ["word"])
    compared = complete(
        comparison_df, words, comparison_df.select(corpus_col).distinct(), "proportion"
    )
    difference = F.col("proportion") - F.col("baseline_proportion")
    return compared.withColumn("abs_diff", F.abs(difference))


def correlate_proportions(
    counts: DataFrame, corpus_col: str, baseline: str
) -> DataFrame:
    """Test the correlation of each corpus's word proportions with the baseline's, on shared words.

    Correlation is scale-invariant, so the raw counts are used without dividing by corpus totals.
    """
    baseline_df, comparison_df = _split_baseline(
        checkpointed(counts), corpus_col, baseline, "n"
    )
    return correlation_test(
        join_summary(comparison_df, baseline_df, ["word"]),
        "n",
        "baseline_n",
        [corpus_col],
    )


def _split_baseline(
    rows: DataFrame, corpus_col: str, baseline: str, value_col: str
) -> tuple[DataFrame, DataFrame]:
    is_baseline = F.col(corpus_col) == baseline
    baseline_df = rows.filter(is_baseline).select(
        "word", F.col(value_col).alias(f"baseline_{value_col}")
    )
    return baseline_df, rows.filter(~is_baseline)


def count_chosen_terms(
    tokens: DataFrame, period_col: str, terms: Sequence[str]
) -> DataFrame:
    """Return each given ``term``'s count ``n`` per period, zeros included, and the word ``total``.

    One conditional count per term fills in the zeros without shuffling the rest of the vocabulary.
    """
    counters = [
        F.struct(
            F.lit(term).alias("term"), F.count_if(F.col("word") == term).alias("n")
        )
        for term in dict.fromkeys(terms)
    ]
    period_counts = tokens.groupBy(period_col).agg(
        F.array(*counters).alias("_counters"), F.count("*").alias("total")
    )
    return period_counts.select(period_col, F.inline("_counters"), "total")


def term_trends(tokens: DataFrame, period_col: str, terms: Sequence[str]) -> DataFrame:
    """Return ``n``, ``total`` and ``share`` per period and term, omitting terms that never occur."""
    counts = count_chosen_terms(tokens, period_col, terms)
    share_totals = counts.groupBy("term").agg(
        F.sum(F.col("n") / F.col("total")).alias("_overall")
    )
    return (
        join_summary(counts, share_totals, ["term"])
        .filter(F.col("_overall") > 0)
        .select(*counts.columns, (F.col("n") / F.col("total")).alias("share"))
    )
