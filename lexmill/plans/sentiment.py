"""Sentiment analysis of books by word, chunk and chapter, including negation handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.operators.distribution import join_summary
from lexmill.operators.ordering import add_running_totals
from lexmill.operators.phrase_matching import match_phrases
from lexmill.operators.ranking import first_k_rows, top_k_per_group
from lexmill.operators.sentences import score_sentences
from lexmill.operators.sentiment import (
    NEGATORS,
    POLARITIES,
    arc_agreement,
    contrast_labels,
    count_listed_words,
    count_negated,
    count_labels,
    match_lexicon,
    flag_negated_matches,
    adjust_for_negation,
    net_sentiment,
    scored_sentiment,
    sentiment_by_lexicon,
)
from lexmill.operators.statistics import boxplot
from lexmill.operators.structure import (
    BOOK_KEY,
    CHUNK_LINES,
    LINE_KEY,
    OFFSET_COLUMN,
    is_heading,
    lookup_chunks,
)
from lexmill.operators.tokens import count_by, flag_words, keep_words, tokenize
from lexmill.sources.corpus import CHAPTER, Corpus, Folder
from lexmill.sources.workspace import checkpointed, staged

SCORED_LEXICON = "scored"
POLAR_LEXICONS = ("binary", "emotion")
CHUNK = (*BOOK_KEY, "chunk")


def emotion_words(
    spark: SparkSession, folder: Folder, *, emotion: str = "joy"
) -> DataFrame:
    """Count the words labelled with ``emotion`` in each book."""
    corpus = Corpus(spark, folder)
    matched = match_lexicon(
        tokenize(corpus.lines()), corpus.labels("emotion", [emotion])
    )
    return count_by(matched, ["book_id", "word"])


def top_sentiment_words(
    spark: SparkSession, folder: Folder, *, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent words of each polarity across all books."""
    corpus = Corpus(spark, folder)
    matched = match_lexicon(
        tokenize(corpus.lines()), corpus.labels("binary", POLARITIES)
    )
    return top_k_per_group(
        count_by(matched, ["sentiment", "word"]), F.col("n"), k, ["sentiment"]
    )


def word_sentiment_matrix(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count each word's positive and negative lexicon matches, filling missing counts with zero."""
    corpus = Corpus(spark, folder)
    return count_labels(tokenize(corpus.lines()), corpus.labels("binary"), ["word"])


def comparison_cloud_weights(
    spark: SparkSession, folder: Folder, *, k: int = 100
) -> DataFrame:
    """Return the top ``k`` words with their polarity and weight for a comparison word cloud."""
    return contrast_labels(word_sentiment_matrix(spark, folder), POLARITIES, k)


def _get_chunk_tokens(corpus: Corpus, lexicon: DataFrame, lines: int) -> DataFrame:
    matched_tokens = keep_words(tokenize(corpus.lines()), lexicon)
    return lookup_chunks(matched_tokens, corpus.table("book_lines"), lines)


def sentiment_arc(
    spark: SparkSession, folder: Folder, *, lines: int = CHUNK_LINES
) -> DataFrame:
    """Compute each book's sentiment arc as positive minus negative words per chunk of lines."""
    corpus = Corpus(spark, folder)
    lexicon = corpus.labels("binary")
    return net_sentiment(_get_chunk_tokens(corpus, lexicon, lines), lexicon, CHUNK)


def scored_sentiment_arc(
    spark: SparkSession, folder: Folder, *, lines: int = CHUNK_LINES
) -> DataFrame:
    """Compute each book's sentiment arc as the sum of word scores per chunk of lines."""
    corpus = Corpus(spark, folder)
    lexicon = corpus.scores()
    return scored_sentiment(_get_chunk_tokens(corpus, lexicon, lines), lexicon, CHUNK)


def negation_adjusted_arc(
    spark: SparkSession, folder: Folder, *, lines: int = CHUNK_LINES
) -> DataFrame:
    """Compute each book's scored sentiment arc, reversing the sign of negated words."""
    corpus = Corpus(spark, folder)
    matches = flag_negated_matches(corpus.lines(), corpus.scores(), LINE_KEY)
    return adjust_for_negation(
        lookup_chunks(matches, corpus.table("book_lines"), lines), CHUNK
    )


def sentence_sentiment(spark: SparkSession, folder: Folder) -> DataFrame:
    """Split each book into sentences and score them to show which passages drive its arc."""
    corpus = Corpus(spark, folder)
    return score_sentences(corpus.lines(), corpus.scores())


def compare_lexicons(
    spark: SparkSession, folder: Folder, *, lines: int = CHUNK_LINES
) -> DataFrame:
    """Return each book's arcs for the scored, binary and emotion lexicons in long format."""
    corpus = Corpus(spark, folder)
    lexicons = corpus.scores(SCORED_LEXICON).withColumn(
        "lexicon", F.lit(SCORED_LEXICON)
    )
    for name in POLAR_LEXICONS:
        polarity_lexicon = corpus.labels(name, POLARITIES).withColumn(
            "lexicon", F.lit(name)
        )
        lexicons = lexicons.unionByName(polarity_lexicon, allowMissingColumns=True)
    arcs = sentiment_by_lexicon(
        _get_chunk_tokens(corpus, lexicons, lines), lexicons, CHUNK
    )
    return arcs.select("book_id", "lexicon", "chunk", *POLARITIES, "sentiment")


def lexicon_agreement(
    spark: SparkSession, folder: Folder, *, lines: int = CHUNK_LINES
) -> DataFrame:
    """Compute the correlation between the sentiment arcs of each pair of lexicons, per book."""
    arcs = compare_lexicons(spark, folder, lines=lines)
    agreement = arc_agreement(
        arcs, BOOK_KEY, "chunk", [SCORED_LEXICON, *POLAR_LEXICONS]
    )
    return agreement.withColumnRenamed("n", "chunks")


def _compute_chapter_negativity(corpus: Corpus) -> DataFrame:
    tokens = tokenize(corpus.lines().withColumn("opens", is_heading().cast("int")))
    counts_by_line = count_listed_words(
        tokens, corpus.labels("binary", ["negative"]), [*LINE_KEY, "opens"]
    )
    # Every heading has at least one token, so the per-line counts are enough to number chapters.
    counts_by_line = staged(counts_by_line, "line-counts")
    with_chapter = add_running_totals(
        counts_by_line, BOOK_KEY, OFFSET_COLUMN, {"chapter": F.col("opens")}
    )
    by_chapter = with_chapter.filter(F.col("chapter") > 0).groupBy(*CHAPTER)
    totals = by_chapter.agg(
        F.sum("listed").alias("negative_words"), F.sum("words").alias("words")
    )
    return totals.withColumn("ratio", F.col("negative_words") / F.col("words"))


def most_negative_chapters(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the chapter with the highest proportion of negative words in each book."""
    chapters = _compute_chapter_negativity(Corpus(spark, folder)).filter(
        F.col("negative_words") > 0
    )
    return top_k_per_group(chapters, F.col("ratio"), 1, BOOK_KEY).drop("rank")


def chapter_negativity_boxplots(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute box plot statistics of the proportion of negative words per chapter, by shelf."""
    corpus = Corpus(spark, folder)
    chapters_with_shelf = corpus.having(_compute_chapter_negativity(corpus), "shelf")
    return boxplot(chapters_with_shelf, "ratio", ["shelf"]).withColumnRenamed(
        "n", "chapters"
    )


def negated_words(
    spark: SparkSession, folder: Folder, *, negators: Sequence[str] = NEGATORS
) -> DataFrame:
    """Count the scored words that follow a negator and are therefore scored with the wrong sign."""
    corpus = Corpus(spark, folder)
    return count_negated(corpus.lines(), corpus.scores(), negators)


def negation_contributions(
    spark: SparkSession, folder: Folder, *, negator: str = "not", k: int = 20
) -> DataFrame:
    """Return the top ``k`` words following ``negator`` by absolute sentiment contribution."""
    negated = negated_words(spark, folder, negators=[negator]).withColumnRenamed(
        "word2", "word"
    )
    contribution = (F.col("n") * F.col("score")).alias("contribution")
    order_by = [F.abs("contribution").desc(), F.desc("n"), "word", "score"]
    return first_k_rows(negated.select("word", "score", "n", contribution), order_by, k)


def word_list_coverage(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute the token coverage of each stop list and lexicon across all books."""
    corpus = Corpus(spark, folder)

    def load_entries(table: str, kind: str, name_column: str) -> DataFrame:
        columns = [
            F.lit(kind).alias("kind"),
            F.col(name_column).alias("list_name"),
            "word",
        ]
        return corpus.table(table).select(columns)

    stop_lists = load_entries("stop_words", "stop", "stop_list")
    entries = stop_lists.union(
        load_entries("sentiment_lexicon", "lexicon", "lexicon")
    ).distinct()
    # Group unlisted words under a null key so the shuffle is bounded by the size of the word lists.
    tokens = flag_words(tokenize(corpus.lines()), entries, "listed")
    masked_tokens = tokens.select(F.when(F.col("listed"), F.col("word")).alias("word"))
    counts = checkpointed(count_by(masked_tokens, ["word"]))
    list_stats = (
        entries.join(counts, "word", "left")
        .groupBy("kind", "list_name")
        .agg(
            F.count("word").alias("entries"),
            F.count("n").alias("seen"),
            F.zeroifnull(F.sum("n")).alias("occurrences"),
        )
    )
    with_total = join_summary(list_stats, counts.agg(F.sum("n").alias("total")))
    return with_total.withColumn("share", F.try_divide("occurrences", "total")).drop(
        "total"
    )


def phrase_lexicon_matches(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score each book with word and phrase lexicons; phrases take precedence over their words."""
    corpus = Corpus(spark, folder)
    return match_phrases(corpus.lines(), corpus.values(), BOOK_KEY, [OFFSET_COLUMN])
