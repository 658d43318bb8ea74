"""End-to-end pipelines that run several analyses on an input folder and write the results."""

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexmill.functions.numeric import balance, bucket, round_score
from lexmill.operators.distribution import run_concurrently, spread
from lexmill.operators.frequency import tf_idf
from lexmill.operators.ordering import number_rows
from lexmill.operators.reshape import pivot_wider
from lexmill.operators.sentiment import match_lexicon
from lexmill.operators.structure import BOOK_KEY, LINE_KEY, assign_chunks, is_heading
from lexmill.operators.tokens import (
    count_by,
    count_words,
    flag_words,
    tokenize,
    exclude_words,
)
from lexmill.plans.companies import FINANCIAL_LABELS, NewsWords
from lexmill.plans.sentiment import sentiment_arc
from lexmill.sources.binding import bind
from lexmill.sources.books import ID_IN_FILE_NAME, read_book_files, write_book_lines
from lexmill.sources.corpus import Corpus, Folder, Inputs
from lexmill.sources.filesystem import Location
from lexmill.sources.news import ARTICLE_KEY
from lexmill.sources.tables import check_tables
from lexmill.sources.workspace import new_folder, write_table

WORD_LISTS = ("stop_words", "sentiment_lexicon")
INPUTS = ("book_lines", *WORD_LISTS)
NEWS_INPUTS = ("company_articles", "companies", *WORD_LISTS)
PIECE_LINES = 4096


def library_report(
    spark: SparkSession, folder: Folder, *, output: str | None = None
) -> DataFrame:
    """Write ``word_counts``, ``tf_idf``, ``sentiment_arc`` and the per-book summary ``books``.

    Inputs are validated before processing. Each table is committed only once fully written, and
    reruns skip existing tables, so an interrupted run can be resumed by running it again.
    Returns the summary.
    """
    corpus = Corpus(spark, folder)
    output_dir = Location(spark, output or new_folder(spark, "library-report"))
    bind(output_dir, "inputs", corpus.version(INPUTS))

    flagged = flag_words(corpus.book_counts(), corpus.stop_words(), "stop_word")
    counts = _write_and_reload(flagged, output_dir, "word_counts")
    with_tf_idf = tf_idf(counts, BOOK_KEY).select(
        "book_id", "word", "n", "tf", "idf", "tf_idf"
    )
    scores = _write_and_reload(with_tf_idf, output_dir, "tf_idf")
    arcs = _write_and_reload(sentiment_arc(spark, folder), output_dir, "sentiment_arc")
    return _write_and_reload(
        _build_book_summary(corpus.table("book_lines"), counts, scores, arcs),
        output_dir,
        "books",
    )


def analyse_books(
    spark: SparkSession,
    folder: Folder,
    *,
    files: str,
    id_pattern: str = ID_IN_FILE_NAME,
    output: str | None = None,
) -> DataFrame:
    """Ingest the plain-text books under ``files`` and compute word counts and sentiment arcs.

    Writes ``book_lines``, which other jobs can reuse, then the derived ``word_counts`` (excluding
    stop words) and ``sentiment_arc``. Returns line count, content word count and sentiment per chunk.
    """
    output = output or new_folder(spark, "book-analysis")
    inputs = replace(Inputs.of(folder), books=output)
    check_tables(spark, inputs.folder, WORD_LISTS)
    # Split long books across multiple files to avoid straggler read tasks in downstream analyses.
    lines = read_book_files(spark, files, id_pattern)
    bucketed_lines = lines.withColumn(
        "_piece", bucket(F.col("linenumber"), PIECE_LINES)
    )
    write_book_lines(
        bucketed_lines.hint("rebalance", "book_id", "_piece").drop("_piece"), output
    )

    corpus = Corpus(spark, inputs)
    write_table(
        corpus.content_counts(corpus.lines(), BOOK_KEY), f"{output}/word_counts"
    )
    arcs = write_table(sentiment_arc(spark, inputs), f"{output}/sentiment_arc")
    chunked_lines = assign_chunks(corpus.table("book_lines"))
    counts_by_line = count_by(
        exclude_words(tokenize(corpus.lines()), corpus.stop_words()), LINE_KEY
    )
    chunk_sizes = (
        chunked_lines.join(counts_by_line, list(LINE_KEY), "left")
        .groupBy("book_id", "chunk")
        .agg(F.count("*").alias("lines"), F.sum("n").alias("content_words"))
    )
    return chunk_sizes.join(arcs, ["book_id", "chunk"], "left").fillna(0)


def company_news_report(
    spark: SparkSession, folder: Folder, *, output: str | None = None
) -> DataFrame:
    """Build all company tables from raw feed records and rank companies by positivity.

    Writes the deduplicated ``articles``, scans them once to build ``word_counts``, then writes
    ``distinctive_words``, ``score_contributions``, ``financial_words``, ``profiles`` and the ranking
    table ``league``. Returns the ranking. As with ``library_report``, interrupted runs can be resumed.
    """
    corpus = Corpus(spark, folder)
    output_dir = Location(spark, output or new_folder(spark, "company-report"))
    bind(output_dir, "inputs", corpus.version(NEWS_INPUTS))

    articles = _write_and_reload(corpus.articles(), output_dir, "articles")
    counts = count_words(spread(articles, *ARTICLE_KEY), ["company"])
    news_words = NewsWords(corpus, _write_and_reload(counts, output_dir, "word_counts"))
    matched = match_lexicon(
        news_words.counts, corpus.labels("financial", FINANCIAL_LABELS)
    )
    profiles = pivot_wider(
        matched, ["company"], "sentiment", FINANCIAL_LABELS, "n", fill=0
    )
    tables = {
        "distinctive_words": news_words.distinctive(),
        "profiles": profiles.withColumn(
            "score", balance(F.col("positive"), F.col("negative"))
        ),
        "score_contributions": news_words.contributions(),
        "financial_words": news_words.financial(),
    }
    written_tables = run_concurrently(
        spark, lambda name: _write_and_reload(tables[name], output_dir, name), tables
    )
    ranking = _build_company_ranking(
        corpus.table("companies"), articles, news_words.counts, *written_tables[:2]
    )
    return _write_and_reload(ranking, output_dir, "league")


def _write_and_reload(rows: DataFrame, output_dir: Location, name: str) -> DataFrame:
    table_dir = output_dir / name
    if not table_dir.exists():
        staging_dir = output_dir / f"_{name}-{uuid4().hex}"
        rows.write.parquet(staging_dir.path)
        staging_dir.rename(table_dir)
    return output_dir.spark.read.schema(rows.schema).parquet(table_dir.path)


def _build_book_summary(
    lines: DataFrame, counts: DataFrame, scores: DataFrame, arcs: DataFrame
) -> DataFrame:
    book_sizes = lines.groupBy("book_id").agg(
        F.count("*").alias("lines"), F.count_if(is_heading()).alias("chapters")
    )
    word_totals = counts.groupBy("book_id").agg(
        F.sum("n").alias("words"),
        F.sum(F.when(~F.col("stop_word"), F.col("n"))).alias("content_words"),
    )
    sentiment_totals = arcs.groupBy("book_id").agg(
        F.sum("sentiment").alias("sentiment")
    )
    rank_window = Window.partitionBy("book_id").orderBy(
        round_score(F.col("tf_idf")).desc(), "word"
    )
    top_words = (
        scores.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .select("book_id", F.col("word").alias("top_word"))
    )
    return (
        book_sizes.join(word_totals, "book_id", "left")
        .join(sentiment_totals, "book_id", "left")
        .join(top_words, "book_id", "left")
        .fillna(0, ["words", "content_words", "sentiment"])
    )


def _build_company_ranking(
    companies: DataFrame,
    articles: DataFrame,
    counts: DataFrame,
    distinctive_words: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    scores = profiles.select("company", "score").dropna()
    metric_tables = [
        articles.groupBy("company").agg(F.count("*").alias("articles")),
        counts.groupBy("company").agg(F.sum("n").alias("words")),
        number_rows(scores, [F.desc("score"), "company"], "place"),
        distinctive_words.filter("rank = 1")
        .groupBy("company")
        .agg(F.min("word").alias("top_word")),
    ]
    ranking = companies.select("company").distinct()
    for metric_table in metric_tables:
        ranking = ranking.join(metric_table, "company", "left")
    return ranking.fillna(0, ["articles", "words"]).withColumn(
        "place", F.col("place").cast("int")
    )
