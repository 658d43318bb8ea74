"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from lexmill.operators import distribution, ordering, pairs
from lexmill.operators.frequency import term_frequency
from lexmill.operators.structure import number_lines
from lexmill.plans import (
    books,
    companies,
    cooccurrence,
    estimates,
    frequency,
    keywords,
    matrices,
    news,
    phrases,
    sentiment,
    speeches,
)
from lexmill.sources.corpus import Corpus
from tests.support import configured


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so that Spark plans as if every table were large."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def executed_plan(df):
    """Execute `df` and return its final AQE plan with the initial plan sections removed."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(
        r"^(.*)\+- == Initial Plan ==\n(\1.*\n)*", "", plan, flags=re.MULTILINE
    )


def largest_task_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "job",
    [
        keywords.book_distinctive_words,
        keywords.author_distinctive_words,
        companies.company_distinctive_words,
        companies.company_score_contributions,
        estimates.approx_tf_quantiles,
        estimates.approx_vocabulary_sizes,
        frequency.term_frequency_histogram,
        frequency.word_cloud_weights,
        news.newswire_tf_idf,
        news.place_distinctive_words,
        phrases.bigram_tf_idf,
        sentiment.comparison_cloud_weights,
        sentiment.lexicon_agreement,
        speeches.speech_distinctive_terms,
        speeches.speech_term_trends,
    ],
)
def test_text_is_tokenized_once_and_in_the_jvm(spark, small_folder, job):
    plan = executed_plan(job(spark, small_folder))
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    [
        sentiment.sentiment_arc,
        sentiment.scored_sentiment_arc,
        sentiment.negation_adjusted_arc,
        sentiment.compare_lexicons,
        sentiment.most_negative_chapters,
    ],
)
def test_line_numbering_does_not_shuffle_text(spark, small_folder, job, capsys):
    with pytest.MonkeyPatch.context() as patch:
        # Simulate a large table, which has enough splits for all cores and is not repartitioned.
        patch.setattr("lexmill.sources.corpus.spread", lambda df, *keys: df)
        job(spark, small_folder).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    "job, module, store",
    [
        (sentiment.most_negative_chapters, sentiment, "staged"),
        (cooccurrence.section_word_pairs, pairs, "checkpointed"),
    ],
)
def test_book_text_is_scanned_once(
    spark, small_folder, monkeypatch, job, module, store
):
    plans, original_store = [], getattr(module, store)

    def capture_plan(df, *args):
        plans.append(executed_plan(df))
        return original_store(df, *args)

    monkeypatch.setattr(module, store, capture_plan)
    plans.append(executed_plan(job(spark, small_folder)))
    assert "".join(plans).count("text:string") == 1


def test_vocabulary_does_not_aggregate_by_document_and_word(
    spark, small_folder, monkeypatch
):
    plans = []
    original_checkpointed = ordering.checkpointed

    def capture_plan(df):
        plans.append(executed_plan(df))
        return original_checkpointed(df)

    monkeypatch.setattr(ordering, "checkpointed", capture_plan)
    matrices.document_vocabulary(spark, small_folder)
    assert plans[0].count("regexp_extract_all") == 1
    assert not re.search(r"keys=\[doc_id#\w+, word#", plans[0])
    # Without whole-stage codegen, a document's word array would be copied for each distinct word.
    assert re.search(r"\*\(\d+\) Generate posexplode", plans[0])


def test_term_frequency_uses_skew_join_for_hot_key(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("doc")
    counts = spark.range(60_000, numPartitions=8).select(key, F.col("id").alias("n"))
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }
    with configured(spark, settings):
        assert "skew=true" in executed_plan(term_frequency(counts, ["doc"]))


def test_line_numbering_distributes_large_book_across_tasks(spark, many_partitions):
    lines = spark.range(60_000).selectExpr(
        "id % 1 AS book_id", "70 * id AS byte_offset"
    )
    numbered = number_lines(lines).filter("linenumber = byte_offset / 70 + 1")
    assert numbered.count() == 60_000
    assert largest_task_share(numbered) < 0.3


def test_top_k_applies_partial_limit_before_shuffle(spark, small_folder):
    plan = executed_plan(keywords.book_distinctive_words(spark, small_folder))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_word_list_is_broadcast_only_below_size_threshold(
    spark, small_folder, monkeypatch
):
    corpus = Corpus(spark, small_folder)
    assert "Broadcast" in executed_plan(corpus.content_counts(corpus.lines()))
    monkeypatch.setattr(distribution, "BROADCAST_BYTES", 10)
    assert "Broadcast" not in executed_plan(corpus.content_counts(corpus.lines()))


def test_filters_are_pushed_down_to_scan(spark, small_folder):
    story_plan = executed_plan(news.newswire_metadata(spark, small_folder, story_id=4))
    assert "EqualTo(story_id,4)" in story_plan
    assert "In(book_id" in executed_plan(
        books.select_works(spark, small_folder, works=[1, 105])
    )
    tf_idf = keywords.selected_works_tf_idf(spark, small_folder, works=range(1, 500))
    assert re.search(
        r"PushedFilters: \[In\(book_id.*text:string", executed_plan(tf_idf)
    )
    doc_terms = matrices.news_matrix_to_table(spark, small_folder, doc_id=4)
    assert (
        "EqualTo(doc_id,4)" in doc_terms._jdf.queryExecution().executedPlan().toString()
    )


def test_repartitions_only_tables_with_few_splits(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(10_000, numPartitions=cores).write.parquet(f"{tmp_path}/wide")
    spark.range(10_000, numPartitions=1).write.parquet(f"{tmp_path}/one file")
    multi_split, single_split = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("wide", "one file")
    )
    assert distribution.spread(multi_split, "id") is multi_split
    assert largest_task_share(distribution.spread(single_split, "id")) < 1.5 / cores
