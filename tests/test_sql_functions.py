"""Tests that the SQL functions match the DataFrame operators without shuffles or Python UDFs."""

import math

import pytest

from lexmill.functions.sql import register_functions
from lexmill.functions.text import has_digit, words
from lexmill.operators.ngrams import tokenize_ngrams
from lexmill.operators.tokens import tokenize
from lexmill.plans import keywords
from lexmill.plans.statements import run_statement
from lexmill.sources.corpus import Corpus
from tests.support import assert_same_table, bag, configured


@pytest.fixture
def lines(spark, awkward_folder):
    return Corpus(spark, awkward_folder).table("book_lines")


@pytest.fixture
def sql(spark, awkward_folder):
    return lambda statement: run_statement(spark, awkward_folder, sql=statement)


@pytest.mark.parametrize("raw_literals", ["false", "true"])
def test_scalar_functions_match_column_expressions(spark, sql, lines, raw_literals):
    with configured(spark, {"spark.sql.parser.escapedStringLiterals": raw_literals}):
        actual_df = sql(
            "SELECT words(text), words_and_marks(text), has_digit(text) FROM book_lines"
        )
        expected_df = lines.select(
            words("text"), words("text", True), has_digit("text")
        )
        assert actual_df.collect() == expected_df.collect()


def test_word_rows_matches_tokenize(sql, lines):
    actual_df = sql(
        "SELECT book_id, byte_offset, pos, word FROM book_lines, LATERAL word_rows(text)"
    )
    assert bag(actual_df) == bag(tokenize(lines, position="pos"))


@pytest.mark.parametrize("size", [1, 3])
def test_ngram_rows_matches_tokenize_ngrams(sql, lines, size):
    word_columns = ", ".join(f"words[{i}]" for i in range(size))
    actual_df = sql(
        f"SELECT book_id, {word_columns} FROM book_lines, LATERAL ngram_rows(text, {size})"
    )
    assert bag(actual_df) == bag(tokenize_ngrams(lines.drop("byte_offset"), size))


@pytest.mark.parametrize("call", ["word_rows(heading)", "ngram_rows(heading, 2)"])
def test_lateral_call_runs_in_single_pass_with_filter_pushdown(sql, call):
    result_df = sql(f"SELECT pos FROM newswire, LATERAL {call} WHERE story_id = 3")
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Join", "Python"))
    assert plan.count("regexp_extract_all") == 1 and "EqualTo(story_id,3)" in plan


def test_sql_tf_idf_matches_dataframe_job(spark, sql, awkward_folder):
    actual_df = sql("""
        WITH counts AS (
            SELECT book_id, word, count(*) AS n
            FROM book_lines, LATERAL word_rows(text) GROUP BY ALL
        ),
        sized AS (
            SELECT *, sum(n) OVER (PARTITION BY book_id) AS total,
                count(*) OVER (PARTITION BY word) AS holders,
                (SELECT count(DISTINCT book_id) FROM counts) AS books
            FROM counts
        )
        SELECT book_id, word, tf_idf(n, total, holders, books) AS tf_idf FROM sized""")
    expected_df = keywords.book_tf_idf(spark, awkward_folder).select(actual_df.columns)
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def test_undefined_results_are_null_or_empty(spark):
    register_functions(spark)
    expected_by_expr = {
        "ngrams(array('a', 'b'), 2)": [["a", "b"]],
        "ngrams(array('a'), 2)": [],
        "ngrams(array('a'), 0)": [],
        "ngrams(words(NULL), 2)": None,
        "pmi(2, 2, 2, 8)": 2.0,
        "pmi(0, 0, 2, 8)": None,
        "phi(0, 1, 2, 4)": pytest.approx(-1 / math.sqrt(3)),
        "phi(2, 4, 2, 4)": None,
        "balance(3, 1)": 0.5,
        "balance(0, 0)": None,
    }
    assert list(spark.sql(f"SELECT {', '.join(expected_by_expr)}").first()) == list(
        expected_by_expr.values()
    )
