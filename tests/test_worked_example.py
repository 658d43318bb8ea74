"""Operator tests on two tiny synthetic books whose results can be checked by hand."""

import math

import pytest

from lexmill.operators import frequency, sentiment, structure
from lexmill.operators.matrix import summarize_matrix
from lexmill.operators.ngrams import (
    count_ngrams,
    tokenize_ngrams_across_lines,
    tokenize_ngrams,
)
from lexmill.operators.tokens import count_words, tokenize, exclude_words
from lexmill.sources.word_lists import word_list
from tests.support import bag, table

BOOK_KEY = ["book_id"]
TEXTS = {
    1: [
        "A Tale",
        "CHAPTER I",
        "The good dog was not happy.",
        "",
        "Chapter 2",
        "The bad dog, the bad cat.",
    ],
    2: ["Chapter I", "The cat was never", "sad, good cat"],
}


@pytest.fixture
def lines(spark):
    rows = [
        (book_id, 40 * i, text)
        for book_id in TEXTS
        for i, text in enumerate(TEXTS[book_id])
    ]
    return table(spark, "book_id long, byte_offset long, text string", rows[::-1])


@pytest.fixture
def stop_words(spark):
    return word_list(spark, "a the was not never i".split())


@pytest.fixture
def lexicon(spark):
    scores = {"good": 3, "happy": 2, "bad": -3, "sad": -2}
    rows = [
        (word, "positive" if x > 0 else "negative", x) for word, x in scores.items()
    ]
    return table(spark, "word string, sentiment string, score int", rows)


def test_heading_is_first_line_of_its_chapter(lines):
    numbered_df = structure.number_lines(lines, structure.NUMBERED_HEADING_PATTERN)
    chapters = [
        row.chapter for row in numbered_df.orderBy("book_id", "linenumber").collect()
    ]
    assert chapters == [0, 1, 1, 1, 2, 2, 1, 1, 1]


def test_word_counts(lines, stop_words):
    counts = dict(exclude_words(count_words(lines), stop_words).collect())
    singleton_counts = dict.fromkeys(["2", "happy", "sad", "tale"], 1)
    assert counts == {
        "cat": 3,
        "chapter": 3,
        "bad": 2,
        "dog": 2,
        "good": 2,
        **singleton_counts,
    }


def test_tf_idf_is_unsmoothed_and_top_terms_include_ties(lines):
    tf_idf_df = frequency.tf_idf(count_words(lines, BOOK_KEY), BOOK_KEY)
    scores = {(row.book_id, row.word): row.tf_idf for row in tf_idf_df.collect()}
    assert scores[1, "dog"] == pytest.approx(2 / 18 * math.log(2))
    assert scores[1, "cat"] == scores[2, "cat"] == 0
    top_terms = bag(
        frequency.distinctive_terms(tf_idf_df, BOOK_KEY, 1), "book_id", "word"
    )
    assert set(top_terms) == {(1, "bad"), (1, "dog"), (2, "never"), (2, "sad")}


def test_zipf_fit_requires_two_distinct_ranks(lines):
    fit_df = frequency.fit_zipf(
        count_words(lines, BOOK_KEY), BOOK_KEY, above=2, below=4
    )
    assert tuple(fit_df.first()) == (None, None, 2)


def test_chunk_without_sentiment_words_is_omitted(lines, lexicon):
    tokens_df = tokenize(structure.assign_chunks(lines, 3))
    chunk_key = ["book_id", "chunk"]
    net_df = sentiment.net_sentiment(tokens_df, lexicon, chunk_key)
    assert set(bag(net_df)) == {(1, 1, 2, 0, 2), (1, 2, 0, 2, -2), (2, 1, 1, 1, 0)}
    scored_df = sentiment.scored_sentiment(tokens_df, lexicon, chunk_key)
    assert set(bag(scored_df)) == {(1, 1, 5), (1, 2, -6), (2, 1, 1)}


def test_negation_does_not_cross_line_boundaries(lines, lexicon):
    assert set(bag(sentiment.count_negated(lines, lexicon))) == {("not", "happy", 2, 1)}


def test_bigrams_within_and_across_lines(lines):
    assert tokenize_ngrams(lines).count() == 19
    assert tokenize_ngrams_across_lines(lines).count() == 25


def test_stop_word_removal_does_not_create_new_bigrams(spark, stop_words):
    notes_df = table(spark, "body string", [("bad dog, the bad cat",)])
    counts_df = notes_df.transform(count_ngrams, stop_words=stop_words, text="body")
    assert set(bag(counts_df)) == {("bad", "dog", 1), ("bad", "cat", 1)}


def test_matrix_summary(lines):
    summary = summarize_matrix(count_words(lines, BOOK_KEY), BOOK_KEY).first()
    assert tuple(summary) == (2, 15, 21, pytest.approx(0.3), 7)
