"""End-to-end job tests on a tiny synthetic corpus whose results can be checked by hand."""

import pytest

from lexmill.plans import companies, frequency, sentiment, speeches
from tests.awkward import MONDAY, write_tables
from tests.support import bag


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    books = {1: ["good good", "the bad", "good bad bad joy"], 2: ["the sea sea good"]}
    tables = {
        "book_lines": [
            (book_id, i, text)
            for book_id in books
            for i, text in enumerate(books[book_id])
        ],
        "book_catalog": [(1, "A", "X", "Manners"), (2, "B", "Y", "Voyages")],
        "stop_words": [("the", "core"), ("the", "core"), ("of", "core")],
        "sentiment_lexicon": [
            ("good", "binary", "positive", None),
            ("joy", "binary", "positive", None),
            ("bad", "binary", "negative", None),
            ("good", "scored", None, 1),
            ("bad", "scored", None, -1),
            ("good", "emotion", "positive", None),
            ("loss", "financial", "negative", None),
            ("fine", "financial", "negative", None),
            ("fine", "financial", "litigious", None),
        ],
        "companies": [("AAA", "Acme")],
        "company_articles": [
            ("a", "MKT:AAA", MONDAY, None, None, "fine fine fine fine"),
            (
                "a",
                "MKT:AAA",
                MONDAY.replace(day=2),
                None,
                None,
                "Loss, loss and a fine",
            ),
            ("b", "MKT:NONE", MONDAY, None, None, "fine fine fine"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def approx_rows_by_key(df, num_key_cols):
    return {
        row[:num_key_cols]: pytest.approx(row[num_key_cols:]) for row in df.collect()
    }


def test_lexicon_agreement(spark, folder):
    """Book 1's per-line scores are binary (2, -1, 0), scored (2, -1, -1), emotion (2, none, 1)."""
    assert approx_rows_by_key(
        sentiment.lexicon_agreement(spark, folder, lines=1).filter("book_id = 1"), 3
    ) == {
        (1, "binary", "scored"): (3, 5 / (14 / 3 * 6) ** 0.5),
        (1, "binary", "emotion"): (2, 1),
        (1, "emotion", "scored"): (2, 1),
    }


def test_comparison_cloud_weights(spark, folder):
    """The 5 positive tokens are "good" (4) and "joy" (1); every negative token is "bad"."""
    assert approx_rows_by_key(sentiment.comparison_cloud_weights(spark, folder), 2) == {
        ("bad", "negative"): (0.5,),
        ("good", "positive"): (0.4,),
        ("joy", "positive"): (0.1,),
    }


def test_word_list_coverage(spark, folder):
    """The 12 tokens are "good" (4), "bad" (3), "the" (2), "sea" (2) and "joy" (1)."""
    assert approx_rows_by_key(sentiment.word_list_coverage(spark, folder), 2) == {
        ("stop", "core"): (2, 1, 2, 2 / 12),
        ("lexicon", "binary"): (3, 3, 8, 8 / 12),
        ("lexicon", "scored"): (2, 2, 7, 7 / 12),
        ("lexicon", "emotion"): (1, 1, 4, 4 / 12),
        ("lexicon", "financial"): (2, 0, 0, 0),
    }


def test_compare_shelf_frequencies(spark, folder):
    """Excluding stop words, the baseline shelf (Manners) has 7 tokens and Voyages has 3."""
    columns = ["shelf", "word", "proportion", "baseline_proportion", "abs_diff"]
    assert approx_rows_by_key(
        frequency.compare_shelf_frequencies(spark, folder).select(columns), 2
    ) == {
        ("Voyages", "good"): (1 / 3, 3 / 7, 2 / 21),
        ("Voyages", "sea"): (2 / 3, None, None),
        ("Voyages", "bad"): (None, 3 / 7, None),
        ("Voyages", "joy"): (None, 1 / 7, None),
    }


def test_financial_top_words(spark, folder):
    """Only the latest article version is counted, and only for tickers in the companies table."""
    top_words_df = companies.financial_top_words(spark, folder, k=1)
    expected = {("negative", "loss", 2), ("litigious", "fine", 1)}
    assert set(bag(top_words_df, "sentiment", "word", "n")) == expected


def test_selected_speech_is_scored_against_full_corpus(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, {"speeches": [("1900-A", "union peace"), ("1901-B", "union")]}
    )
    result_df = speeches.speech_distinctive_terms(
        spark, input_dir, k=1, speeches=["1900-A"]
    )
    assert bag(result_df, "speech_name", "term") == {("1900-A", "peace"): 1}


def test_sentences_are_not_split_at_line_breaks_or_honorifics(spark, tmp_path):
    lines = [
        "Mr. Good paid 3.14, e.g. to",
        "Dr.",
        "Bad?! Good",
        "...",
        "dr . amr. bad",
        None,
        "x",
    ]
    tables = {
        "book_lines": [(1, 70_000 * i, text) for i, text in enumerate(lines)][::-1],
        "sentiment_lexicon": [
            ("bad", "scored", None, -3),
            *[("good", "scored", None, 1)] * 2,
        ],
    }
    result_df = sentiment.sentence_sentiment(
        spark, write_tables(tmp_path, tables)
    ).drop("book_id")
    assert sorted(bag(result_df).elements()) == [
        (1, 1, 1, 5, 2),
        (2, 1, 3, 3, -3),
        (3, 3, 3, 1, 2),
        (4, 5, 5, 1, 0),
        (5, 5, 5, 1, 0),
        (6, 5, 5, 1, -3),
        (7, 7, 7, 1, 0),
    ]
