"""Tests for column expressions. The edge-case strings are synthetic."""

import math
import unicodedata
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexmill.functions import dates, numeric, text
from tests.support import configured


@pytest.fixture(scope="module")
def value_of(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def scan_words(string, punctuation):
    """Tokenize a string one character at a time, as the reference for ``text.words``."""
    string = string.lower()
    categories = [" ", *[unicodedata.category(char)[0] for char in string], " "]
    tokens = [""]
    for char, before, category, after in zip(
        string, categories, categories[1:], categories[2:]
    ):
        joiners = {"L": "'’.", "N": ".,"}.get(before, "") if before == after else ""
        if category in "LMN" or char in "_" + joiners:
            tokens[-1] += char
        else:
            tokens += [char, ""] if punctuation and category in "PS" else [""]
    return [token for token in tokens if token]


@pytest.mark.parametrize(
    "string, expected",
    [
        ("It's _very_ well-known", ["it's", "_very_", "well", "known"]),
        ("3.14, 1,000 e.g. Café", ["3.14", "1,000", "e.g", "café"]),
        ("rock'n'roll dogs' 1st a.1", ["rock'n'roll", "dogs", "1st", "a", "1"]),
        ("-- !!", []),
        ("", []),
        (None, None),
    ],
)
def test_words(value_of, string, expected):
    assert value_of(text.words(F.lit(string))) == expected


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aZé山𝐚İΣ1٣²𝟏_\u0301'’.,- \n$🙂", max_size=14), min_size=40, max_size=80
    )
)
def test_words_match_reference_tokenizer(spark, strings):
    df = spark.range(1).select(F.explode(F.lit(strings)).alias("text"))
    tokenized = df.select(
        "text", text.words("text"), text.words("text", punctuation=True)
    )
    for string, words, terms in tokenized.collect():
        assert words == scan_words(string, punctuation=False)
        assert terms == scan_words(string, punctuation=True)


def test_very_long_word_is_not_split(value_of):
    assert value_of(F.array_size(text.words(F.repeat(F.lit("1,2a.b"), 100_000)))) == 1


def test_text_extraction_and_predicates(value_of):
    assert value_of(text.first_letters(F.lit("_any_one"))) == "any"
    assert value_of(text.first_letters(F.lit("1815"))) is None
    assert value_of(text.remove_first(F.lit("rock'n'roll"), "'")) == "rockn'roll"
    assert value_of(text.has_digit(F.lit("a٣"))) and not value_of(
        text.has_digit(F.lit("m²"))
    )
    assert value_of(text.first_integer(F.lit("x0019-7"))) == 19
    assert value_of(text.first_integer(F.lit("99999999999"))) is None
    assert value_of(text.matches(F.lit(None), ".")) is False


def test_ngram_columns_rejects_zero_size():
    with pytest.raises(ValueError):
        text.ngram_columns(0)


def test_undefined_ratios_are_null(value_of):
    assert value_of(numeric.balance(F.lit(0), F.lit(0))) is None
    assert value_of(numeric.phi(*map(F.lit, (3, 3, 5, 5)))) is None


def test_phi_avoids_long_overflow_on_large_counts(value_of):
    assert value_of(
        numeric.phi(*map(F.lit, (10**10, 10**10, 10**10, 10**12)))
    ) == pytest.approx(1)


def test_bucket_uses_floor_division(value_of):
    assert [value_of(numeric.bucket(F.lit(number), 80)) for number in (-1, 79, 80)] == [
        -1,
        0,
        1,
    ]


def test_round_score_preserves_ties_despite_floating_point_error(value_of):
    assert value_of(
        numeric.round_score(F.lit(0.1 + 0.2)) == numeric.round_score(F.lit(0.3))
    )


def test_p_values_match_closed_forms_for_low_degrees_of_freedom(value_of):
    p1, p2 = (
        value_of(numeric.student_p_value(F.lit(-1.7), F.lit(dof))) for dof in (1, 2)
    )
    assert p1 == pytest.approx(1 - 2 * math.atan(1.7) / math.pi)
    assert p2 == pytest.approx(1 - 1.7 / math.sqrt(2 + 1.7**2))


def test_utc_date_truncation_ignores_session_time_zone(spark, value_of):
    sunday_night = F.lit(datetime(1969, 12, 28, 23, 30, tzinfo=timezone.utc))
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert value_of(dates.utc_day(sunday_night)) == date(1969, 12, 28)
        assert value_of(dates.utc_week_start(sunday_night)) == date(1969, 12, 22)
