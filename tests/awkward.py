"""Small input tables that cover edge cases.

All rows are synthetic test data, including the malformed and unusually encoded text.
"""

import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from lexmill.sources.tables import SCHEMAS, table_path
from tests.support import arrow_table

COMMON_WORDS = (
    "the the the of not no never without good bad happy sad mixed elizabeth pride pounds street "
    "carriage eq. fig it's rock'n'roll _the_ don’t 3.14 ٣ café ＡＢ 𝐚'b - god union profit loss"
).split()
EDGE_CASE_LINES = [
    None,
    "",
    "   ",
    "-- !!",
    " Chapter 9",
    "Chapter Four",
    "chapter ٣",
    "\ufeffA",
    "not",
]
MONDAY = datetime(2024, 1, 1, tzinfo=timezone.utc)


def write_tables(folder, tables):
    """Write input tables from a mapping of table name to row tuples; omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def make_edge_case_tables():
    rng = random.Random(7)

    def random_text(length):
        rare_words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(length)]
        return " ".join(
            word if rng.random() < 0.15 else rng.choice(COMMON_WORDS)
            for word in rare_words
        )

    def random_line():
        candidates = [
            rng.choice(EDGE_CASE_LINES),
            "CHAPTER IV",
            "holy holy lord 12 mighty lord",
            random_text(9),
        ]
        return rng.choices(candidates, weights=[10, 2, 15, 73])[0]

    def make_book_rows(book_id, texts, start, step):
        return [
            (book_id, start + step * index, text) for index, text in enumerate(texts)
        ]

    def timestamp_at(hours):
        return MONDAY + timedelta(hours=hours)

    shared_lines = [random_line() for _ in range(120)]
    lines = [
        *make_book_rows(1, [random_line() for _ in range(500)], 2**32 - 200_000, 997),
        *make_book_rows(2, shared_lines, 0, 60),
        *make_book_rows(3, shared_lines, -(2**40), 2**35),
        *make_book_rows(-4, [random_line() for _ in range(260)], 5, 70),
        *make_book_rows(2**40, [random_line() for _ in range(40)], 0, 1),
        *make_book_rows(5, [None, "", "..."], 0, 10),
        *make_book_rows(6, ["good bad happy sad"], 0, 10),
    ]
    rng.shuffle(lines)

    feeds = [
        "MKT:AAA",
        "MKT:AAB",
        "MKT:BBB",
        "MKT:CCC",
        "MKT:EEE",
        "mkt:aaa",
        "MKT:NONE",
    ]
    article_rows = [
        (
            f"a{article}",
            feed,
            timestamp_at(fetch_hour),
            published,
            rng.choice([None, "News"]),
            text,
        )
        for feed in feeds
        for article in range(6)
        for fetch_hour in rng.sample(range(100), rng.randint(1, 3))
        for published in [
            rng.choice(
                [
                    None,
                    timestamp_at(0),
                    timestamp_at(23),
                    timestamp_at(24),
                    timestamp_at(-500_000),
                ]
            )
        ]
        for text in [
            rng.choice([None, "", random_text(25), random_text(25), random_text(25)])
        ]
    ]
    places = [None, [], [None], ["rome", "rome", None, "Rome"], ["oslo"], ["", "rome"]]
    speech_names = [f"{1900 + 3 * index}-Speaker" for index in range(12)]
    speech_names += [
        "1900-Speaker-2",
        "undated-Speaker",
        "99999999999-Speaker",
        "undated-Other-2",
    ]

    return {
        "book_lines": lines,
        "book_catalog": [
            (1, "Twin_Title_2", "Vellacourt, Isaudre", "Manners", "en", "public"),
            (2, "Twin_Title_2", "VELLACOURT, ISAUDRE", "Voyages", "en", "public"),
            (3, "Broken\nTitle", "Other, Author", "Unlisted", None, "public"),
            (2**40, None, None, None, None, None),
            (5, "Wordless", "Silent, Author", "Science", "en", "public"),
            (6, "Even", "Even, Author", "Voyages", "en", "licensed"),
            (7, "No Lines", "Absent, Author", "Legends", "en", "public"),
        ],
        "stop_words": [
            *[
                (word, "core")
                for word in ("the", "the", "of", "not", None, "", "The", " good")
            ],
            *[(word, "wide") for word in ("the", "no", "sad")],
            (None, "search"),
        ],
        "sentiment_lexicon": [
            *[
                (word, "binary", "positive", None)
                for word in ("good", "good", "mixed", None)
            ],
            *[
                (word, "binary", "negative", None)
                for word in ("bad", "sad", "sad", "mixed")
            ],
            ("happy", "binary", None, 4),
            ("pride", "binary", "joy", None),
            *[
                ("happy", "emotion", label, None)
                for label in ("joy", "joy", "positive", "trust")
            ],
            ("sad", "emotion", "negative", -1),
            *[("good", "scored", None, score) for score in (3, 3, 2, None)],
            ("bad", "scored", "negative", -3),
            ("mixed", "scored", None, 0),
            ("no", "scored", None, -1),
            *[("profit", "financial", "positive", None)] * 2,
            ("loss", "financial", "negative", None),
            ("union", "financial", "litigious", None),
            ("god", "financial", "unheard of", None),
            ("pounds", "financial", None, None),
        ],
        "speeches": [
            *[(name, random_text(20)) for name in speech_names],
            ("1800-A", None),
            ("1801", ""),
        ],
        "newswire": [
            (
                story_id,
                rng.choice(
                    [
                        None,
                        timestamp_at(-1),
                        timestamp_at(0),
                        timestamp_at(167),
                        timestamp_at(168),
                    ]
                ),
                rng.choice([None, "Heading"]),
                rng.choice([None, ("Writer", None, "en")]),
                rng.choice(places),
                rng.choice(
                    [
                        None,
                        "",
                        "the of",
                        "good profit, bad loss",
                        random_text(15),
                        random_text(15),
                    ]
                ),
            )
            for story_id in range(40)
        ],
        "news_cells": [
            (
                rng.randint(-5, 15),
                rng.randint(0, 7),
                rng.choice([None, 0, -2, 1, 1, 5, 40]),
            )
            for _ in range(400)
        ]
        + [(16, 1, 2**31 - 1)] * 2,
        "news_terms": [
            *enumerate(["good", "bad", "mixed", "sad", "profit", "loss"], 1),
            (99, "x"),
        ],
        "companies": [
            ("AAA", "Twin"),
            ("AAB", "Twin"),
            *[(3 * name, name) for name in "BCDE"],
        ],
        "company_articles": article_rows + article_rows[::4],
        "documents": [
            (2**50, "one\r\ntwo\rstill two\n", "en", "a", 0),
            (-1, "", "en", "a", 0),
            (2, None, "fr", "a", 0),
            (3, "same\nsame\n\n" + random_text(60), None, None, 0),
            (4, "le chat et le chien\n" + random_text(60), "fr", None, 0),
        ],
    }
