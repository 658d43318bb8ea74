"""Tests that revision histories handle late-arriving data at a cost proportional to batch size."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lexmill.plans.streams_sql import STREAM_ARTICLE_REVISIONS
from lexmill.sources.corpus import Corpus
from lexmill.sources.tables import SCHEMAS, InputError, table_path
from lexmill.streaming import revisions, runner
from lexmill.streaming.merge_table import MergeTable
from lexmill.streaming.revisions import RevisionHistory
from tests.awkward import MONDAY
from tests.support import arrow_table, assert_same_table, run_sql, table

LEXICON = [("gain", "financial", "positive", None)] * 2 + [
    ("loss", "financial", "negative", None)
]


class Feed:
    """Streaming file source of synthetic (article, hour, text) records, one file per batch."""

    def __init__(self, spark, folder):
        self.folder = str(folder)
        self.files = Path(table_path(folder, "company_articles"))
        self.files.mkdir()
        for name, rows in {
            "companies": [("A", "Acme")],
            "sentiment_lexicon": LEXICON,
        }.items():
            pq.write_table(arrow_table(SCHEMAS[name], rows), table_path(folder, name))
        self.corpus = Corpus(spark, self.folder)

    def history(self, lexicon=None):
        lookup_tables = self.corpus.table("companies"), lexicon or self.corpus.values()
        return RevisionHistory(
            self.corpus.spark, f"{self.folder}/output", *lookup_tables
        )

    def deliver(self, *fetches):
        rows = [
            (article, "MKT:A", MONDAY + timedelta(hours=hour), None, None, text)
            for article, hour, text in fetches
        ]
        file = self.files / f"{len(list(self.files.iterdir()))}.parquet"
        pq.write_table(arrow_table(SCHEMAS["company_articles"], rows), file)
        history = self.history()
        query = runner.start(
            history.changes(self.corpus.stream("company_articles")), history
        )
        query.awaitTermination()
        return query.lastProgress

    def assert_current(self):
        expected = run_sql(STREAM_ARTICLE_REVISIONS, self.folder)
        assert_same_table(self.history().read().toArrow(), expected)


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


def test_late_arriving_fetch_splits_existing_version(feed):
    feed.deliver(("a", 1, "gain"), ("a", 3, "gain"), ("a", 60, "gain"), ("a", 61, None))
    feed.deliver(
        ("a", 2, "loss loss"), ("a", 3, "gain"), ("a", 90, None), ("a", 91, "")
    )
    versions = feed.history().read().orderBy("version").collect()
    expected = [(1, 2, None), (1, -2, -4), (2, 2, 4), (2, 0, -2), (1, 0, 0)]
    assert [(row.fetches, row.sentiment, row.shift) for row in versions] == expected
    assert [row.valid_to for row in versions] == [
        *[row.valid_from for row in versions[1:]],
        None,
    ]


def test_batch_updates_only_affected_state_keys_even_for_hot_article(feed):
    rng = random.Random(2)
    texts = ["gain"] * 12 + ["loss", None]
    hot_fetches = [("hot", hour, rng.choice(texts)) for hour in range(0, 2400, 2)]
    feed.deliver(*hot_fetches, *[(f"a{i}", 0, "gain") for i in range(500)])
    (state_metrics,) = feed.deliver(
        ("hot", 1001, "late"), ("a7", 0, "gain")
    ).stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (600, 2)
    feed.assert_current()


def test_state_recovers_from_failure_after_sink_write(feed, monkeypatch):
    def apply_then_fail(*args):
        original_apply(*args)
        raise OSError("simulated failure")

    original_apply = MergeTable.apply
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergeTable, "apply", apply_then_fail)
        feed.deliver(("a", 1, "gain"), ("a", 3, "gain"))
    feed.deliver(("a", 2, "loss"))
    feed.assert_current()


def test_rejects_changed_or_oversized_lexicon(spark, feed, monkeypatch):
    feed.history()
    with pytest.raises(InputError, match="other settings"):
        feed.history(table(spark, "word string, value int", [("gain", 1)]))
    monkeypatch.setattr(revisions, "MAX_LEXICON_WORDS", 1)
    with pytest.raises(ValueError, match="at most 1 words"):
        feed.history()
