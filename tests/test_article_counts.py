"""Streaming article counts handle revisions and failures, with work proportional to batch size."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lexmill.sources.corpus import Corpus
from lexmill.sources.filesystem import Location
from lexmill.sources.tables import SCHEMAS, table_path
from lexmill.streaming import runner
from lexmill.streaming.articles import CompanyWordCounts
from lexmill.streaming.merge_table import MergeTable
from tests.awkward import MONDAY
from tests.support import arrow_table, failing_call, table


class Feed:
    """Test harness that streams synthetic (article, hour, text) records, one file per batch."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, str(base_dir)
        self.files = Path(table_path(base_dir, "company_articles"))
        self.files.mkdir()

    def counts(self):
        companies = table(self.spark, SCHEMAS["companies"], [("A", "Acme")])
        return CompanyWordCounts(self.spark, f"{self.folder}/output", companies)

    def deliver(self, *records):
        rows = [
            (article_id, "MKT:A", MONDAY + timedelta(hours=hour), None, None, text)
            for article_id, hour, text in records
        ]
        batch_path = self.files / f"{len(list(self.files.iterdir()))}.parquet"
        pq.write_table(arrow_table(SCHEMAS["company_articles"], rows), batch_path)
        counts = self.counts()
        stream = Corpus(self.spark, self.folder).stream("company_articles")
        query = runner.start(counts.changes(stream), counts)
        query.awaitTermination()
        return query.lastProgress

    def words(self):
        return dict(self.counts().read().drop("company").collect())


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


def test_batches_apply_exactly_once_despite_failure_before_or_after_commit(
    feed, monkeypatch
):
    def apply_then_fail(*args):
        original_apply(*args)
        raise OSError("simulated failure")

    original_apply = MergeTable.apply
    feed.deliver(("a", 1, "old words"))
    with failing_call(Location, "rename"), pytest.raises(StreamingQueryException):
        feed.deliver(("a", 2, "new words"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergeTable, "apply", apply_then_fail)
        feed.deliver(("b", 1, "words"))
    assert feed.words() == {"new": 1, "words": 1}
    feed.deliver(("a", 3, "last words"))
    assert feed.words() == {"last": 1, "words": 2}


def test_late_arriving_older_version_does_not_undo_deletion(feed):
    for hour, text in [(1, "first"), (3, None), (2, "late")]:
        feed.deliver(("a", hour, text))
    assert feed.words() == {}


def test_batch_updates_only_revised_articles_without_table_scan(feed):
    hot_key_records = [
        ("hot", hour, "draft" if hour else "final") for hour in range(-5000, 1)
    ]
    feed.deliver(*hot_key_records, *[(f"a{i}", 0, "gain") for i in range(500)])
    with failing_call(MergeTable, "_scan"):
        progress = feed.deliver(
            ("a3", 1, "loss"), ("a7", 0, "gain"), ("hot", -7, "draft")
        )
    (state,) = progress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (501, 1)
    assert feed.words() == {"final": 1, "gain": 499, "loss": 1}
