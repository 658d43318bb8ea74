"""Jobs that eagerly inspect their data during setup handle empty input tables."""

import pytest

from lexmill.plans import (
    cooccurrence,
    estimates,
    frequency,
    matrices,
    report,
    sentiment,
    streams,
)
from tests.support import bag


@pytest.mark.parametrize(
    "job",
    [
        cooccurrence.correlation_graph,
        estimates.approx_frequent_trigrams,
        frequency.compare_shelf_frequencies,
        matrices.book_term_matrix,
        report.company_news_report,
        report.library_report,
        sentiment.chapter_negativity_boxplots,
        streams.stream_company_word_counts,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_summaries_return_rows_for_empty_input(spark, empty_folder):
    assert set(bag(frequency.zipf_fit(spark, empty_folder))) == {(None, None, 0)}
    expected = {(name, 0, 0, 0, None, None) for name in ("books", "news")}
    assert set(bag(matrices.matrix_summary(spark, empty_folder))) == expected
