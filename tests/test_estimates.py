"""Estimates stay within their error bounds when compared with exact counts."""

import random
from collections import Counter

import pytest

from lexmill.operators import sketches
from lexmill.plans import estimates, frequency_sql
from lexmill.plans.shared_sql import WORDS_EXPR
from tests.support import run_sql, table


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def iter_shelf_ngrams(input_dir, ngram_size):
    sql = f"""SELECT coalesce(shelf, '(none)') AS shelf, {WORDS_EXPR} AS words
        FROM book_lines LEFT JOIN book_catalog USING (book_id) WHERE text IS NOT NULL"""
    for line in run_sql(sql, input_dir).to_pylist():
        for start in range(len(line["words"]) - ngram_size + 1):
            yield line["shelf"], " ".join(line["words"][start : start + ngram_size])


def assert_frequent(actual, exact_counts, relative_error):
    error_bound = relative_error * exact_counts.total()
    estimated = {item: estimate for item, estimate, _ in actual}
    assert {row.total for row in actual} == {exact_counts.total()}
    assert {item for item, n in exact_counts.items() if n >= 2 * error_bound} <= set(
        estimated
    )
    for item, estimate in estimated.items():
        assert error_bound <= estimate <= exact_counts[item] < estimate + error_bound


def test_vocabulary_sizes(spark, folder):
    expected = {}
    for ngram_size in (1, 2, 3):
        ngrams = list(iter_shelf_ngrams(folder, ngram_size))
        distinct = Counter(shelf for shelf, _ in set(ngrams))
        for shelf, occurrences in Counter(shelf for shelf, _ in ngrams).items():
            expected[shelf, ngram_size] = (
                occurrences,
                pytest.approx(distinct[shelf], rel=0.03),
            )
    actual = estimates.approx_vocabulary_sizes(spark, folder).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_frequent_trigrams(spark, folder):
    counts = Counter(trigram for _, trigram in iter_shelf_ngrams(folder, 3))
    assert_frequent(
        estimates.approx_frequent_trigrams(spark, folder).collect(), counts, 0.0001
    )


def test_frequent_items_stay_within_bounds_after_many_merges(
    spark, monkeypatch, small_arrow_batches
):
    monkeypatch.setattr(sketches, "SUMMARY_BATCH_ROWS", 100)
    rng = random.Random(9)
    items = [str(int(rng.paretovariate(0.3))) for _ in range(20_000)]
    df = table(spark, "item string", [(item,) for item in [*items, None]])
    assert_frequent(
        sketches.frequent_items(df, "item", 0.02).collect(), Counter(items), 0.02
    )


def test_tf_quantiles(spark, folder):
    sql = f"SELECT shelf, tf FROM ({frequency_sql.ZIPF_RANKS}) JOIN book_catalog USING (book_id)"
    tf_by_shelf = dict(list(run_sql(sql, folder).to_pandas().groupby("shelf").tf))
    actual = estimates.approx_tf_quantiles(spark, folder).collect()
    assert Counter(row.shelf for row in actual) == dict.fromkeys(tf_by_shelf, 5)
    for shelf, percentile, num_cells, estimate in actual:
        assert num_cells == len(tf_by_shelf[shelf])
        assert (tf_by_shelf[shelf] < estimate).mean() <= percentile / 100 + 0.001
        assert (tf_by_shelf[shelf] <= estimate).mean() >= percentile / 100 - 0.001
