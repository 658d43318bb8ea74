"""Conversion between tables and sparse matrices is lossless."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.ml.linalg import SparseVector

from lexmill.operators.matrix import TERMS_PER_PART, TermMatrix, build_count_vectors
from lexmill.plans.companies import company_corpora
from lexmill.plans.companies_sql import COMPANY_CORPORA
from lexmill.plans.matrices import book_term_matrix, document_vocabulary
from lexmill.plans.matrices_sql import BOOK_TERM_MATRIX
from tests.awkward import write_tables
from tests.support import assert_same_table, bag, run_sql, table


def test_term_matrix_save_load_round_trip(spark, tmp_path, many_partitions):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(97)] + ["é", "ｚ", "𝐚"]
    sizes = {"huge": 100, "small": 5, None: 30}
    rows = [
        (name, word, 3)
        for name in sizes
        for word in rng.sample(vocabulary, sizes[name])
    ]
    counts = table(spark, "name string, word string, n long", rows)

    TermMatrix.from_counts(counts, ["name"], part_terms=30).save(str(tmp_path))
    matrix = TermMatrix.load(spark, str(tmp_path))

    assert bag(matrix.to_table(), "name", "term", "n") == Counter(rows)
    assert bag(matrix.vocabulary, "term_id", "term") == Counter(
        enumerate(sorted(vocabulary))
    )
    expected_parts = {
        (name, sorted(vocabulary).index(word) // 30) for name, word, _ in rows
    }
    assert bag(matrix.rows, "name", "part") == Counter(expected_parts)


@pytest.mark.parametrize("part_terms", [100, TERMS_PER_PART])
def test_book_matrix_is_consistent_across_part_sizes(
    spark, awkward_folder, tmp_path, part_terms
):
    cells = book_term_matrix(
        spark, awkward_folder, part_terms=part_terms, output=str(tmp_path)
    )
    expected = run_sql(BOOK_TERM_MATRIX, awkward_folder)
    assert_same_table(cells.toArrow(), expected)
    keys = {
        (row["book_id"], row["term_id"] // part_terms) for row in expected.to_pylist()
    }
    assert bag(spark.read.parquet(f"{tmp_path}/rows").drop("cells")) == Counter(keys)


@pytest.mark.parametrize("page_rows, pages", [(4, 2), (1000, 1)])
def test_nested_corpora_are_keyed_by_page(
    spark, awkward_folder, tmp_path, page_rows, pages
):
    flat_df = company_corpora(
        spark, awkward_folder, page_rows=page_rows, output=str(tmp_path)
    )
    assert_same_table(flat_df.toArrow(), run_sql(COMPANY_CORPORA, awkward_folder))
    keys_with_articles = product(["AAA", "AAB", "BBB", "CCC", "EEE"], range(pages))
    stored_keys = bag(spark.read.parquet(f"{tmp_path}/corpora"), "symbol", "page")
    assert stored_keys == Counter([*keys_with_articles, ("DDD", 0)])


@pytest.mark.parametrize("broadcast_keys", [0, 10], ids=["many repeats", "few repeats"])
@pytest.mark.parametrize("null_ids", [1, 2])
def test_vocabulary_counts_distinct_doc_ids(
    spark, tmp_path, monkeypatch, broadcast_keys, null_ids
):
    monkeypatch.setattr("lexmill.operators.distribution.BROADCAST_KEYS", broadcast_keys)
    texts = [
        (1, "b a B, é b é"),
        (2, "a c"),
        (2, "a c"),
        (2, "c b"),
        (2, None),
        (3, "a"),
    ]
    texts += [(4, None), (5, ""), (6, "?!"), *[(None, "c c")] * null_ids]
    documents = [(doc_id, text, "en", "web", 0) for doc_id, text in texts]
    terms = document_vocabulary(spark, write_tables(tmp_path, {"documents": documents}))
    expected = [
        ("a", 0, 4, 3),
        ("b", 1, 4, 2),
        ("c", 2, 3 + 2 * null_ids, 2),
        ("é", 3, 2, 1),
    ]
    assert bag(terms) == Counter(expected)


def test_count_vectors(spark):
    cells = table(
        spark, "doc long, term_id long, n long", [(1, 4, 2), (1, 0, 7), (2, 3, 1)]
    )
    rows = sorted(
        map(tuple, build_count_vectors(cells, ["doc"], width=5, partitions=2).collect())
    )
    assert rows == [
        (1, 9, SparseVector(5, {0: 7, 4: 2})),
        (2, 1, SparseVector(5, {3: 1})),
    ]
