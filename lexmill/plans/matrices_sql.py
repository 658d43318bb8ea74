"""DuckDB reference queries for the jobs in ``matrices``."""

from lexmill.plans.shared_sql import (
    ARCHIVE_COUNTS_CTE,
    BOOK_COUNTS_CTE,
    TERMS_EXPR,
    WORDS_EXPR,
)

BOOK_TERM_MATRIX = f"""
WITH {BOOK_COUNTS_CTE}
SELECT book_id, dense_rank() OVER (ORDER BY word) - 1 AS term_id, word AS term, n FROM book_counts
"""

SPEECH_TERM_MATRIX = f"""
SELECT speech_name, term, dense_rank() OVER (ORDER BY term) - 1 AS term_id, count(*) AS n
FROM (SELECT speech_name, unnest({TERMS_EXPR}) AS term FROM speeches) GROUP BY speech_name, term
"""

NEWS_MATRIX_TO_TABLE = f"""
WITH {ARCHIVE_COUNTS_CTE}
SELECT doc_id, word AS term, n,
    row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, word) AS place
FROM archive_counts
"""

DOCUMENT_VOCABULARY = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, count(*) AS n,
    count(DISTINCT doc_id) AS documents
FROM (SELECT doc_id, unnest({WORDS_EXPR}) AS term FROM documents) GROUP BY term
"""

_MATRIX_SIZE_AGGREGATES = """
    count(DISTINCT document) AS documents, count(DISTINCT word) AS terms, count(*) AS cells,
    1 - cells / nullif(documents * terms, 0) AS sparsity, max(length(word))::INT AS longest_term"""

MATRIX_SUMMARY = f"""
WITH {BOOK_COUNTS_CTE}, {ARCHIVE_COUNTS_CTE}
SELECT 'books' AS matrix, {_MATRIX_SIZE_AGGREGATES} FROM book_counts AS counts(document)
UNION ALL
SELECT 'news', {_MATRIX_SIZE_AGGREGATES} FROM archive_counts AS counts(document)
"""

NEWS_MATRIX_EXCHANGE = f"""
WITH {ARCHIVE_COUNTS_CTE}
SELECT dense_rank() OVER (ORDER BY doc_id) AS row_index,
    dense_rank() OVER (ORDER BY word) AS col_index,
    doc_id, word AS term, n,
    count(DISTINCT doc_id) OVER () AS n_rows, count(DISTINCT word) OVER () AS n_cols
FROM archive_counts
"""
