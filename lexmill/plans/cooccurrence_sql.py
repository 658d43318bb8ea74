"""DuckDB reference queries for the jobs in ``cooccurrence``."""

from lexmill.plans.shared_sql import TOKENS_CTE

_SECTION_WORDS_CTE = f"""{TOKENS_CTE},
present AS (
    SELECT book_id, section, word, count(*) AS n FROM content WHERE section > 0 GROUP BY ALL
)"""

_TARGET_WORDS_FILTER = "a.word IN ('elizabeth', 'pounds', 'married', 'pride')"


def _correlations_cte(group_expr: str, pair_filter: str = "true") -> str:
    """Build CTEs that compute pairwise correlations of frequent words per ``group_expr``.

    ``pair_filter`` is a SQL predicate on the first (``a``) and second (``b``) word of each pair.
    """
    return f"""{_SECTION_WORDS_CTE},
kept AS (
    SELECT {group_expr} AS work, * FROM present QUALIFY sum(n) OVER (PARTITION BY work, word) >= 20
),
works AS (SELECT work, count(DISTINCT (book_id, section))::DOUBLE AS total FROM kept GROUP BY ALL),
spread AS (SELECT work, word, count(*)::DOUBLE AS held FROM kept GROUP BY ALL),
shared AS (
    SELECT work, a.word AS item1, b.word AS item2, count(*) AS together
    FROM kept a JOIN kept b USING (work, book_id, section) WHERE {pair_filter} GROUP BY ALL
),
candidates AS (
    SELECT work, a.word AS item1, b.word AS item2, a.held AS held1, b.held AS held2
    FROM spread a JOIN spread b USING (work) WHERE a.word <> b.word AND {pair_filter}
),
correlations AS (
    SELECT work, item1, item2, coalesce(together, 0) AS shared,
        (total * coalesce(together, 0) - held1 * held2)
            / nullif(sqrt(held1 * held2 * (total - held1) * (total - held2)), 0) AS correlation
    FROM candidates JOIN works USING (work) LEFT JOIN shared USING (work, item1, item2)
)"""


SECTION_WORD_PAIRS = f"""
WITH {_SECTION_WORDS_CTE}
SELECT book_id, a.word AS item1, b.word AS item2, count(*) AS n
FROM present a JOIN present b USING (book_id, section) WHERE a.word <> b.word GROUP BY ALL
"""

COOCCURRING_WORDS = f"""
SELECT item1, item2, sum(n)::BIGINT AS n FROM ({SECTION_WORD_PAIRS})
WHERE item1 = 'elizabeth' GROUP BY ALL
"""

WORD_CORRELATIONS = f"""
WITH {_correlations_cte("book_id")}
SELECT work AS book_id, item1, item2, correlation FROM correlations
"""

WORD_ASSOCIATES = f"""
WITH {_correlations_cte("'library'", _TARGET_WORDS_FILTER)}
SELECT item1, item2, correlation FROM correlations WHERE correlation IS NOT NULL
QUALIFY rank() OVER (PARTITION BY item1 ORDER BY round(correlation, 12) DESC) <= 6
"""

BOOK_WORD_ASSOCIATES = f"""
WITH {_correlations_cte("book_id", _TARGET_WORDS_FILTER)}
SELECT work AS book_id, item1, item2, correlation FROM correlations WHERE correlation IS NOT NULL
QUALIFY rank() OVER (PARTITION BY work, item1 ORDER BY round(correlation, 12) DESC) <= 6
"""

CORRELATION_GRAPH = f"""
WITH {_correlations_cte("'library'")}
SELECT item1 AS src, item2 AS dst, correlation FROM correlations WHERE round(correlation, 12) > 0.15
"""

WORD_CORRELATION_LOOKUP = f"""
WITH {_correlations_cte("'library'", "a.word = 'elizabeth'")}
SELECT item1, item2, correlation FROM correlations
"""

BOOK_STRONG_CORRELATIONS = (
    f"FROM ({WORD_CORRELATIONS}) WHERE round(correlation, 12) > 0.15"
)

COMMONEST_WORD_PAIRS = f"""
WITH {_SECTION_WORDS_CTE}
SELECT a.word AS item1, b.word AS item2, count(*) AS n,
    (rank() OVER (ORDER BY count(*) DESC))::INT AS rank
FROM present a JOIN present b USING (book_id, section) WHERE a.word < b.word
GROUP BY a.word, b.word QUALIFY rank <= 1000
"""

AVOIDING_WORD_PAIRS = f"""
WITH {_correlations_cte("'library'", "a.word < b.word")}
SELECT item1, item2, shared, correlation FROM correlations WHERE round(correlation, 12) < -0.05
"""

BOOK_AVOIDING_WORDS = f"""
WITH {_correlations_cte("book_id", "a.word < b.word")}
SELECT work AS book_id, item1, item2, shared, correlation
FROM correlations WHERE round(correlation, 12) < -0.15
"""
