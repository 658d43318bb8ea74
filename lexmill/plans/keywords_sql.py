"""DuckDB reference queries for the jobs in ``keywords``."""

from lexmill.plans.shared_sql import (
    BOOK_COUNTS_CTE,
    TOKENS_CTE,
    top_tf_idf_query,
    scored,
)


def _tf_idf_by_field_cte(group_col: str, catalog_filter: str = "true") -> str:
    return f"""{TOKENS_CTE},
counts AS (
    SELECT {group_col}, word, count(*) AS n
    FROM tokens JOIN book_catalog USING (book_id)
    WHERE {group_col} IS NOT NULL AND {catalog_filter} GROUP BY ALL
), {scored("counts", group_col)}"""


BOOK_TF_IDF = f"""
WITH {BOOK_COUNTS_CTE}, {scored("book_counts", "book_id")}
SELECT book_id, word, n, tf, idf, tf_idf FROM scored
"""

BOOK_DISTINCTIVE_WORDS = f"""
WITH scored AS ({BOOK_TF_IDF})
SELECT book_id, word, title, n, tf_idf, rank
FROM ({top_tf_idf_query("book_id", 15)}) LEFT JOIN book_catalog USING (book_id)
"""

TOP_TF_IDF_OVERALL = f"""
WITH top AS (
    SELECT book_id, word, tf_idf FROM ({BOOK_TF_IDF})
    QUALIFY rank() OVER (ORDER BY round(tf_idf, 12) DESC) <= 20
),
orders AS (
    SELECT word,
        (row_number() OVER (ORDER BY round(max(tf_idf), 12), word))::INT AS best_order,
        (row_number() OVER (ORDER BY round(avg(tf_idf), 12), word))::INT AS mean_order
    FROM top GROUP BY word
)
SELECT * FROM top JOIN orders USING (word)
"""

TOP_AUTHOR_TF_IDF = f"""
WITH {_tf_idf_by_field_cte("author")}
SELECT author, word, n, tf_idf FROM scored
QUALIFY rank() OVER (ORDER BY round(tf_idf, 12) DESC) <= 20
"""

_NO_MARKUP_FILTER = (
    "word NOT IN ('eq', 'co', 'rc', 'ac', 'ak', 'bn', 'fig', 'file', 'cg', 'cb', 'cm')"
)

AUTHOR_DISTINCTIVE_WORDS = f"""
WITH {_tf_idf_by_field_cte("author")} {top_tf_idf_query("author", 15, _NO_MARKUP_FILTER)}
"""

SHELF_DISTINCTIVE_WORDS = f"""
WITH {_tf_idf_by_field_cte("shelf")}
SELECT *, list_position(['Manners', 'Voyages', 'Science', 'Legends'], shelf) AS shelf_order
FROM ({top_tf_idf_query("shelf", 15)})
"""

_SELECTED_WORKS_FILTER = (
    "lang = 'en' AND rights = 'public' AND shelf IN ('Voyages', 'Science')"
)

SELECTED_WORKS_TF_IDF = f"""
WITH {_tf_idf_by_field_cte("author", _SELECTED_WORKS_FILTER)}
SELECT author, word, n, tf, idf, tf_idf FROM scored
"""
