"""DuckDB SQL equivalents of the jobs in ``speeches``."""

from lexmill.plans.shared_sql import (
    STOP_WORDS_SUBQUERY,
    TERMS_EXPR,
    top_tf_idf_query,
    scored,
)

_SPEECH_COUNTS_CTE = f"""
counts AS (
    SELECT speech_name, word, count(*) AS n
    FROM (SELECT speech_name, unnest({TERMS_EXPR}) AS word FROM speeches) GROUP BY ALL
)"""

_CONTENT_TERMS_FILTER = f"word <> '-' AND word NOT IN {STOP_WORDS_SUBQUERY}"

SPEECH_DISTINCTIVE_TERMS = f"""
WITH {_SPEECH_COUNTS_CTE}, {scored("counts", "speech_name")}
SELECT speech_name, word AS term, n, tf_idf, rank FROM ({top_tf_idf_query("speech_name", 10, _CONTENT_TERMS_FILTER)})
"""

SPEECH_TERM_TRENDS = f"""
WITH {_SPEECH_COUNTS_CTE},
yearly AS (
    SELECT try_cast(regexp_extract(speech_name, '[0-9]+') AS INT) AS speech_year, word AS term,
        sum(n) AS found
    FROM counts WHERE speech_year IS NOT NULL GROUP BY ALL
),
chosen AS (
    SELECT list(DISTINCT term) FROM yearly
    WHERE term IN ('god', 'america', 'foreign', 'union', 'constitution', 'freedom')
),
grid AS (
    SELECT speech_year, sum(found)::BIGINT AS year_total, unnest((FROM chosen)) AS term
    FROM yearly GROUP BY speech_year
)
SELECT speech_year, term, coalesce(found, 0)::BIGINT AS n, year_total, n / year_total AS share
FROM grid LEFT JOIN yearly USING (speech_year, term)
"""
