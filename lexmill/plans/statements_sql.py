"""DuckDB SQL equivalents of the jobs in ``statements``."""

from lexmill.plans.shared_sql import STOP_WORDS_SUBQUERY, WORDS_EXPR

SQL_COLLOCATIONS = f"""
WITH texts AS (
    SELECT 'speeches' AS corpus, {WORDS_EXPR} AS words FROM speeches
    UNION ALL
    SELECT 'newswire', {WORDS_EXPR} FROM newswire
),
counts AS (
    SELECT corpus, word1, word2, count(*) AS n
    FROM (SELECT corpus, unnest(words) AS word1, unnest(words[2:]) AS word2 FROM texts)
    WHERE word2 IS NOT NULL AND word1 NOT IN {STOP_WORDS_SUBQUERY} AND word2 NOT IN {STOP_WORDS_SUBQUERY}
    GROUP BY ALL
)
SELECT *,
    log2(n * sum(n) OVER (PARTITION BY corpus) / sum(n) OVER (PARTITION BY corpus, word1)
        / sum(n) OVER (PARTITION BY corpus, word2)) AS pmi
FROM counts QUALIFY n >= 5
"""
