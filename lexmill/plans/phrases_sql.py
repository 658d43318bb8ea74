"""DuckDB SQL equivalents of the jobs in ``phrases``."""

from lexmill.plans.shared_sql import (
    BIGRAMS_CTE,
    STOP_WORDS_SUBQUERY,
    TOKENS_CTE,
    scored,
)

BIGRAM_COUNTS = f"""
WITH {BIGRAMS_CTE}
SELECT *, word1 NOT IN {STOP_WORDS_SUBQUERY} AND word2 NOT IN {STOP_WORDS_SUBQUERY} AS stop_free
FROM (SELECT word1, word2, count(*) AS n FROM bigrams GROUP BY ALL)
"""

TRIGRAM_COUNTS = f"""
WITH {BIGRAMS_CTE}
SELECT word1, word2, word3, count(*) AS n FROM content_bigrams
WHERE word3 IS NOT NULL AND word3 NOT IN {STOP_WORDS_SUBQUERY} GROUP BY ALL
"""

BIGRAMS_ACROSS_LINES = f"""
WITH {TOKENS_CTE},
running AS (
    SELECT word AS word1, lead(word) OVER book AS word2,
        lead(linenumber) OVER book > linenumber AS spanning
    FROM tokens WINDOW book AS (PARTITION BY book_id ORDER BY byte_offset, pos)
    QUALIFY word2 IS NOT NULL
)
SELECT word1, word2, count(*) AS n, count(*) FILTER (spanning) AS n_spanning FROM running
WHERE word1 NOT IN {STOP_WORDS_SUBQUERY} AND word2 NOT IN {STOP_WORDS_SUBQUERY} GROUP BY ALL
"""

PRECEDING_WORDS = f"""
WITH {BIGRAMS_CTE}
SELECT book_id, word1 AS word, count(*) AS n FROM content_bigrams
WHERE word2 = 'street' GROUP BY ALL
"""

FOLLOWING_WORDS = f"""
WITH {BIGRAMS_CTE}
SELECT word2 AS word, count(*) AS n FROM bigrams WHERE word1 = 'not' GROUP BY ALL
"""

BIGRAM_TF_IDF = f"""
WITH {BIGRAMS_CTE},
counts AS (
    SELECT book_id, word1 || ' ' || word2 AS bigram, count(*) AS n FROM content_bigrams GROUP BY ALL
), {scored("counts", "book_id", "bigram")}
SELECT * FROM scored
"""

BIGRAM_GRAPH = f"""
WITH {BIGRAMS_CTE}
SELECT word1 AS src, word2 AS dst, count(*) AS n FROM content_bigrams GROUP BY ALL HAVING n > 20
"""

BIGRAM_GRAPH_VERTICES = f"""
WITH edges AS ({BIGRAM_GRAPH})
SELECT name,
    (SELECT count(*) FROM edges WHERE dst = name) AS in_degree,
    (SELECT count(*) FROM edges WHERE src = name) AS out_degree
FROM (SELECT src AS name FROM edges UNION SELECT dst FROM edges)
"""

BOOK_BIGRAM_GRAPHS = rf"""
WITH {BIGRAMS_CTE}
SELECT book_id, word1 AS src, word2 AS dst, count(*) AS n FROM content_bigrams
WHERE NOT regexp_matches(word1 || word2, '\p{{Nd}}') GROUP BY ALL HAVING n > 40
"""

WORD_CLUSTERS = f"""
WITH RECURSIVE edges AS MATERIALIZED ({BIGRAM_GRAPH}),
links AS (SELECT DISTINCT unnest([src, dst]) AS here, unnest([dst, src]) AS there FROM edges),
reachable(word, other) AS (
    SELECT here, here FROM links
    UNION SELECT word, there FROM reachable JOIN links ON other = here
)
SELECT word, min(other) AS cluster, count(*) OVER (PARTITION BY cluster) AS size
FROM reachable GROUP BY word
"""
