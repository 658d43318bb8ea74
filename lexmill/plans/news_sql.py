"""DuckDB SQL equivalents of the jobs in ``news``."""

from lexmill.plans.shared_sql import (
    ARCHIVE_COUNTS_CTE,
    BINARY_LEXICON_CTE,
    STORY_COUNTS_CTE,
    top_tf_idf_query,
    scored,
)

NEWSWIRE_METADATA = """
SELECT story_id, published_at, heading, meta.byline, meta.origin, meta.lang,
    CASE WHEN places IS NOT NULL
        THEN coalesce(list_aggregate(places, 'string_agg', ','), '') END AS places,
    text
FROM newswire
"""

NEWSWIRE_WORD_COUNTS = f"""
WITH {STORY_COUNTS_CTE}
SELECT word, sum(n)::BIGINT AS n FROM story_counts GROUP BY word
"""

NEWSWIRE_TF_IDF = f"""
WITH {STORY_COUNTS_CTE}, {scored("story_counts", "story_id")}
SELECT story_id, word, n, (sum(n) OVER (PARTITION BY word))::BIGINT AS corpus_n, tf, idf, tf_idf
FROM scored
"""

PLACE_DISTINCTIVE_WORDS = f"""
WITH {STORY_COUNTS_CTE},
about AS (SELECT DISTINCT * FROM (SELECT story_id, unnest(places) AS place FROM newswire)),
counts AS (
    SELECT place, word, sum(n)::BIGINT AS n
    FROM story_counts JOIN about USING (story_id) WHERE place IS NOT NULL GROUP BY ALL
), {scored("counts", "place")} {top_tf_idf_query("place", 10)}
"""

NEWS_SENTIMENT_CONTRIBUTIONS = f"""
WITH {ARCHIVE_COUNTS_CTE}, {BINARY_LEXICON_CTE}
SELECT sentiment, word AS term, (if(sentiment = 'negative', -1, 1) * sum(n))::BIGINT AS contribution
FROM archive_counts JOIN binary_lexicon USING (word) GROUP BY sentiment, word HAVING sum(n) >= 200
"""
