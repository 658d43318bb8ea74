"""DuckDB SQL batch queries that compute the final results of the jobs in ``streams``."""

from lexmill.plans.companies_sql import COMPANY_WORD_COUNTS
from lexmill.plans.phrases_sql import BIGRAM_GRAPH
from lexmill.plans.shared_sql import (
    ARTICLES_CTE,
    STORY_COUNTS_CTE,
    SENTIMENT_VALUE_EXPR,
    WORDS_EXPR,
)

_UTC_DAY_EXPR = "make_timestamp(epoch_us(published_at))::DATE"

STREAM_ARTICLE_STORE = f"""
WITH {ARTICLES_CTE}
SELECT feed_key, article_id, company, fetched_at, published_at, heading, text FROM articles
"""

STREAM_COMPANY_WORD_COUNTS = COMPANY_WORD_COUNTS

STREAM_DAILY_POSITIVITY = f"""
WITH {ARTICLES_CTE},
days AS (
    SELECT company, {_UTC_DAY_EXPR} AS day, count(*) AS articles
    FROM articles WHERE published_at IS NOT NULL GROUP BY ALL
),
matches AS (
    SELECT company, {_UTC_DAY_EXPR} AS day, sentiment
    FROM article_tokens JOIN sentiment_lexicon USING (word) WHERE lexicon = 'financial'
)
SELECT company, day, articles,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'negative') AS negative,
    (positive - negative) / nullif(positive + negative, 0) AS score
FROM days LEFT JOIN matches USING (company, day) GROUP BY company, day, articles
"""

STREAM_ARTICLE_REVISIONS = f"""
WITH marked AS (
    SELECT *, row_number() OVER history = 1 OR text IS DISTINCT FROM lag(text) OVER history AS opens
    FROM (SELECT DISTINCT feed_key, article_id, fetched_at, text FROM company_articles)
    WHERE feed_key IN (SELECT 'MKT:' || symbol FROM companies)
    WINDOW history AS (PARTITION BY feed_key, article_id ORDER BY fetched_at)
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY feed_key, article_id ORDER BY fetched_at) AS number
    FROM marked
),
moods AS (
    SELECT text, sum({SENTIMENT_VALUE_EXPR}) AS mood
    FROM (SELECT text, unnest({WORDS_EXPR}) AS word FROM (SELECT DISTINCT text FROM marked))
    JOIN sentiment_lexicon USING (word) WHERE lexicon = 'financial' GROUP BY text
)
SELECT feed_key, article_id, number::INT AS version, count(*) AS fetches,
    min(fetched_at) AS valid_from, lead(valid_from) OVER versions AS valid_to,
    coalesce(mood, 0)::BIGINT AS sentiment, sentiment - lag(sentiment) OVER versions AS shift
FROM numbered LEFT JOIN moods USING (text) GROUP BY feed_key, article_id, number, mood
WINDOW versions AS (PARTITION BY feed_key, article_id ORDER BY number)
"""

STREAM_TERM_TRENDS = f"""
WITH weekly AS (
    SELECT week_start, term, count(*) AS found
    FROM (
        SELECT date_trunc('week', {_UTC_DAY_EXPR})::DATE AS week_start, unnest({WORDS_EXPR}) AS term
        FROM newswire WHERE published_at IS NOT NULL
    )
    GROUP BY ALL
),
grid AS (
    SELECT week_start, sum(found)::BIGINT AS week_total,
        unnest(['merger', 'election', 'profit', 'loss']) AS term
    FROM weekly GROUP BY week_start
)
SELECT week_start, term, coalesce(found, 0) AS n, week_total, n / week_total AS share
FROM grid LEFT JOIN weekly USING (week_start, term)
"""

STREAM_IDF_TABLE = f"""
WITH {STORY_COUNTS_CTE}
SELECT word, sum(n)::BIGINT AS n, count(*) AS stories,
    ln((SELECT count(DISTINCT story_id) FROM story_counts) / stories) AS idf
FROM story_counts GROUP BY word
"""

STREAM_BIGRAM_GRAPH = BIGRAM_GRAPH
