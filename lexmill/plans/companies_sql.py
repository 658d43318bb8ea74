"""DuckDB reference queries for the jobs in ``companies``."""

from lexmill.plans.shared_sql import (
    ARTICLES_CTE,
    SCORED_LEXICON_CTE,
    STOP_WORDS_SUBQUERY,
    top_tf_idf_query,
    scored,
)

COMPANY_WORD_COUNTS = rf"""
WITH {ARTICLES_CTE}
SELECT company, word, count(*) AS n FROM article_tokens
WHERE NOT regexp_matches(word, '\p{{Nd}}') GROUP BY ALL
"""

COMPANY_CORPORA = f"""
WITH {ARTICLES_CTE},
placed AS (
    SELECT symbol, article_id, published_at, heading, text,
        row_number() OVER (PARTITION BY symbol ORDER BY published_at DESC NULLS LAST, article_id)
            AS place
    FROM articles
)
SELECT symbol, coalesce(place, 0) AS pos, company, article_id, published_at, heading, text
FROM companies LEFT JOIN placed USING (symbol)
"""

COMPANY_ARTICLE_TOKENS = f"""
WITH {ARTICLES_CTE}
SELECT symbol, article_id, pos, company, published_at, heading, word FROM article_tokens
"""

COMPANY_DISTINCTIVE_WORDS = f"""
WITH counts AS ({COMPANY_WORD_COUNTS}), {scored("counts", "company")}
{top_tf_idf_query("company", 8, f"word NOT IN {STOP_WORDS_SUBQUERY}")}
"""

SIMILAR_COMPANIES = f"""
WITH counts AS ({COMPANY_WORD_COUNTS}), {scored("counts", "company")},
vectors AS (
    SELECT company, word, tf_idf, sqrt(sum(tf_idf * tf_idf) OVER (PARTITION BY company)) AS norm
    FROM scored
),
cosines AS (
    SELECT a.company, b.company AS other, sum(a.tf_idf * b.tf_idf) / (a.norm * b.norm) AS similarity
    FROM vectors a JOIN vectors b USING (word)
    WHERE a.company <> b.company AND a.norm > 0 AND b.norm > 0
    GROUP BY a.company, b.company, a.norm, b.norm
)
SELECT * FROM cosines WHERE similarity > 0
QUALIFY rank() OVER (PARTITION BY company ORDER BY round(similarity, 12) DESC) <= 5
"""

COMPANY_SCORE_CONTRIBUTIONS = f"""
WITH {ARTICLES_CTE}, {SCORED_LEXICON_CTE}
SELECT word, sum(score)::BIGINT AS contribution FROM article_tokens JOIN scored_lexicon USING (word)
WHERE word NOT IN {STOP_WORDS_SUBQUERY} GROUP BY word
QUALIFY rank() OVER (ORDER BY abs(contribution) DESC) <= 12
"""

FINANCIAL_TOP_WORDS = f"""
WITH {ARTICLES_CTE}, counts AS (SELECT word, count(*) AS n FROM article_tokens GROUP BY word)
SELECT sentiment, word, n FROM counts JOIN sentiment_lexicon USING (word)
WHERE lexicon = 'financial' AND sentiment IS NOT NULL
QUALIFY rank() OVER (PARTITION BY sentiment ORDER BY n DESC) <= 5
"""

COMPANY_POSITIVITY = f"""
WITH {ARTICLES_CTE}
SELECT company,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'negative') AS negative,
    count(*) FILTER (sentiment = 'uncertainty') AS uncertainty,
    count(*) FILTER (sentiment = 'litigious') AS litigious,
    count(*) FILTER (sentiment = 'constraining') AS constraining,
    count(*) FILTER (sentiment = 'superfluous') AS superfluous,
    (positive - negative) / nullif(positive + negative, 0) AS score
FROM article_tokens JOIN sentiment_lexicon USING (word) WHERE lexicon = 'financial'
GROUP BY company
HAVING positive + negative + uncertainty + litigious + constraining + superfluous > 0
"""

COMPANY_SENTIMENT_SHARES = f"""
SELECT company, sentiment, n, n / sum(n) OVER (PARTITION BY company) AS share
FROM ({COMPANY_POSITIVITY})
UNPIVOT (n FOR sentiment IN (positive, negative, uncertainty, litigious, constraining, superfluous))
"""
