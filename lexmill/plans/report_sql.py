"""DuckDB SQL equivalents of the summaries returned by the jobs in ``report``."""

from lexmill.plans.companies_sql import COMPANY_DISTINCTIVE_WORDS, COMPANY_POSITIVITY
from lexmill.plans.shared_sql import (
    ARTICLES_CTE,
    BINARY_LEXICON_CTE,
    BOOK_COUNTS_CTE,
    scored,
)

LIBRARY_REPORT = f"""
WITH {BOOK_COUNTS_CTE}, {BINARY_LEXICON_CTE}, {scored("book_counts", "book_id")},
books AS (SELECT book_id, count(*) AS lines, max(chapter) AS chapters FROM lines GROUP BY book_id)
SELECT *,
    (SELECT count(*) FROM tokens WHERE book_id = books.book_id) AS words,
    (SELECT count(*) FROM content WHERE book_id = books.book_id) AS content_words,
    (
        SELECT count(*) FILTER (sentiment = 'positive') - count(*) FILTER (sentiment = 'negative')
        FROM tokens JOIN binary_lexicon USING (word) WHERE book_id = books.book_id
    ) AS sentiment,
    (
        SELECT word FROM scored WHERE book_id = books.book_id
        ORDER BY round(tf_idf, 12) DESC, word LIMIT 1
    ) AS top_word
FROM books
"""

COMPANY_NEWS_REPORT = f"""
WITH {ARTICLES_CTE}
SELECT company,
    (SELECT count(*) FROM articles WHERE company = listed.company) AS articles,
    (SELECT count(*) FROM article_tokens WHERE company = listed.company) AS words,
    score,
    if(score IS NULL, NULL, row_number() OVER (ORDER BY score DESC NULLS LAST, company))::INT
        AS place,
    top_word
FROM (SELECT DISTINCT company FROM companies) AS listed
LEFT JOIN ({COMPANY_POSITIVITY}) USING (company)
LEFT JOIN (
    SELECT company, min(word) AS top_word
    FROM ({COMPANY_DISTINCTIVE_WORDS}) WHERE rank = 1 GROUP BY company
) USING (company)
"""
