"""Shared expressions and common table expressions (CTEs) for the DuckDB queries."""

WORD_PATTERN = r"(?:\p{L}(?:[''’.]\p{L})+|\p{N}(?:[.,]\p{N})+|[\p{L}\p{M}\p{N}_])+"
WORDS_EXPR = f"regexp_extract_all(lower(text), '{WORD_PATTERN}')"
TERMS_EXPR = rf"regexp_extract_all(lower(text), '{WORD_PATTERN}|[\p{{P}}\p{{S}}]')"
STOP_WORDS_SUBQUERY = "(SELECT word FROM stop_words WHERE word IS NOT NULL)"

LINES_CTE = r"""
lines AS (
    SELECT *,
        row_number() OVER reading AS linenumber,
        linenumber // 10 AS section,
        linenumber // 80 AS chunk,
        count(*) FILTER (regexp_matches(text, '(?i)^chapter [\p{Nd}ivxlc]')) OVER reading
            AS chapter,
        count(*) FILTER (regexp_matches(text, '(?i)^chapter ')) OVER reading AS any_chapter
    FROM book_lines
    WINDOW reading AS (PARTITION BY book_id ORDER BY byte_offset)
)"""

TOKENS_CTE = f"""{LINES_CTE},
tokens AS (
    SELECT * EXCLUDE (text, words), unnest(words) AS word, generate_subscripts(words, 1)::INT AS pos
    FROM (SELECT *, {WORDS_EXPR} AS words FROM lines)
),
content AS (SELECT * FROM tokens WHERE word NOT IN {STOP_WORDS_SUBQUERY})"""

BOOK_COUNTS_CTE = f"""{TOKENS_CTE},
book_counts AS (SELECT book_id, word, count(*) AS n FROM tokens GROUP BY ALL)"""

CHAPTER_COUNTS_CTE = f"""{TOKENS_CTE},
chapter_counts AS (
    SELECT book_id, any_chapter AS chapter, word, count(*) AS n
    FROM content WHERE any_chapter > 0 GROUP BY book_id, any_chapter, word
)"""

BIGRAMS_CTE = f"""{TOKENS_CTE},
bigrams AS (
    SELECT book_id, word AS word1, lead(word) OVER line AS word2, lead(word, 2) OVER line AS word3
    FROM tokens
    WINDOW line AS (PARTITION BY book_id, byte_offset ORDER BY pos)
    QUALIFY word2 IS NOT NULL
),
content_bigrams AS (
    SELECT * FROM bigrams WHERE word1 NOT IN {STOP_WORDS_SUBQUERY} AND word2 NOT IN {STOP_WORDS_SUBQUERY}
)"""

BINARY_LEXICON_CTE = """
binary_lexicon AS (
    SELECT word, sentiment FROM sentiment_lexicon
    WHERE lexicon = 'binary' AND sentiment IN ('positive', 'negative')
)"""

SCORED_LEXICON_CTE = """
scored_lexicon AS (
    SELECT word, score FROM sentiment_lexicon WHERE lexicon = 'scored' AND score IS NOT NULL
)"""

SENTIMENT_VALUE_EXPR = """
if(lexicon = 'scored', score, CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 END)"""

ARTICLES_CTE = f"""
articles AS (
    SELECT * FROM company_articles JOIN companies ON feed_key = 'MKT:' || symbol
    QUALIFY row_number() OVER (PARTITION BY feed_key, article_id ORDER BY fetched_at DESC) = 1
),
article_tokens AS (
    SELECT * EXCLUDE (text, words), unnest(words) AS word, generate_subscripts(words, 1)::INT AS pos
    FROM (SELECT *, {WORDS_EXPR} AS words FROM articles)
)"""

STORY_COUNTS_CTE = f"""
story_counts AS (
    SELECT story_id, word, count(*) AS n
    FROM (SELECT story_id, unnest({WORDS_EXPR}) AS word FROM newswire)
    WHERE word NOT IN {STOP_WORDS_SUBQUERY} GROUP BY ALL
)"""

ARCHIVE_COUNTS_CTE = """
archive_counts AS (
    SELECT doc_id, term AS word, sum(n)::BIGINT AS n
    FROM news_cells JOIN news_terms USING (term_id) WHERE news_cells.n > 0 GROUP BY ALL
)"""


def scored(counts_table: str, document_key: str, term_column: str = "word") -> str:
    """Build the ``scored`` CTE, which adds tf, idf and tf-idf to ``counts_table``."""
    return f"""
factors AS (
    SELECT *,
        n / sum(n) OVER (PARTITION BY {document_key}) AS tf,
        ln((SELECT count(DISTINCT {document_key}) FROM {counts_table})
            / count(*) OVER (PARTITION BY {term_column})) AS idf
    FROM {counts_table}
),
scored AS (SELECT *, tf * idf AS tf_idf FROM factors)"""


def top_tf_idf_query(document_key: str, k: int, predicate: str = "true") -> str:
    """Build a query for each document's top ``k`` rows of ``scored`` that match ``predicate``."""
    return f"""
SELECT {document_key}, word, n, tf_idf,
    (rank() OVER (PARTITION BY {document_key} ORDER BY round(tf_idf, 12) DESC))::INT AS rank
FROM scored WHERE {predicate} QUALIFY rank <= {k}"""
