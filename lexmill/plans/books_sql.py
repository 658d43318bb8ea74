"""DuckDB reference queries for the jobs in ``books``."""

from lexmill.plans.shared_sql import CHAPTER_COUNTS_CTE, LINES_CTE, TOKENS_CTE

SPLIT_DOCUMENT_LINES = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(pieces) AS text, generate_subscripts(pieces, 1) AS doc_line
    FROM (SELECT doc_id, source, regexp_split_to_array(text, '\r?\n') AS pieces FROM documents)
)
SELECT doc_id, doc_line, source,
    row_number() OVER (PARTITION BY source ORDER BY doc_id, doc_line) AS source_line, text
FROM lines
"""

SELECT_WORKS = """
SELECT book_id, byte_offset, text, title, author
FROM book_lines JOIN book_catalog USING (book_id)
WHERE lang = 'en' AND rights = 'public' AND shelf IN ('Voyages', 'Science')
"""

ANNOTATE_LINES = f"""
WITH {LINES_CTE}
SELECT book_id, byte_offset, linenumber, chapter, section, chunk FROM lines
"""

BOOK_TOKENS = f"""
WITH {TOKENS_CTE}
SELECT book_id, linenumber, pos, chapter, word FROM content
"""

SEARCH_LINES = """
SELECT book_id, byte_offset, author, text
FROM book_lines LEFT JOIN book_catalog USING (book_id) WHERE contains(text, 'eq.')
"""

CHAPTER_WORD_COUNTS = f"""
WITH {CHAPTER_COUNTS_CTE}
SELECT book_id, chapter, word, title || '_' || chapter AS document, n
FROM chapter_counts LEFT JOIN book_catalog USING (book_id)
"""

CHAPTER_DOCUMENT_SIZES = f"""
WITH {CHAPTER_COUNTS_CTE}
SELECT title || '_' || chapter AS document, title, chapter,
    count(DISTINCT book_id) AS books, sum(n)::BIGINT AS words
FROM chapter_counts JOIN book_catalog USING (book_id) WHERE title IS NOT NULL GROUP BY ALL
"""

COLLAPSE_CHAPTER_TEXT = f"""
WITH {TOKENS_CTE}
SELECT book_id, any_chapter AS chapter, count(*) AS words,
    string_agg(regexp_replace(word, '''', ''), ' ' ORDER BY byte_offset, pos) AS text
FROM content WHERE any_chapter > 0 GROUP BY book_id, any_chapter
"""

CHAPTER_PASSAGES = f"""
WITH {TOKENS_CTE}
SELECT book_id, any_chapter AS chapter, min(byte_offset) AS start, count(*) AS words,
    string_agg(regexp_replace(word, '''', ''), ' ' ORDER BY byte_offset, pos) AS text
FROM content WHERE any_chapter > 0 GROUP BY book_id, any_chapter, floor(byte_offset / 65536)
"""

WORD_OCCURRENCES = f"""
WITH {CHAPTER_COUNTS_CTE}
SELECT book_id, chapter, title, word, n
FROM chapter_counts LEFT JOIN book_catalog USING (book_id) WHERE word = 'carriage'
"""
