"""DuckDB reference queries for the jobs in ``lookups``, using full scans instead of indexes."""

from lexmill.plans.books_sql import SEARCH_LINES, WORD_OCCURRENCES
from lexmill.plans.lookups import PATTERNS, PHRASES
from lexmill.plans.shared_sql import TOKENS_CTE

_WORD_POSITIONS_CTE = f"""{TOKENS_CTE},
running AS (
    SELECT book_id, word, linenumber, any_chapter AS chapter,
        row_number() OVER (PARTITION BY book_id ORDER BY byte_offset, pos) AS word_pos
    FROM tokens
)"""

UPDATE_BOOK_INDEXES = f"""
WITH {TOKENS_CTE}
SELECT 'words' AS kind, book_id, count(*) AS entries FROM tokens GROUP BY ALL
UNION ALL
SELECT 'trigrams', book_id, count(*) FROM book_lines WHERE text IS NOT NULL GROUP BY ALL
"""

PHRASE_CONCORDANCE = f"""
WITH {_WORD_POSITIONS_CTE},
phrases AS (SELECT phrase, split(phrase, ' ') AS wanted FROM unnest({list(PHRASES)}) t(phrase)),
surrounded AS (
    SELECT *,
        list(word) OVER (reading ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS behind,
        list(word) OVER (reading ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM running WINDOW reading AS (PARTITION BY book_id ORDER BY word_pos)
)
SELECT phrase, book_id, word_pos, linenumber,
    coalesce(array_to_string(behind, ' '), '') AS left_context,
    coalesce(array_to_string(ahead[len(wanted) + 1 : len(wanted) + 5], ' '), '') AS right_context
FROM surrounded JOIN phrases ON word = wanted[1] WHERE ahead[1 : len(wanted)] = wanted
"""

INDEXED_WORD_OCCURRENCES = WORD_OCCURRENCES

NEARBY_WORDS = f"""
WITH {_WORD_POSITIONS_CTE}
SELECT book_id, a.word_pos, a.linenumber, a.chapter, b.word_pos AS other_pos
FROM running a JOIN running b USING (book_id)
WHERE a.word = 'good' AND b.word = 'not' AND abs(a.word_pos - b.word_pos) <= 4
"""

_PATTERN_SEGMENTS_QUERY = " UNION ALL ".join(f"""
    SELECT {pattern_id} AS pattern_id, book_id, byte_offset,
        regexp_extract_all(text, '(?s:.*?)({pattern})', 0) AS reaches,
        regexp_extract_all(text, '(?s:.*?)({pattern})', 1) AS found
    FROM book_lines""" for pattern_id, pattern in enumerate(PATTERNS, start=1))

INDEXED_PATTERN_MATCHES = f"""
SELECT pattern_id, book_id, byte_offset,
    (length(array_to_string(reaches[1 : place], '')) - length(matched) + 1)::INT AS match_start,
    matched
FROM (SELECT *, unnest(found) AS matched, generate_subscripts(found, 1) AS place FROM ({_PATTERN_SEGMENTS_QUERY}))
"""

INDEXED_SEARCH_LINES = SEARCH_LINES
