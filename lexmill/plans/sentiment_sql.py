"""DuckDB SQL equivalents of the jobs in ``sentiment``."""

from lexmill.plans.shared_sql import (
    BIGRAMS_CTE,
    BINARY_LEXICON_CTE,
    SCORED_LEXICON_CTE,
    TOKENS_CTE,
    SENTIMENT_VALUE_EXPR,
    WORD_PATTERN,
    WORDS_EXPR,
)

_POLARITY_AGGREGATES = """
    count(*) FILTER (entry.sentiment = 'positive') AS positive,
    count(*) FILTER (entry.sentiment = 'negative') AS negative"""

_CHAPTER_NEGATIVITY_CTE = f"""{TOKENS_CTE}, {BINARY_LEXICON_CTE},
chapters AS (
    SELECT book_id, chapter,
        count(*) FILTER (word IN (SELECT word FROM binary_lexicon WHERE sentiment = 'negative'))
            AS negative_words,
        count(*) AS words
    FROM tokens WHERE chapter > 0 GROUP BY book_id, chapter
),
ratios AS (SELECT *, negative_words / words AS ratio FROM chapters)"""

EMOTION_WORDS = f"""
WITH {TOKENS_CTE}
SELECT book_id, word, count(*) AS n FROM tokens JOIN sentiment_lexicon USING (word)
WHERE lexicon = 'emotion' AND sentiment = 'joy' GROUP BY ALL
"""

TOP_SENTIMENT_WORDS = f"""
WITH {TOKENS_CTE}, {BINARY_LEXICON_CTE}
SELECT sentiment, word, count(*) AS n,
    (rank() OVER (PARTITION BY sentiment ORDER BY n DESC))::INT AS rank
FROM tokens JOIN binary_lexicon USING (word) GROUP BY sentiment, word QUALIFY rank <= 10
"""

WORD_SENTIMENT_MATRIX = f"""
WITH {TOKENS_CTE}, {BINARY_LEXICON_CTE}
SELECT word, {_POLARITY_AGGREGATES} FROM tokens JOIN binary_lexicon entry USING (word) GROUP BY word
"""

COMPARISON_CLOUD_WEIGHTS = f"""
WITH rates AS (
    SELECT word,
        coalesce(positive / nullif(sum(positive) OVER (), 0), 0) AS up,
        coalesce(negative / nullif(sum(negative) OVER (), 0), 0) AS down
    FROM ({WORD_SENTIMENT_MATRIX})
)
SELECT word, if(up > down, 'positive', 'negative') AS sentiment, abs(up - down) / 2 AS deviation
FROM rates ORDER BY round(deviation, 12) DESC, word LIMIT 100
"""

SENTIMENT_ARC = f"""
WITH {TOKENS_CTE}, {BINARY_LEXICON_CTE}
SELECT book_id, chunk, {_POLARITY_AGGREGATES}, positive - negative AS sentiment
FROM tokens JOIN binary_lexicon entry USING (word) GROUP BY book_id, chunk
"""

SCORED_SENTIMENT_ARC = f"""
WITH {TOKENS_CTE}, {SCORED_LEXICON_CTE}
SELECT book_id, chunk, sum(score)::BIGINT AS sentiment
FROM tokens JOIN scored_lexicon USING (word) GROUP BY book_id, chunk
"""

NEGATION_ADJUSTED_ARC = f"""
WITH {TOKENS_CTE}, {SCORED_LEXICON_CTE},
signed AS (
    SELECT *, if(lag(word) OVER line IN ('not', 'no', 'never', 'without'), -1, 1) AS sign
    FROM tokens WINDOW line AS (PARTITION BY book_id, byte_offset ORDER BY pos)
)
SELECT book_id, chunk, sum(score)::BIGINT AS sentiment, count(*) FILTER (sign < 0) AS negated,
    sum(sign * score)::BIGINT AS adjusted
FROM signed JOIN scored_lexicon USING (word) GROUP BY book_id, chunk
"""

COMPARE_LEXICONS = f"""
WITH {TOKENS_CTE}, {SCORED_LEXICON_CTE}
SELECT book_id, lexicon, chunk, {_POLARITY_AGGREGATES}, positive - negative AS sentiment
FROM tokens JOIN sentiment_lexicon entry USING (word)
WHERE lexicon IN ('binary', 'emotion') AND entry.sentiment IN ('positive', 'negative')
GROUP BY book_id, lexicon, chunk
UNION ALL
SELECT book_id, 'scored', chunk, NULL, NULL, sum(score)::BIGINT
FROM tokens JOIN scored_lexicon USING (word) GROUP BY book_id, chunk
"""

LEXICON_AGREEMENT = f"""
WITH arcs AS ({COMPARE_LEXICONS})
SELECT book_id, a.lexicon AS lexicon1, b.lexicon AS lexicon2, count(*) AS chunks,
    CASE WHEN count(DISTINCT a.sentiment) > 1 AND count(DISTINCT b.sentiment) > 1
        THEN corr(a.sentiment, b.sentiment) END AS r
FROM arcs a JOIN arcs b USING (book_id, chunk) WHERE a.lexicon < b.lexicon GROUP BY ALL
"""

MOST_NEGATIVE_CHAPTERS = f"""
WITH {_CHAPTER_NEGATIVITY_CTE}
SELECT * FROM ratios WHERE negative_words > 0 QUALIFY ratio = max(ratio) OVER (PARTITION BY book_id)
"""

CHAPTER_NEGATIVITY_BOXPLOTS = f"""
WITH {_CHAPTER_NEGATIVITY_CTE},
boxed AS (
    SELECT shelf, ratio,
        quantile_cont(ratio, 0.25) OVER shelves AS q1,
        quantile_cont(ratio, 0.5) OVER shelves AS median,
        quantile_cont(ratio, 0.75) OVER shelves AS q3,
        ratio BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM ratios JOIN book_catalog USING (book_id) WHERE shelf IS NOT NULL
    WINDOW shelves AS (PARTITION BY shelf)
)
SELECT shelf, count(*) AS chapters, min(ratio) FILTER (inside) AS low, q1, median, q3,
    max(ratio) FILTER (inside) AS high, count(*) FILTER (NOT inside) AS outliers
FROM boxed GROUP BY ALL
"""

NEGATED_WORDS = f"""
WITH {BIGRAMS_CTE}, {SCORED_LEXICON_CTE}
SELECT word1, word2, score, count(*) AS n FROM bigrams JOIN scored_lexicon ON word = word2
WHERE word1 IN ('not', 'no', 'never', 'without') GROUP BY ALL
"""

NEGATION_CONTRIBUTIONS = f"""
SELECT word2 AS word, score, n, n * score AS contribution,
    (row_number() OVER (ORDER BY abs(contribution) DESC, n DESC, word2, score))::INT AS place
FROM ({NEGATED_WORDS}) WHERE word1 = 'not' QUALIFY place <= 20
"""

WORD_LIST_COVERAGE = f"""
WITH {TOKENS_CTE},
entries AS (
    SELECT 'stop' AS kind, stop_list AS list_name, word FROM stop_words
    UNION SELECT 'lexicon', lexicon, word FROM sentiment_lexicon
),
counts AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT kind, list_name, count(word) AS entries, count(n) AS seen,
    coalesce(sum(n), 0)::BIGINT AS occurrences,
    occurrences / (SELECT sum(n) FROM counts) AS share
FROM entries LEFT JOIN counts USING (word) GROUP BY kind, list_name
"""

SENTENCE_SENTIMENT = f"""
WITH {TOKENS_CTE}, {SCORED_LEXICON_CTE},
parts AS (
    SELECT book_id, linenumber, unnest(found) AS part, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, if(regexp_matches(text, '{WORD_PATTERN}'), lower(text), '!') AS line,
            regexp_extract_all(line || ' ', '(?s){WORD_PATTERN}|.') AS found
        FROM lines
    )
),
marked AS (
    SELECT *, part IN ('!', '?')
        OR part = '.' AND lag(part, 1, '') OVER reading NOT IN ('mr', 'mrs', 'dr') AS cuts
    FROM parts WINDOW reading AS (PARTITION BY book_id ORDER BY linenumber, place)
),
words AS (
    SELECT *, count(*) FILTER (cuts) OVER (PARTITION BY book_id ORDER BY linenumber, place) AS run
    FROM marked QUALIFY regexp_matches(part, '{WORD_PATTERN}')
)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY run) AS sentence,
    min(linenumber) AS first_line, max(linenumber) AS last_line, count(*) AS words,
    coalesce(sum(score), 0)::BIGINT AS sentiment
FROM words
LEFT JOIN (SELECT word, sum(score) AS score FROM scored_lexicon GROUP BY word) ON word = part
GROUP BY book_id, run
"""

PHRASE_LEXICON_MATCHES = f"""
WITH RECURSIVE entries AS (
    SELECT lexicon, {WORDS_EXPR} AS wanted, coalesce(sum(value), 0) AS value
    FROM (SELECT lexicon, word AS text, {SENTIMENT_VALUE_EXPR} AS value FROM sentiment_lexicon)
    GROUP BY ALL HAVING len(wanted) > 0
),
places AS (
    SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS pos
    FROM (SELECT book_id, byte_offset, {WORDS_EXPR} AS words FROM book_lines)
),
longest AS (
    SELECT book_id, byte_offset, lexicon, pos, max_by(wanted, len(wanted)) AS wanted,
        row_number() OVER (PARTITION BY book_id, byte_offset, lexicon ORDER BY pos) AS step
    FROM places JOIN entries ON word = wanted[1] WHERE words[pos : pos + len(wanted) - 1] = wanted
    GROUP BY book_id, byte_offset, lexicon, pos
),
reading AS (
    SELECT *, pos + len(wanted) AS free, true AS taken FROM longest WHERE step = 1
    UNION ALL
    SELECT next.*, if(next.pos >= free, next.pos + len(next.wanted), free), next.pos >= free
    FROM reading JOIN longest AS next USING (book_id, byte_offset, lexicon)
    WHERE next.step = reading.step + 1
)
SELECT book_id, lexicon, array_to_string(wanted, ' ') AS phrase, count(*) AS n,
    sum(value)::BIGINT AS contribution
FROM reading JOIN entries USING (lexicon, wanted) WHERE taken GROUP BY ALL
"""
