"""DuckDB reference queries for the jobs in ``frequency``."""

from lexmill.plans.shared_sql import BOOK_COUNTS_CTE, TOKENS_CTE

WORD_FREQUENCIES = f"""
WITH {TOKENS_CTE}
SELECT word, count(*) AS n, row_number() OVER (ORDER BY n DESC, word) AS place, n > 600 AS frequent
FROM content GROUP BY word
"""

SHELF_TOP_WORDS = f"""
WITH {TOKENS_CTE}
SELECT shelf, word, count(*) AS n, (rank() OVER (PARTITION BY shelf ORDER BY n DESC))::INT AS rank
FROM content JOIN book_catalog USING (book_id) WHERE shelf IS NOT NULL
GROUP BY shelf, word QUALIFY rank <= 20
"""

WORD_CLOUD_WEIGHTS = f"""
SELECT word, n, n / max(n) OVER () AS weight FROM ({WORD_FREQUENCIES}) WHERE place <= 100
"""

COMPARE_SHELF_FREQUENCIES = f"""
WITH {TOKENS_CTE},
counts AS (
    SELECT shelf, nullif(regexp_extract(word, '[a-z'']+'), '') AS cut, count(*) AS n
    FROM content JOIN book_catalog USING (book_id) WHERE shelf IS NOT NULL GROUP BY ALL
),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY shelf) AS proportion FROM counts),
grid AS (
    SELECT cut, unnest((SELECT list(DISTINCT shelf) FROM counts WHERE shelf <> 'Manners')) AS shelf
    FROM (SELECT DISTINCT cut FROM counts)
)
SELECT grid.shelf, grid.cut AS word, own.proportion, base.proportion AS baseline_proportion,
    abs(own.proportion - base.proportion) AS abs_diff
FROM grid
LEFT JOIN shares own ON own.shelf = grid.shelf AND own.cut IS NOT DISTINCT FROM grid.cut
LEFT JOIN shares base ON base.shelf = 'Manners' AND base.cut IS NOT DISTINCT FROM grid.cut
"""

ZIPF_RANKS = f"""
WITH {BOOK_COUNTS_CTE}
SELECT book_id, word, n, (sum(n) OVER (PARTITION BY book_id))::BIGINT AS total, n / total AS tf,
    row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS rank
FROM book_counts
"""

ZIPF_FIT = f"""
SELECT regr_intercept(log10(tf), log10(rank)) AS intercept,
    regr_slope(log10(tf), log10(rank)) AS slope, count(*) AS n
FROM ({ZIPF_RANKS}) WHERE rank > 10 AND rank < 500
"""

# Assign bins using exact integer arithmetic, with the upper bound expressed as 9 / 10000.
TERM_FREQUENCY_HISTOGRAM = f"""
WITH frequencies AS (
    SELECT book_id, n::HUGEINT AS n, total::HUGEINT AS total, min(tf) OVER () AS least_tf,
        arg_min([n, total], tf) OVER () AS rarest
    FROM ({ZIPF_RANKS})
),
binned AS (
    SELECT book_id, least_tf, (0.0009 - least_tf) / 30 AS width,
        least(30, 1 + 30 * 10000 * (n * rarest[2] - rarest[1] * total)
            // nullif(total * (9 * rarest[2] - 10000 * rarest[1]), 0))::INT AS bin
    FROM frequencies WHERE 10000 * n <= 9 * total
)
SELECT book_id, bin, least_tf + (bin - 1) * width AS low, least_tf + bin * width AS high,
    count(*) AS n
FROM binned GROUP BY ALL
"""
