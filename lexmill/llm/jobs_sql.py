"""DuckDB reference queries for the job output columns that depend only on the input data."""


def _lower(text: str) -> str:
    letters = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
    return f"translate(coalesce({text}, ''), {letters})"


_PLAIN_WORDS = (
    rf"regexp_extract_all({_lower('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORD = r"'[^\x20\x09-\x0D]+'"

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_PLAIN_WORDS} AS words FROM benchmark),
texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[i:i + 9], ' ') AS phrase
    FROM items, range(1, greatest(len(words) - 8, 2)) AS starts(i) WHERE len(words) > 0
), phrases AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
          FROM phrases JOIN windows USING (width, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

WORD_COUNT_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
           unnest(regexp_extract_all({_lower('text')}, {_WORD}) || ['']) AS token
    FROM documents
), counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

QUALITY_METRICS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, {_WORD}) AS words,
           [line FOR line IN split(content, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([array_to_string(words[i:i + 4], ' ')
                   FOR i IN range(1, len(words) - 3)]) AS phrase
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(5) AS t(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

SITE_RULE_MATCHES = f"""
WITH rules(site, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), parts AS (
    SELECT page_id, regexp_extract(url, '://([^/?#]*)', 1) AS given, {_lower('given')} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

ARCHIVE_RECORDS = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisit, 'revisit', 'response') AS record_type, if(revisit, original, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
           strlen(payload) >= 1000 AND page_id < original AS revisit
    FROM pages
)
"""

CONVERSATION_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS learned
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256,
       length(learned) AS loss_chars, sha256(learned) AS loss_sha256
FROM joined
"""

HARD_NEGATIVE_TRIPLES = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS alike,
           list_inner_product(a.v, b.v)::BIGINT AS score
    FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id WHERE a.vec_id % 50 = 0
), positives AS (
    FROM scores WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id, (row_number() OVER best_first)::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
WINDOW best_first AS (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)
QUALIFY rank <= 3
"""

BENCHMARK_SEARCH_RESULTS = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_PLAIN_WORDS}) AS term FROM documents) GROUP BY ALL
), lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
totals AS (SELECT count(*) AS all_documents, sum(n) AS all_terms FROM lengths),
normalisers AS (SELECT doc_id, 10 + 90 * n * all_documents // all_terms AS m FROM lengths, totals),
weights AS (
    SELECT term, floor(1000 * ln((2 * all_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, totals GROUP BY term, all_documents
), scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, unnest(list_distinct({_PLAIN_WORDS})) AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN normalisers USING (doc_id)
    GROUP BY ALL HAVING score > 0
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10
"""

SHINGLE_LINKS = f"""
WITH spelled AS (
    SELECT doc_id, regexp_extract_all({_lower("text")}, {_WORD}) AS words FROM documents
),
held AS (
    SELECT DISTINCT doc_id,
        unnest([hash(words[i : i + 4]) FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM spelled
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM held),
links AS (
    SELECT a.doc_id FROM sized a JOIN sized b USING (shingle)
    WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)
)
SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id
"""
