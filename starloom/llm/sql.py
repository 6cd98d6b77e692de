"""DuckDB reference SQL for testing the exact (non-approximate) parts of the corpus queries."""

_LOWER_CASE_TEXTS = """
SELECT doc_id, translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
FROM documents
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ({_LOWER_CASE_TEXTS})
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[n:n + 3], ' ')
            FOR n IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON reached = links.doc_id
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""

SOFTWARE_LICENSE_NAMES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM ({_LOWER_CASE_TEXTS})
), numbered AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM split
), places AS (
    SELECT doc_id, start, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER reading = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER reading = 'public'
            AND lead(word, 2) OVER reading = 'license' THEN 'gpl'
    END AS label
    FROM numbered WINDOW reading AS (PARTITION BY doc_id ORDER BY start)
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
    min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
"""

UNIGRAM_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::varchar) % 7 = 2 AS held_out,
        unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['the end']) AS token
    FROM ({_LOWER_CASE_TEXTS})
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::bigint AS train_tokens, count(*) + 1 AS outcomes FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + outcomes))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""
