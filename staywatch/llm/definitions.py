"""Reference SQL queries that define the expected output of three jobs, in the DuckDB dialect.

They are written for clarity, not speed, and share no code with the jobs.
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS row_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents
    )
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (
        SELECT * EXCLUDE (words), len(words) AS size, unnest(words) AS word,
            generate_subscripts(words, 1) AS start
        FROM texts
    )
), wanted AS (
    SELECT id AS item_id, len(words) AS width, words AS run
    FROM ahead WHERE is_item AND len(words) = least(size, 13)
), runs AS (
    SELECT id, start, words[:width] AS run
    FROM ahead, (SELECT DISTINCT width FROM wanted) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
        FROM runs JOIN wanted USING (run)
    ) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(list_count(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""

_LINKED_DOCUMENTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), runs AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM (
        SELECT doc_id, len(words) AS size, unnest(words) AS word,
            generate_subscripts(words, 1) AS start
        FROM texts
    )
), sets AS (
    SELECT doc_id, list(DISTINCT run) AS shingles
    FROM runs WHERE start <= greatest(size - 4, 1) GROUP BY doc_id
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, one) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one)
), grouped AS (
    SELECT doc_id, coalesce(len(shingles), 0) AS n_shingles, component_id
    FROM (SELECT doc_id, min(one) AS component_id FROM reached GROUP BY doc_id)
    LEFT JOIN sets USING (doc_id)
)"""

NEAR_DUPLICATE_GROUPS = f"""{_LINKED_DOCUMENTS}
SELECT * FROM grouped
"""

NEAR_DUPLICATE_LINKS = f"""{_LINKED_DOCUMENTS}
SELECT grouped.*, coalesce(n_links, 0) AS n_links
FROM grouped LEFT JOIN (
    SELECT one, count(*) AS n_links FROM links WHERE one <> other GROUP BY one
) ON doc_id = one
"""
