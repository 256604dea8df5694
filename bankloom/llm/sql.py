"""Reference DuckDB SQL for the job outputs, run against views named after the input tables.

The queries favour obvious correctness over performance. Some cover only the output columns that
do not depend on a model.
"""

BASE_QUALITY_METRICS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row_id, start, count(*) OVER (PARTITION BY row_id, words[start:start + 2]) AS times
    FROM (SELECT row_id, words, unnest(range(1, len(words) - 1)) AS start FROM texts)
), repeats AS (
    SELECT row_id, count(DISTINCT place) AS repeated
    FROM (SELECT row_id, unnest([start, start + 1, start + 2]) AS place
          FROM windows WHERE times > 1)
    GROUP BY row_id
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts LEFT JOIN repeats USING (row_id)
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, *,
           regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION SELECT 'item', item_id, text FROM benchmark)
), sets AS (
    SELECT row_id, kind, id,
           list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)])
               AS shingles
    FROM texts
), members AS (
    SELECT row_id, kind, id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
)
SELECT d.id AS doc_id, i.id AS item_id, count(*) AS shared_shingles, i.size AS item_shingles,
       count(*) / i.size AS containment
FROM members d JOIN members i USING (shingle)
WHERE d.kind = 'document' AND i.kind = 'item'
GROUP BY d.row_id, d.id, i.row_id, i.id, i.size
HAVING 5 * count(*) >= 4 * i.size
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), compared AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS largest,
           payload_bytes >= 1000 AND largest IS DISTINCT FROM page_id AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN largest END AS refers_to
FROM compared
"""

MATCHING_URL_RULES_SQL = """
WITH rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'),
           ('com', '/fr/'), ('com', '/de/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT *, (
    SELECT arg_max(domain || prefix, length(domain || prefix)) FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
) AS rule
FROM parts
"""
