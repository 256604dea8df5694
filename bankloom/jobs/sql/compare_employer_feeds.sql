WITH s AS (
    SELECT DISTINCT ON (employer_name)
        employer_name, regexp_replace(nome, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS nome
    FROM employers_by_segment
    WHERE employer_name IS NOT NULL
    ORDER BY line_id DESC
), i AS (
    SELECT DISTINCT ON (employer_name)
        employer_name, regexp_replace(nome, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS nome
    FROM employers_by_id
    WHERE employer_name IS NOT NULL
    ORDER BY line_id DESC
)
SELECT
    employer_name, s.nome AS nome_by_segment, i.nome AS nome_by_id,
    CASE
        WHEN i.employer_name IS NULL THEN 'segment_only'
        WHEN s.employer_name IS NULL THEN 'id_only'
        WHEN s.nome IS NOT DISTINCT FROM i.nome THEN 'agree'
        ELSE 'differ'
    END AS verdict
FROM s
FULL JOIN i USING (employer_name)
