WITH e AS (
    SELECT * FROM keyed_employers LEFT JOIN folded_names USING (nome)
), b AS (
    SELECT * FROM keyed_banks LEFT JOIN folded_names USING (nome)
), pairs AS (
    SELECT e.line_id, 'exact' AS kind, b.line_id AS bank_line_id, b.cnpj
    FROM e JOIN b USING (name_key)
    WHERE name_key <> ''
    UNION ALL
    SELECT e.line_id, 'folded', b.line_id, b.cnpj FROM e JOIN b USING (folded)
), best AS (
    SELECT *, count(*) OVER (PARTITION BY line_id, kind) AS found
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY kind, bank_line_id DESC) = 1
)
SELECT
    line_id, coalesce(kind, 'none') AS match_kind, coalesce(found, 0) AS candidates,
    bank_line_id, cnpj
FROM e
LEFT JOIN best USING (line_id)
