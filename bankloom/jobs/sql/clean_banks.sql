WITH padded AS (
    SELECT
        *,
        regexp_replace(cnpj, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS id,
        CASE WHEN length(id) > 8 THEN id WHEN id <> '' THEN lpad(id, 8, '0') END AS padded_id
    FROM banks
)
SELECT
    line_id,
    coalesce(segmento, 'NAO_INFORMADO') AS segmento,
    padded_id AS cnpj,
    CASE WHEN contains(nome, chr(65533)) AND nome_depara IS NOT NULL THEN nome_depara
        ELSE coalesce(nome, 'NAO_INFORMADO') END AS nome
FROM padded
LEFT JOIN official_names ON official_names.cnpj = padded_id
