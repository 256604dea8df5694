WITH last_banks AS (
    SELECT
        *,
        regexp_replace(cnpj, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS id_text,
        right('00000000' || nullif(id_text, ''), 8) AS id
    FROM stage_banks
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
), last_employers AS (
    SELECT
        *,
        regexp_replace(cnpj, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS id_text,
        right('00000000' || nullif(id_text, ''), 8) AS id
    FROM stage_employers
    WHERE source_rank = 2
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
), lines AS (
    SELECT *, right('00000000' || cnpj_if, 8) AS cnpj_padronizado FROM stage_complaints
)
SELECT
    lines.*, b.nome, b.segmento,
    e.cultura_e_valores, e.geral, e.remuneracao_e_beneficios, e.reviews_count
FROM lines
LEFT JOIN last_banks b ON b.id = cnpj_padronizado
LEFT JOIN last_employers e ON e.id = cnpj_padronizado
