WITH texts AS (
    SELECT
        line_id,
        regexp_replace(cnpj_if, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS id,
        nullif(nullif(COLUMNS('trimestre|categoria|tipo|instituicao_financeira'), ''), '-')
    FROM complaints
), numbers AS (
    SELECT
        line_id,
        map_from_entries(list((column_name, number))) AS n,
        bool_or(number IS NULL) AS is_rejected
    FROM complaint_numbers
    GROUP BY ALL
)
SELECT
    line_id,
    n['ano']::BIGINT AS ano,
    trimestre, categoria, tipo,
    nullif(nullif(id, ''), '-') AS cnpj_if,
    instituicao_financeira,
    n['indice'] AS indice,
    n['qtd_procedentes']::BIGINT AS qtd_procedentes,
    n['qtd_outras']::BIGINT AS qtd_outras,
    n['qtd_nao_reguladas']::BIGINT AS qtd_nao_reguladas,
    n['qtd_total']::BIGINT AS qtd_total,
    n['clientes_total']::BIGINT AS clientes_total,
    n['clientes_ccs'] AS clientes_ccs,
    n['clientes_scr'] AS clientes_scr
FROM texts
LEFT JOIN numbers USING (line_id)
WHERE is_rejected IS NOT TRUE
