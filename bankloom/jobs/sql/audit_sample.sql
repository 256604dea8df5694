SELECT
    line_id, source_file, tipo, cnpj_if, instituicao_financeira, indice, qtd_total,
    count(*) OVER stratum AS stratum_rows
FROM complaints
WINDOW stratum AS (PARTITION BY source_file, tipo)
QUALIFY row_number() OVER (stratum ORDER BY sha256(line_id::VARCHAR)) <= 20
