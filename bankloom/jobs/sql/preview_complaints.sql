SELECT
    (row_number() OVER (ORDER BY line_id))::INT AS row_no,
    line_id, ano, trimestre, instituicao_financeira, cnpj_if, tipo, indice
FROM clean_complaints
QUALIFY row_no <= 15
