-- The lines of the archived quarterly reports.
SELECT
    file_id, line_no, file_name,
    c[1] AS ano, c[2] AS trimestre, c[3] AS categoria, c[4] AS tipo, c[5] AS cnpj_if,
    c[6] AS instituicao_financeira, c[7] AS indice, c[8] AS qtd_procedentes, c[9] AS qtd_outras,
    c[10] AS qtd_nao_reguladas, c[11] AS qtd_total, c[12] AS clientes_total,
    c[13] AS clientes_ccs, c[14] AS clientes_scr
FROM file_cells
WHERE feed = 'complaints' AND line_no > 1
