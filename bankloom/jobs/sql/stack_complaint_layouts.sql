WITH headers AS (
    SELECT file_id, [replace(name, chr(150), '-') FOR name IN c] AS h
    FROM file_cells
    WHERE line_no = 1
)
SELECT
    file_id,
    c[list_position(h, 'Ano')] AS ano,
    c[list_position(h, 'Trimestre')] AS trimestre,
    c[list_position(h, 'Categoria')] AS categoria,
    c[list_position(h, 'Tipo')] AS tipo,
    c[list_position(h, 'CNPJ IF')] AS cnpj_if,
    c[list_position(h, 'Instituição financeira')] AS instituicao_financeira,
    c[list_position(h, 'Índice')] AS indice,
    c[list_position(h, 'Quantidade de reclamações reguladas procedentes')] AS qtd_procedentes,
    c[list_position(h, 'Quantidade de reclamações reguladas - outras')] AS qtd_outras,
    c[list_position(h, 'Quantidade de reclamações não reguladas')] AS qtd_nao_reguladas,
    c[list_position(h, 'Quantidade total de reclamações')] AS qtd_total,
    c[list_position(h, 'Quantidade total de clientes - CCS e SCR')] AS clientes_total,
    c[list_position(h, 'Quantidade de clientes - CCS')] AS clientes_ccs,
    c[list_position(h, 'Quantidade de clientes - SCR')] AS clientes_scr
FROM file_cells
LEFT JOIN headers USING (file_id)
WHERE feed IN ('complaints', 'complaints_old') AND line_no > 1
