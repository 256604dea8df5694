SELECT
    line_id, ano, trimestre, categoria, tipo,
    coalesce(padded_id, 'NAO_SE_APLICA') AS cnpj_if,
    instituicao_financeira,
    index_value AS indice,
    qtd_procedentes, qtd_outras, qtd_nao_reguladas, qtd_total,
    clientes_total, clientes_ccs, clientes_scr,
    coalesce(index_text <> '', false) AS indice_disponivel
FROM parsed_complaints
