SELECT
    line_id, ano, trimestre, indice, qtd_total, cnpj_padronizado, nome, segmento,
    cultura_e_valores, geral, remuneracao_e_beneficios, reviews_count
FROM complaint_fact
