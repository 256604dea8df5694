SELECT
    b.segmento, b.cnpj, b.nome,
    employer_name, geral, cultura_e_valores, diversidade_e_inclusao, qualidade_de_vida,
    alta_lideranca, remuneracao_e_beneficios, oportunidades_de_carreira,
    reviews_count, match_percent,
    total_reclamacoes, indice_medio, trimestres_com_reclamacao
FROM bank_metrics b
LEFT JOIN keyed_employers e USING (name_key)
