SELECT
    group_name,
    sum(plain_total) AS total_reclamacoes,
    avg(index_value) AS indice_medio,
    count(trimestre) AS trimestres_com_reclamacao
FROM parsed_complaints
WHERE tipo = 'Conglomerado'
GROUP BY ALL
