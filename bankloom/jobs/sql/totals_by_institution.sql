SELECT
    coalesce(padded_id, 'NAO_SE_APLICA') AS cnpj,
    sum(plain_total) AS total_reclamacoes,
    avg(index_value) AS indice_medio,
    count(trimestre) AS trimestres_com_reclamacao
FROM parsed_complaints
WHERE tipo = 'Banco/financeira'
GROUP BY ALL
