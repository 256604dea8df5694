SELECT
    (3 - grouping(segmento) - grouping(ano) - grouping(trimestre))::INT AS depth,
    segmento, ano, trimestre,
    count(*) AS row_count,
    count(DISTINCT cnpj_padronizado) AS institutions,
    sum(qtd_total)::BIGINT AS total_reclamacoes,
    avg(indice) AS indice_medio
FROM complaint_fact
GROUP BY ROLLUP (segmento, ano, trimestre)
HAVING count(*) > 0
