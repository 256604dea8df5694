SELECT
    segmento,
    count(*) AS row_count,
    sum(geral * reviews) / nullif(sum(reviews) FILTER (geral IS NOT NULL), 0) AS weighted_rating,
    sum(total_reclamacoes) AS total_reclamacoes,
    sum(total_reclamacoes) / nullif(sum(sum(total_reclamacoes)) OVER (), 0) AS complaint_share,
    median(indice_medio) AS median_index
FROM summary_ratings
GROUP BY segmento
