SELECT
    (SELECT count(*) FROM banks) AS bank_rows,
    count(*) AS summary_rows,
    count(geral) AS with_rating,
    count(total_reclamacoes) AS with_complaints,
    count(geral) FILTER (total_reclamacoes IS NOT NULL) AS with_both
FROM bank_summary
