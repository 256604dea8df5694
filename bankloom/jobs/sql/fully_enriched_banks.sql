SELECT nome, geral, total_reclamacoes, indice_medio
FROM bank_summary
WHERE geral IS NOT NULL AND total_reclamacoes IS NOT NULL
