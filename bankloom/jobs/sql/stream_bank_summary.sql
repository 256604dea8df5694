SELECT line_id, cnpj, nome, total_reclamacoes, indice_medio, trimestres_com_reclamacao
FROM bank_metrics
