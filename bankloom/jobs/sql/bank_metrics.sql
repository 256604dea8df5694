-- Trusted banks with each complaint metric by id, or else by group name.
SELECT
    b.*,
    coalesce(i.total_reclamacoes, g.total_reclamacoes) AS total_reclamacoes,
    coalesce(i.indice_medio, g.indice_medio) AS indice_medio,
    coalesce(i.trimestres_com_reclamacao, g.trimestres_com_reclamacao) AS trimestres_com_reclamacao
FROM keyed_banks b
LEFT JOIN totals_by_institution i ON i.cnpj = b.cnpj
LEFT JOIN totals_by_group g ON g.group_name = b.name_key
