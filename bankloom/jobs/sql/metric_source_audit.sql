SELECT
    b.line_id, b.cnpj,
    CASE WHEN i.total_reclamacoes IS NOT NULL THEN 'id'
        WHEN g.total_reclamacoes IS NOT NULL THEN 'name' ELSE 'none' END AS total_source,
    CASE WHEN i.indice_medio IS NOT NULL THEN 'id'
        WHEN g.indice_medio IS NOT NULL THEN 'name' ELSE 'none' END AS index_source,
    CASE WHEN i.trimestres_com_reclamacao IS NOT NULL THEN 'id'
        WHEN g.trimestres_com_reclamacao IS NOT NULL THEN 'name' ELSE 'none' END AS quarters_source,
    i.total_reclamacoes AS total_by_id,
    g.total_reclamacoes AS total_by_name
FROM keyed_banks b
LEFT JOIN totals_by_institution i ON i.cnpj = b.cnpj
LEFT JOIN totals_by_group g ON g.group_name = b.name_key
