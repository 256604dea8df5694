SELECT
    cnpj,
    coalesce(i.nome_depara, s.nome_depara) AS nome_depara,
    s.nome_depara AS previous_name,
    CASE
        WHEN s.cnpj IS NULL THEN 'inserted'
        WHEN i.cnpj IS NULL THEN 'kept'
        WHEN i.nome_depara = s.nome_depara THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM official_names s
FULL JOIN build_name_mapping i USING (cnpj)
