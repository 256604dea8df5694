-- The name that each registry download gave each id last.
SELECT
    codigo_cnpj8 AS cnpj,
    base_date,
    arg_max(nome_entidade, record_id) AS nome
FROM registry
WHERE codigo_cnpj8 <> '' AND nome_entidade <> ''
GROUP BY ALL
