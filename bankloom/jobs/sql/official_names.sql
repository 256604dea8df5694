-- Each id's latest name in the registry.
SELECT
    codigo_cnpj8 AS cnpj,
    arg_max(nome_entidade, record_id) AS nome_depara,
    max(record_id) AS record_id
FROM registry
WHERE codigo_cnpj8 <> '' AND nome_entidade <> ''
GROUP BY ALL
