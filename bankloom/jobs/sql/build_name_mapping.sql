SELECT codigo_cnpj8 AS cnpj, nome_entidade AS nome_depara
FROM read_registry_pages
WHERE codigo_cnpj8 <> '' AND nome_entidade <> ''
QUALIFY row_number() OVER (PARTITION BY codigo_cnpj8 ORDER BY page_id DESC, record_no DESC) = 1
