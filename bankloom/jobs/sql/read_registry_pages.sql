WITH responses AS (
    SELECT
        page_id,
        json_extract(CASE WHEN json_valid(response_json) THEN response_json END, '$.value[*]')
            AS records
    FROM registry_pages
)
SELECT
    page_id,
    generate_subscripts(records, 1)::INT AS record_no,
    unnest(records) ->> 'codigoCNPJ8' AS codigo_cnpj8,
    unnest(records) ->> 'nomeEntidadeInteresse' AS nome_entidade
FROM responses
