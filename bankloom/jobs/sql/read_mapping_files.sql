WITH documents AS (
    SELECT file_id, CASE WHEN json_valid(content) THEN content END AS document
    FROM file_texts
    WHERE feed = 'name_map'
), entries AS (
    SELECT
        file_id,
        unnest(json_keys(document)) AS cnpj,
        unnest(json_extract_string(document, '$.*')) AS nome_depara,
        generate_subscripts(json_keys(document), 1) AS place
    FROM documents
)
SELECT cnpj, nome_depara
FROM entries
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY file_id DESC, place DESC) = 1
