SELECT
    page_id,
    CASE
        WHEN regexp_full_match(coalesce(response_json, ''), '[\pZ\t-\r\x85]*') THEN 'missing'
        WHEN NOT json_valid(response_json) THEN 'not_json'
        WHEN json_type(response_json, '$.value') IS DISTINCT FROM 'ARRAY' THEN 'no_records'
    END AS problem
FROM registry_pages
WHERE problem IS NOT NULL
