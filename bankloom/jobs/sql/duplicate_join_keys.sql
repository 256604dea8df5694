WITH held AS (
    SELECT 'bank_id' AS key_kind, cnpj AS key_value, line_id FROM clean_banks
    UNION ALL SELECT 'bank_name', name_key, line_id FROM keyed_banks
    UNION ALL SELECT 'employer_name', name_key, line_id FROM keyed_employers
)
SELECT
    key_kind, key_value,
    count(*) AS row_count, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM held
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
