SELECT 'banks' AS table_name, line_id, column_name, raw_value, 'too_long' AS reason
FROM banks
UNPIVOT (raw_value FOR column_name IN (segmento, cnpj, nome))
WHERE length(raw_value) > 255
UNION ALL
SELECT
    CASE source_rank WHEN 1 THEN 'employers_by_segment' ELSE 'employers_by_id' END,
    line_id, column_name, raw_value, 'not_a_number'
FROM employer_numbers
WHERE number IS NULL
UNION ALL
SELECT 'complaints', line_id, column_name, raw_value, 'not_a_number'
FROM complaint_numbers
WHERE number IS NULL
