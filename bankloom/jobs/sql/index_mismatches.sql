WITH counts AS (
    SELECT
        line_id,
        max(number) FILTER (column_name = 'qtd_procedentes') AS upheld,
        max(number) FILTER (column_name = 'clientes_total') AS customers
    FROM complaint_numbers
    GROUP BY line_id
)
SELECT
    line_id, source_file,
    index_value AS indice,
    upheld * 1000000 / nullif(customers, 0) AS recomputed,
    CASE
        WHEN abs(index_value / 100 - recomputed) < 0.01 THEN 'lost_comma'
        WHEN abs(index_value + recomputed) < 0.01 THEN 'wrong_sign'
        ELSE 'unknown'
    END AS likely_cause
FROM parsed_complaints
JOIN counts USING (line_id)
WHERE abs(index_value - recomputed) >= 0.01
