WITH counts AS (
    SELECT
        line_id,
        count(number) AS readable,
        min(number) AS lowest,
        sum(number) FILTER (column_name = 'qtd_total') AS total,
        sum(number) FILTER (column_name <> 'qtd_total') AS parts
    FROM complaint_numbers
    WHERE starts_with(column_name, 'qtd_')
    GROUP BY line_id
), verdicts AS (
    SELECT
        line_id, source_file,
        readable = 4 AND total <> parts AS total_mismatch,
        lowest < 0 AS negative_count,
        total IS NULL AS no_total,
        tipo IS NULL OR tipo NOT IN ('Banco/financeira', 'Conglomerado') AS unknown_tipo,
        tipo = 'Banco/financeira' AND padded_id IS NULL AS no_id,
        tipo = 'Conglomerado'
            AND regexp_full_match(coalesce(instituicao_financeira, ''), '[\pZ\t-\r\x85]*')
            AS no_name,
        is_dated IS NOT TRUE AS bad_period
    FROM parsed_complaints
    LEFT JOIN counts USING (line_id)
)
SELECT line_id, rule_name, source_file
FROM verdicts
UNPIVOT (is_broken FOR rule_name IN (
    total_mismatch, negative_count, no_total, unknown_tipo, no_id, no_name, bad_period
))
WHERE is_broken
