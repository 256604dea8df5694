-- Each numeric employer cell that holds more than a null token, and its value if it is readable.
WITH lines AS (
    SELECT 1 AS source_rank, * FROM employers_by_segment
    UNION ALL BY NAME
    SELECT 2 AS source_rank, * FROM employers_by_id
), cells AS (
    SELECT
        source_rank, line_id, column_name, raw_value,
        regexp_replace(raw_value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS cell
    FROM lines
    UNPIVOT (raw_value FOR column_name IN (
        reviews_count, culture_count, salaries_count, benefits_count, match_percent,
        employer_founded, geral, cultura_e_valores, diversidade_e_inclusao, qualidade_de_vida,
        alta_lideranca, remuneracao_e_beneficios, oportunidades_de_carreira,
        recomendam_pct, perspectiva_positiva_pct
    ))
)
SELECT
    * EXCLUDE (cell),
    nullif(CASE WHEN ends_with(column_name, '_count') OR column_name = 'match_percent'
        THEN regexp_extract(replace(cell, '.', ''), '^-?[0-9]{1,15}$')
        ELSE regexp_extract(replace(cell, ',', ''), '^-?[0-9]+(\.[0-9]+)?$')
    END, '')::DOUBLE AS number
FROM cells
WHERE cell NOT IN ('', '-')
