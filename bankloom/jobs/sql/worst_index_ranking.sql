SELECT
    yr, qtr, categoria,
    (row_number() OVER (PARTITION BY yr, qtr, categoria ORDER BY index_value DESC, line_id))::INT
        AS place,
    line_id, instituicao_financeira,
    index_value AS indice
FROM parsed_complaints
WHERE is_dated AND index_value IS NOT NULL
QUALIFY place <= 10
