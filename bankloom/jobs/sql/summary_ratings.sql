-- The bank summary with its ratings and review count read as numbers.
WITH stripped AS (
    SELECT
        segmento, total_reclamacoes, indice_medio,
        regexp_replace(
            COLUMNS('geral|cultura|diversidade|qualidade|alta|remuneracao|oportunidades|reviews'),
            '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        )
    FROM bank_summary
)
SELECT
    segmento, total_reclamacoes, indice_medio,
    nullif(regexp_extract(replace(reviews_count, '.', ''), '^[0-9]{1,15}$'), '')::BIGINT AS reviews,
    nullif(regexp_extract(
        COLUMNS('geral|cultura|diversidade|qualidade|alta|remuneracao|oportunidades'),
        '^-?[0-9]+(\.[0-9]+)?$'
    ), '')::DOUBLE
FROM stripped
