WITH centred AS (
    SELECT
        line_id, yr, qtr, categoria,
        index_value AS indice,
        median(index_value) OVER (PARTITION BY yr, qtr, categoria) AS peer_median
    FROM parsed_complaints
    WHERE is_dated AND index_value IS NOT NULL
)
SELECT *, median(abs(indice - peer_median)) OVER (PARTITION BY yr, qtr, categoria) AS peer_mad
FROM centred
QUALIFY peer_mad > 0 AND abs(indice - peer_median) > 10 * peer_mad
