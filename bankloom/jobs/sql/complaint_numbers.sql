-- Each numeric complaint cell that holds more than a null token, and its value if it is readable.
WITH cells AS (
    SELECT
        line_id, column_name, raw_value,
        regexp_replace(raw_value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS cell
    FROM complaints
    UNPIVOT (raw_value FOR column_name IN (
        ano, indice, qtd_procedentes, qtd_outras, qtd_nao_reguladas, qtd_total,
        clientes_total, clientes_ccs, clientes_scr
    ))
)
SELECT
    * EXCLUDE (cell),
    nullif(CASE WHEN column_name IN ('indice', 'clientes_ccs', 'clientes_scr')
        THEN replace(regexp_extract(replace(cell, '.', ''), '^-?[0-9]+(,[0-9]+)?$'), ',', '.')
        ELSE regexp_extract(replace(cell, '.', ''), '^-?[0-9]{1,15}$')
    END, '')::DOUBLE AS number
FROM cells
WHERE cell NOT IN ('', '-')
