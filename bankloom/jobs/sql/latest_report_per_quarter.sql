SELECT
    tipo, reporter_key, yr, qtr, line_id, indice, qtd_total,
    count(*) OVER report - 1 AS superseded
FROM reporter_lines
WINDOW report AS (PARTITION BY tipo, reporter_key, yr, qtr)
QUALIFY row_number() OVER (report ORDER BY received_at DESC, line_id DESC) = 1
