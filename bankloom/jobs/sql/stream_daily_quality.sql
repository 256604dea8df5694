SELECT
    received_at::DATE AS received_day,
    count(*) AS row_count,
    count(*) FILTER (tipo = 'Banco/financeira' AND padded_id IS NULL) AS blank_ids,
    count(*) FILTER (coalesce(index_text, '') = '') AS blank_indexes,
    count(*) FILTER (received_at >= make_date(yr, qtr * 3 - 2, 1) + INTERVAL 6 MONTH)
        AS overdue_rows
FROM parsed_complaints
GROUP BY received_day
