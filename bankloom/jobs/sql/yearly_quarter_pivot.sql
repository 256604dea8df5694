SELECT
    tipo, reporter_key, yr,
    (sum(whole_total) FILTER (qtr = 1))::BIGINT AS q1,
    (sum(whole_total) FILTER (qtr = 2))::BIGINT AS q2,
    (sum(whole_total) FILTER (qtr = 3))::BIGINT AS q3,
    (sum(whole_total) FILTER (qtr = 4))::BIGINT AS q4,
    sum(whole_total)::BIGINT AS year_total
FROM reporter_lines
GROUP BY ALL
