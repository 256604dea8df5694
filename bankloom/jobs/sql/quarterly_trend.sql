WITH totals AS (
    SELECT tipo, reporter_key, yr, qtr, period, sum(whole_total)::BIGINT AS total
    FROM reporter_lines
    GROUP BY ALL
)
SELECT
    tipo, reporter_key, t.yr, t.qtr, t.total,
    max(past.total) FILTER (past.period = t.period - 1) AS previous_total,
    t.total - previous_total AS difference,
    sum(past.total)::BIGINT AS trailing_total
FROM totals t
JOIN totals past USING (tipo, reporter_key)
WHERE past.period BETWEEN t.period - 3 AND t.period
GROUP BY tipo, reporter_key, t.yr, t.qtr, t.total
