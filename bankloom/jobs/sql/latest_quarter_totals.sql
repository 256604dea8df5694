-- Each reporter's total in the latest quarter, and its last total before that.
WITH totals AS (
    SELECT *, yr * 4 + qtr = max(yr * 4 + qtr) OVER () AS is_latest
    FROM quarterly_trend
    WHERE total >= 0
)
SELECT
    tipo, reporter_key,
    arg_max(total, yr * 4 + qtr) FILTER (NOT is_latest) AS last_total,
    max(total) FILTER (is_latest) AS actual_total
FROM totals
GROUP BY tipo, reporter_key
HAVING last_total IS NOT NULL
