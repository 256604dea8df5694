WITH reported AS (
    SELECT DISTINCT tipo, reporter_key, yr, qtr, dense_rank() OVER (ORDER BY period) AS issue
    FROM reporter_lines
)
SELECT
    tipo, reporter_key,
    yr AS last_yr, qtr AS last_qtr,
    lead(yr) OVER in_time AS next_yr, lead(qtr) OVER in_time AS next_qtr,
    (lead(issue) OVER in_time - issue - 1)::INT AS missed
FROM reported
WINDOW in_time AS (PARTITION BY tipo, reporter_key ORDER BY issue)
QUALIFY missed > 0
