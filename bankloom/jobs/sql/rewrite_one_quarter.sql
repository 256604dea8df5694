WITH dated AS (
    SELECT * REPLACE (coalesce(yr, 0) AS yr, coalesce(qtr, 0) AS qtr) FROM parsed_complaints
), flagged AS (
    SELECT *, yr * 10 + qtr = max(yr * 10 + qtr) OVER () AS rewritten FROM dated
)
SELECT yr, qtr, count(*) AS row_count, max(line_id) AS max_line_id, rewritten
FROM flagged
WHERE NOT rewritten OR line_id IN (SELECT line_id FROM dedupe_complaints)
GROUP BY ALL
