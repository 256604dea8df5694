-- Each employer line's majority verdict, and whether a model may learn from it.
WITH votes AS (
    SELECT line_id, avg(is_match::INT) AS approval
    FROM (SELECT DISTINCT * FROM match_reviews)
    GROUP BY line_id
)
SELECT
    line_id,
    nullif(approval, 0.5) > 0.5 AS verdict,
    CASE WHEN verdict IS NULL THEN 'unlabelled' WHEN line_id % 5 = 0 THEN 'test' ELSE 'train' END
        AS data_split
FROM employers_by_segment
LEFT JOIN votes USING (line_id)
