SELECT
    min(line_id) AS line_id,
    * EXCLUDE (line_id, source_file, received_at, unnamed_14),
    count(*) AS copies
FROM complaints
GROUP BY ALL
