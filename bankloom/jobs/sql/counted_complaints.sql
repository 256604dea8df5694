-- The loaded complaint lines, and those of the first copy of each archived report.
SELECT * FROM complaints
UNION ALL BY NAME
SELECT *
FROM delivered_complaints
WHERE file_id IN (SELECT min(file_id) FROM source_files GROUP BY feed, file_name, file_bytes)
