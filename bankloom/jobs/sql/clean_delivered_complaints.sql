-- The trusted form of the archived quarterly reports.
WITH complaints AS (
    SELECT [file_id, line_no] AS line_id, * FROM delivered_complaints
)
SELECT line_id[1] AS file_id, * EXCLUDE (line_id) FROM clean_complaints
