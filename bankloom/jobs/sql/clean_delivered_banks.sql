-- The trusted form of the archived bank lists.
WITH banks AS (
    SELECT [file_id, line_no] AS line_id, * FROM delivered_banks
)
SELECT * FROM clean_banks
