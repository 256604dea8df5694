-- The bank summary, with the lines of the archived files standing in for the loaded tables.
WITH banks AS (
    SELECT (file_id, line_no) AS line_id, * FROM delivered_banks
), employers_by_segment AS (
    SELECT * FROM delivered_employers WHERE feed = 'employers_by_segment'
), complaints AS (
    SELECT * FROM delivered_complaints
), official_names AS (
    SELECT * FROM read_mapping_files
)
SELECT * FROM bank_summary
