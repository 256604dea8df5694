-- The complaint facts, with the lines of the archived files standing in for the loaded tables.
WITH banks AS (
    SELECT [file_id, line_no] AS line_id, segmento, cnpj, nome FROM delivered_banks
), employers AS (
    SELECT [file_id, line_no] AS line_id, * EXCLUDE (file_id, line_no) FROM delivered_employers
), employers_by_segment AS (
    SELECT * FROM employers WHERE feed = 'employers_by_segment'
), employers_by_id AS (
    SELECT * FROM employers WHERE feed = 'employers_by_id'
), complaints AS (
    SELECT [file_id, line_no] AS line_id, * FROM delivered_complaints
)
SELECT * EXCLUDE (line_id) FROM complaint_fact
