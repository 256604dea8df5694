SELECT
    count(DISTINCT e.line_id) AS employer_rows,
    count(*) AS joined_rows,
    count(b.line_id) AS matched_rows,
    count(b.line_id) / nullif(count(*), 0) AS match_rate
FROM keyed_employers e
LEFT JOIN keyed_banks b USING (name_key)
