-- The complaint lines that have a reporter and a well-formed quarter.
SELECT *, yr * 4 + qtr AS period
FROM parsed_complaints
WHERE reporter_key IS NOT NULL AND is_dated
