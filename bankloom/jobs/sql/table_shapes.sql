WITH shapes (table_name, row_count, names) AS (
    SELECT 'banks', (SELECT count(*) FROM banks), list(column_name)
    FROM (DESCRIBE banks)
    UNION ALL
    SELECT 'employers_by_segment', (SELECT count(*) FROM employers_by_segment), list(column_name)
    FROM (DESCRIBE employers_by_segment)
    UNION ALL
    SELECT 'employers_by_id', (SELECT count(*) FROM employers_by_id), list(column_name)
    FROM (DESCRIBE employers_by_id)
    UNION ALL
    SELECT 'complaints', (SELECT count(*) FROM complaints), list(column_name)
    FROM (DESCRIBE complaints)
    UNION ALL
    SELECT 'registry', (SELECT count(*) FROM registry), list(column_name)
    FROM (DESCRIBE registry)
)
SELECT
    table_name, row_count,
    len(names)::INT AS column_count,
    array_to_string(names, ',') AS column_names
FROM shapes
