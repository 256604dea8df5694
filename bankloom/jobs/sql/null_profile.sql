WITH columns AS (
    SELECT 'banks' AS table_name, coalesce(list(COLUMNS(*)::VARCHAR), [])
    FROM banks
    UNION ALL BY NAME
    SELECT 'employers_by_segment' AS table_name, coalesce(list(COLUMNS(*)::VARCHAR), [])
    FROM employers_by_segment
    UNION ALL BY NAME
    SELECT 'employers_by_id' AS table_name, coalesce(list(COLUMNS(*)::VARCHAR), [])
    FROM employers_by_id
    UNION ALL BY NAME
    SELECT 'complaints' AS table_name, coalesce(list(COLUMNS(*)::VARCHAR), [])
    FROM complaints
)
SELECT
    table_name, column_name,
    len(cells) AS row_count,
    len(cells) - list_count(cells) AS null_count,
    len([cell FOR cell IN cells IF regexp_full_match(cell, '[\pZ\t-\r\x85]*')]) AS blank_count
FROM (UNPIVOT columns ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cells)
