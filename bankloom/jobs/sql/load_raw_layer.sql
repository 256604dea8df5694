WITH columns AS (
    SELECT 'banks' AS table_name, coalesce(list(COLUMNS(* EXCLUDE (file_id))), [])
    FROM read_bank_files
    UNION ALL BY NAME
    SELECT 'employers' AS table_name, coalesce(list(COLUMNS(* EXCLUDE (file_id, feed, cnpj))), [])
    FROM read_employer_files
    WHERE feed = 'employers_by_segment'
    UNION ALL BY NAME
    SELECT 'complaints' AS table_name, coalesce(list(COLUMNS(* EXCLUDE (file_id))), [])
    FROM read_complaint_files
    UNION ALL BY NAME
    SELECT 'name_map' AS table_name, coalesce(list(COLUMNS(*)), [])
    FROM read_mapping_files
)
SELECT
    table_name, column_name,
    len(cells) AS row_count,
    len(cells) - list_count(cells) AS null_count,
    coalesce(list_sum([length(cell) FOR cell IN cells]), 0)::BIGINT AS char_count
FROM (UNPIVOT columns ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cells)
