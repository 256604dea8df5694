WITH cells AS (
    SELECT
        file_id,
        generate_subscripts(string_split(lines[1], ';'), 1)::INT AS column_no,
        unnest(string_split(lines[1], ';')) AS cell
    FROM file_texts
    WHERE feed IN ('complaints', 'complaints_old') AND NOT contains(file_name, 'nao_ha_dados')
)
SELECT
    file_id, column_no,
    replace(cell, chr(150), '-') AS column_name,
    column_name <> cell AS was_repaired
FROM cells
WHERE cell <> '' AND NOT starts_with(cell, 'Unnamed') AND NOT regexp_full_match(cell, '_c[0-9]+')
