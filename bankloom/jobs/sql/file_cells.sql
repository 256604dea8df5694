-- The cells of each header (line 1) and data line of the delimited files that are not marked.
WITH numbered AS (
    SELECT
        file_id, feed, file_name,
        CASE WHEN feed = 'banks' THEN chr(9) WHEN feed LIKE 'employers%' THEN '|' ELSE ';' END
            AS sep,
        unnest(lines) AS line,
        generate_subscripts(lines, 1) AS line_no
    FROM file_texts
    WHERE feed <> 'name_map'
        AND NOT (starts_with(feed, 'complaints') AND contains(file_name, 'nao_ha_dados'))
)
SELECT
    file_id, feed, file_name, line_no, line,
    [
        nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '\"', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(
            line || sep, '("(?:\\"|[^"])*"|[^' || sep || ']*)[' || sep || ']', 1
        )
    ] AS c
FROM numbered
WHERE regexp_matches(line, '[^ \t]')
