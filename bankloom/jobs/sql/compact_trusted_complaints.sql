SELECT
    greatest(1, ceil(count(*) / 1000000))::BIGINT AS data_files,
    count(*) AS row_count,
    count(DISTINCT line_id) AS distinct_lines,
    count(indice) AS rows_with_index,
    avg(indice) AS indice_medio
FROM clean_complaints
