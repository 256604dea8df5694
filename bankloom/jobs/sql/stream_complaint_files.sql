SELECT
    file_id, file_name,
    count(*) AS row_count,
    count(*) FILTER (cnpj_if = 'NAO_SE_APLICA') AS rows_without_id,
    count(*) FILTER (indice_disponivel) AS rows_with_index,
    avg(indice) AS indice_medio
FROM clean_delivered_complaints
JOIN source_files USING (file_id)
GROUP BY file_id, file_name
