SELECT
    file_id, feed, file_name,
    octet_length(file_bytes) AS byte_count,
    sha256(file_bytes) AS checksum,
    CASE
        WHEN contains(file_name, 'nao_ha_dados') THEN 'no_data'
        WHEN byte_count = 0 THEN 'empty'
        WHEN file_id > min(file_id) OVER (PARTITION BY feed, file_name, file_bytes) THEN 'resent'
        ELSE 'ready'
    END AS status,
    CASE WHEN feed <> 'name_map'
        THEN greatest(len([line FOR line IN lines IF regexp_matches(line, '[^ \t]')]) - 1, 0)
    END AS data_lines
FROM file_texts
