WITH garbled AS (
    SELECT * FROM keyed_banks WHERE contains(nome, chr(65533))
), known AS (
    SELECT DISTINCT group_name AS name FROM parsed_complaints WHERE NOT contains(name, chr(65533))
), fits AS (
    SELECT line_id, name
    FROM garbled
    JOIN known ON length(name) = length(name_key)
        AND regexp_replace(name, '[^A-Z]', '', 'g') = regexp_replace(name_key, '[^A-Z]', '', 'g')
    WHERE list_bool_and([
        CASE WHEN name_key[i] = chr(65533) THEN unicode(name[i]) > 127
            ELSE name[i] = name_key[i] END
        FOR i IN generate_series(1, length(name))
    ])
)
SELECT
    line_id, nome,
    count(name) AS candidates,
    CASE WHEN count(name) = 1 THEN max(name) END AS proposed_name
FROM garbled
LEFT JOIN fits USING (line_id)
GROUP BY line_id, nome
