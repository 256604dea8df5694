WITH modes (pad_mode) AS (
    VALUES ('keep'), ('first'), ('last'), ('banks_only')
), ids AS (
    SELECT true AS is_bank, regexp_replace(cnpj, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS id
    FROM banks
    UNION ALL
    SELECT false, id_text FROM parsed_complaints
), padded AS (
    SELECT
        pad_mode, is_bank,
        CASE
            WHEN pad_mode = 'banks_only' AND NOT is_bank THEN id
            WHEN length(id) <= 8 THEN lpad(id, 8, '0')
            WHEN pad_mode = 'first' THEN left(id, 8)
            WHEN pad_mode = 'last' THEN right(id, 8)
            ELSE id
        END AS padded_id
    FROM ids, modes
    WHERE id <> ''
), lines AS (
    SELECT *, bool_or(is_bank) OVER (PARTITION BY pad_mode, padded_id) AS is_matched
    FROM padded
    QUALIFY NOT is_bank
)
SELECT
    pad_mode,
    count(DISTINCT padded_id) AS complaint_ids,
    count(DISTINCT padded_id) FILTER (is_matched) AS matched_ids,
    count(*) FILTER (is_matched) AS matched_rows
FROM modes
LEFT JOIN lines USING (pad_mode)
GROUP BY pad_mode
