-- Counts over the layers, with the lines of the archived files standing in for the loaded tables.
WITH banks AS (
    SELECT [file_id, line_no] AS line_id, * FROM delivered_banks
), employers_by_segment AS (
    SELECT row_number() OVER () AS line_id, *
    FROM delivered_employers
    WHERE feed = 'employers_by_segment'
), complaints AS (
    SELECT 0 AS line_id, * FROM delivered_complaints
), official_names AS (
    SELECT * FROM read_mapping_files
), figures AS (
    SELECT
        'banks' AS table_name,
        count(*) AS rows,
        count(*) FILTER (contains(nome, chr(65533))) AS garbled_name,
        count(DISTINCT cnpj) AS bank_ids
    FROM clean_banks
    UNION ALL BY NAME
    SELECT
        'employers' AS table_name, employer_rows AS rows, joined_rows, matched_rows,
        (SELECT count(*) FROM unmatched_employers) AS unmatched_rows
    FROM employer_match_rate
    UNION ALL BY NAME
    SELECT
        'complaints' AS table_name,
        count(*) AS rows,
        count(*) FILTER (NOT indice_disponivel) AS index_unavailable
    FROM clean_complaints
    UNION ALL BY NAME
    SELECT 'complaints' AS table_name, * EXCLUDE (bank_ids) FROM key_coverage
    UNION ALL BY NAME
    SELECT 'delivery' AS table_name, summary_rows AS rows, with_rating, with_complaints, with_both
    FROM enrichment_coverage
)
SELECT *
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (table_name)) INTO NAME check_name VALUE check_value)
