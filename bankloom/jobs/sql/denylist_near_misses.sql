WITH names AS (
    SELECT false AS is_denied, employer_name FROM clean_employers
    UNION ALL
    SELECT true, employer_name FROM employer_denylist
), compared AS (
    SELECT
        *,
        regexp_replace(
            translate(upper(employer_name), 'ÁÀÂÃÉÊÍÓÔÕÚÜÇ', 'AAAAEEIOOOUUC'), '[^A-Z0-9]', '', 'g'
        ) AS folded,
        min(employer_name) FILTER (is_denied) OVER (PARTITION BY folded) AS denied_name
    FROM names
)
SELECT employer_name, denied_name, count(*) AS row_count
FROM compared
WHERE NOT is_denied AND folded <> '' AND denied_name IS NOT NULL
GROUP BY ALL
