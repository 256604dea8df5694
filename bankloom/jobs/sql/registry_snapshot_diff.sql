WITH steps AS (
    SELECT base_date AS later, lag(base_date) OVER (ORDER BY base_date) AS earlier
    FROM (SELECT DISTINCT base_date FROM names_by_download)
    QUALIFY earlier IS NOT NULL
), old_side AS (
    SELECT later, cnpj, nome AS old_name FROM steps JOIN names_by_download ON base_date = earlier
), new_side AS (
    SELECT later, cnpj, nome AS new_name FROM steps JOIN names_by_download ON base_date = later
)
SELECT
    later AS base_date,
    cnpj,
    CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed' ELSE 'renamed' END
        AS change_kind,
    old_name, new_name
FROM old_side
FULL JOIN new_side USING (later, cnpj)
WHERE old_name IS DISTINCT FROM new_name
