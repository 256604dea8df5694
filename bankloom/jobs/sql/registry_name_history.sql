WITH starts AS (
    SELECT *
    FROM names_by_download
    QUALIFY nome IS DISTINCT FROM lag(nome) OVER (PARTITION BY cnpj ORDER BY base_date)
)
SELECT
    cnpj,
    (row_number() OVER in_time)::INT AS version_no,
    nome,
    base_date AS valid_from,
    lead(base_date) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY cnpj ORDER BY base_date)
