WITH spellings AS (
    SELECT 'banks' AS source_name, cnpj, nome AS spelling FROM clean_banks
    UNION ALL SELECT 'complaints', cnpj_if, instituicao_financeira FROM clean_complaints
    UNION ALL SELECT 'employers', NULL, nome FROM clean_employers
)
SELECT term, source_name, cnpj, spelling, count(*) AS row_count
FROM spellings
JOIN (VALUES ('zorvante'), ('quelmarã'), ('uldramir')) terms (term)
    ON contains(lower(spelling), term)
GROUP BY ALL
