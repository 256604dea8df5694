WITH without_own_total AS (
    SELECT name_key
    FROM keyed_banks
    LEFT JOIN totals_by_institution USING (cnpj)
    WHERE total_reclamacoes IS NULL
), outcomes AS (
    SELECT
        plain_total,
        CASE tipo
            WHEN 'Banco/financeira' THEN CASE
                WHEN coalesce(padded_id, 'NAO_SE_APLICA') IN (SELECT cnpj FROM clean_banks)
                    THEN 'by_id'
                ELSE 'unknown_id' END
            WHEN 'Conglomerado' THEN CASE
                WHEN group_name IN (SELECT name_key FROM without_own_total) THEN 'by_name'
                WHEN group_name IN (SELECT name_key FROM keyed_banks) THEN 'shadowed'
                ELSE 'unknown_name' END
            ELSE 'other_tipo'
        END AS outcome
    FROM parsed_complaints
)
SELECT outcome, count(*) AS row_count, sum(plain_total) AS total_reclamacoes
FROM outcomes
GROUP BY outcome
