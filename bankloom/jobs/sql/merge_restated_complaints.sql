WITH lines AS (
    SELECT false AS is_incoming, * FROM clean_complaints
    UNION ALL BY NAME
    SELECT true AS is_incoming, * FROM clean_delivered_complaints
), flagged AS (
    SELECT
        *,
        bool_or(is_incoming) OVER (
            PARTITION BY ano, trimestre, tipo, cnpj_if,
                CASE WHEN cnpj_if = 'NAO_SE_APLICA' THEN instituicao_financeira END
        ) AS is_restated
    FROM lines
)
SELECT
    ano, trimestre,
    count(*) FILTER (NOT is_restated) AS rows_kept,
    count(*) FILTER (is_restated AND NOT is_incoming) AS rows_removed,
    count(*) FILTER (is_incoming) AS rows_added,
    avg(indice) FILTER (is_incoming OR NOT is_restated) AS indice_medio
FROM flagged
GROUP BY ano, trimestre
