WITH lines AS (
    SELECT 1 AS source_rank, * FROM employers_by_segment
    UNION ALL BY NAME
    SELECT 2 AS source_rank, * FROM employers_by_id
), texts AS (
    SELECT source_rank, line_id, nullif(nullif(COLUMNS(* EXCLUDE (source_rank, line_id)), ''), '-')
    FROM lines
), numbers AS (
    SELECT
        source_rank, line_id,
        map_from_entries(list((column_name, number))) AS n,
        bool_or(number IS NULL) AS is_rejected
    FROM employer_numbers
    GROUP BY ALL
)
SELECT
    source_rank, line_id, employer_name,
    n['reviews_count']::BIGINT AS reviews_count,
    n['culture_count']::BIGINT AS culture_count,
    n['salaries_count']::BIGINT AS salaries_count,
    n['benefits_count']::BIGINT AS benefits_count,
    employer_website, employer_headquarters,
    n['employer_founded'] AS employer_founded,
    employer_industry, employer_revenue, url,
    n['geral'] AS geral,
    n['cultura_e_valores'] AS cultura_e_valores,
    n['diversidade_e_inclusao'] AS diversidade_e_inclusao,
    n['qualidade_de_vida'] AS qualidade_de_vida,
    n['alta_lideranca'] AS alta_lideranca,
    n['remuneracao_e_beneficios'] AS remuneracao_e_beneficios,
    n['oportunidades_de_carreira'] AS oportunidades_de_carreira,
    n['recomendam_pct'] AS recomendam_pct,
    n['perspectiva_positiva_pct'] AS perspectiva_positiva_pct,
    segmento, cnpj, nome,
    n['match_percent']::BIGINT AS match_percent
FROM texts
LEFT JOIN numbers USING (source_rank, line_id)
WHERE is_rejected IS NOT TRUE
