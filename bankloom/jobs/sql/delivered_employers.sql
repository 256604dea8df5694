-- The lines of both archived employer feeds.
SELECT
    file_id, line_no, feed,
    c[1] AS employer_name, c[2] AS reviews_count, c[3] AS culture_count, c[4] AS salaries_count,
    c[5] AS benefits_count, c[6] AS employer_website, c[7] AS employer_headquarters,
    c[8] AS employer_founded, c[9] AS employer_industry, c[10] AS employer_revenue, c[11] AS url,
    c[12] AS geral, c[13] AS cultura_e_valores, c[14] AS diversidade_e_inclusao,
    c[15] AS qualidade_de_vida, c[16] AS alta_lideranca, c[17] AS remuneracao_e_beneficios,
    c[18] AS oportunidades_de_carreira, c[19] AS recomendam_pct, c[20] AS perspectiva_positiva_pct,
    CASE WHEN feed = 'employers_by_segment' THEN c[21] END AS segmento,
    CASE WHEN feed = 'employers_by_id' THEN c[21] END AS cnpj,
    c[22] AS nome, c[23] AS match_percent
FROM file_cells
WHERE feed IN ('employers_by_segment', 'employers_by_id') AND line_no > 1
