WITH names (rating) AS (
    VALUES ('geral'), ('cultura_e_valores'), ('diversidade_e_inclusao'), ('qualidade_de_vida'),
        ('alta_lideranca'), ('remuneracao_e_beneficios'), ('oportunidades_de_carreira')
), points AS (
    SELECT rating, x, indice_medio AS y
    FROM summary_ratings
    UNPIVOT (x FOR rating IN (
        geral, cultura_e_valores, diversidade_e_inclusao, qualidade_de_vida,
        alta_lideranca, remuneracao_e_beneficios, oportunidades_de_carreira
    ))
    WHERE indice_medio IS NOT NULL
)
SELECT
    rating,
    count(x) AS pairs,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS pearson,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope
FROM names
LEFT JOIN points USING (rating)
GROUP BY rating
