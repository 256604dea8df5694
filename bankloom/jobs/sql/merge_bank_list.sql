WITH s AS (
    SELECT DISTINCT ON (cnpj) * FROM clean_banks WHERE cnpj IS NOT NULL ORDER BY line_id DESC
), i AS (
    SELECT DISTINCT ON (cnpj) *
    FROM clean_delivered_banks
    WHERE cnpj IS NOT NULL
    ORDER BY line_id DESC
)
SELECT
    cnpj,
    coalesce(i.segmento, s.segmento) AS segmento,
    coalesce(i.nome, s.nome) AS nome,
    CASE
        WHEN s.cnpj IS NULL THEN 'inserted'
        WHEN i.cnpj IS NULL THEN 'kept'
        WHEN i.segmento = s.segmento AND i.nome = s.nome THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM s
FULL JOIN i USING (cnpj)
