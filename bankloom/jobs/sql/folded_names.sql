-- Every raw or trusted bank name that is not empty once folded, with its folded form.
WITH names AS (
    SELECT nome FROM banks
    UNION SELECT nome FROM clean_banks
    UNION SELECT nome FROM employers_by_segment
)
SELECT
    nome,
    regexp_replace(
        translate(upper(replace(nome, ' - PRUDENCIAL', '')), 'ÁÀÂÃÉÊÍÓÔÕÚÜÇ', 'AAAAEEIOOOUUC'),
        '[^A-Z0-9]', '', 'g'
    ) AS folded
FROM names
WHERE folded <> ''
