WITH b AS (
    SELECT line_id, nome, folded FROM banks JOIN folded_names USING (nome)
), misses AS (
    SELECT line_id, folded
    FROM employers_by_segment
    JOIN folded_names USING (nome)
    WHERE folded NOT IN (SELECT folded FROM b)
), nearest AS (
    SELECT
        misses.line_id, b.line_id AS bank_line_id, b.nome AS bank_nome,
        levenshtein(misses.folded, b.folded)::INT AS distance
    FROM misses
    JOIN b ON length(b.folded) BETWEEN length(misses.folded) - 2 AND length(misses.folded) + 2
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY misses.line_id ORDER BY distance, b.line_id DESC) = 1
)
SELECT line_id, bank_line_id, bank_nome, distance FROM misses LEFT JOIN nearest USING (line_id)
