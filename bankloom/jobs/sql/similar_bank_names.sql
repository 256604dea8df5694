WITH names AS (
    SELECT DISTINCT folded FROM banks JOIN folded_names USING (nome)
), grams AS (
    SELECT DISTINCT folded, unnest([folded[i:i + 2] FOR i IN range(1, length(folded) - 1)]) AS gram
    FROM names
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY folded) AS size FROM grams
)
SELECT a.folded AS name_a, b.folded AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a
JOIN sized b ON a.gram = b.gram AND a.folded < b.folded
GROUP BY a.folded, b.folded, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
