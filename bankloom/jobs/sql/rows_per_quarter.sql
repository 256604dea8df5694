SELECT
    ano, trimestre,
    count(*) AS row_count,
    row_number() OVER (ORDER BY ano NULLS FIRST, trimestre NULLS FIRST) AS sort_no
FROM complaints
GROUP BY ano, trimestre
