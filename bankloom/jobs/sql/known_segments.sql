-- Each bank's segment if it is well-formed, and whether a model may learn from it.
SELECT
    line_id,
    CASE WHEN regexp_full_match(segmento, 'S[1-5]') THEN segmento END AS known_segment,
    CASE
        WHEN known_segment IS NULL THEN 'unlabelled'
        WHEN line_id % 5 = 0 THEN 'test'
        ELSE 'train'
    END AS data_split
FROM banks
