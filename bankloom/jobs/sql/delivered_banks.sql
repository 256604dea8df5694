-- The lines of the archived bank lists.
SELECT file_id, line_no, c[1] AS segmento, c[2] AS cnpj, c[3] AS nome
FROM file_cells
WHERE feed = 'banks' AND line_no > 1
