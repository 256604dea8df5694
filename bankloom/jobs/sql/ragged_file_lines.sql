SELECT
    file_id, d.feed, d.file_name,
    d.line_no AS line_id,
    len(h.c)::INT AS header_cells,
    len(d.c)::INT AS line_cells,
    d.line
FROM file_cells d
JOIN file_cells h USING (file_id)
WHERE h.line_no = 1 AND header_cells <> line_cells
