SELECT line_id, source_file, qtd_total, whole_total AS staged_total, plain_total AS delivered_total
FROM parsed_complaints
WHERE contains(qtd_total, '.') AND whole_total IS DISTINCT FROM plain_total
