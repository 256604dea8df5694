SELECT line_id, nullif(nullif(COLUMNS(['segmento', 'cnpj', 'nome']), ''), '-')
FROM banks
WHERE coalesce(greatest(length(segmento), length(cnpj), length(nome)), 0) <= 255
