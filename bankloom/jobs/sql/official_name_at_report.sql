SELECT line_id, padded_id AS cnpj, base_date, nome AS official_name
FROM parsed_complaints
ASOF LEFT JOIN names_by_download n ON padded_id = n.cnpj AND received_at::DATE >= n.base_date
