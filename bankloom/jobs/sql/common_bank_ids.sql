SELECT cnpj FROM complaint_ids INTERSECT SELECT cnpj FROM clean_banks
