SELECT cnpj FROM complaint_ids EXCEPT SELECT cnpj FROM clean_banks
