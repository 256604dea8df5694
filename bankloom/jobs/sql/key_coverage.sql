SELECT
    (SELECT count(DISTINCT cnpj) FROM clean_banks) AS bank_ids,
    (SELECT count(*) FROM complaint_ids) AS complaint_ids,
    (SELECT count(*) FROM common_bank_ids) AS common_ids
