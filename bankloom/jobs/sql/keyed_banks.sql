-- Trusted banks with the key that their name is matched by.
SELECT
    *,
    regexp_replace(replace(nome, ' - PRUDENCIAL', ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        AS name_key
FROM clean_banks
