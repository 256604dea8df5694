-- Trusted employers with the key that their bank's name is matched by.
SELECT *, regexp_replace(nome, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS name_key
FROM clean_employers
