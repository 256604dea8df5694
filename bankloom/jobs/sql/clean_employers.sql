SELECT * REPLACE (coalesce(employer_founded, 'NAO_INFORMADO') AS employer_founded)
FROM employers_by_segment e
WHERE NOT EXISTS (SELECT 1 FROM employer_denylist d WHERE d.employer_name = e.employer_name)
