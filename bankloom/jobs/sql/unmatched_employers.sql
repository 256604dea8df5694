SELECT line_id, employer_name, nome
FROM keyed_employers
ANTI JOIN keyed_banks USING (name_key)
