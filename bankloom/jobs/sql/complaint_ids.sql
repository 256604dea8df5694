-- The distinct padded ids of the complaint lines.
SELECT DISTINCT cnpj_if AS cnpj FROM clean_complaints WHERE cnpj_if <> 'NAO_SE_APLICA'
