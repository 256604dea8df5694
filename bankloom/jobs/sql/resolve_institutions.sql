WITH RECURSIVE sightings (id, name) AS (
    SELECT cnpj, replace(nome, ' - PRUDENCIAL', '') FROM banks
    UNION ALL SELECT cnpj_if, instituicao_financeira FROM complaints
    UNION ALL SELECT codigo_cnpj8, nome_entidade FROM registry
), stripped AS (
    SELECT regexp_replace(COLUMNS(*), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FROM sightings
), pairs AS (
    SELECT DISTINCT CASE WHEN length(id) > 8 THEN id ELSE lpad(id, 8, '0') END AS cnpj, name
    FROM stripped
    WHERE regexp_full_match(id, '[0-9]+')
), links AS (
    SELECT DISTINCT a.cnpj AS one, b.cnpj AS other
    FROM pairs a
    JOIN pairs b USING (name)
    WHERE name NOT IN ('', '-')
), reach (cnpj, reached) AS (
    SELECT DISTINCT cnpj, cnpj FROM pairs
    UNION
    SELECT cnpj, other FROM reach JOIN links ON one = reached
)
SELECT cnpj, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY cnpj
