-- Raw complaint lines, with every reading of their cells that other statements need.
WITH stripped AS (
    SELECT
        *,
        regexp_replace(cnpj_if, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS id_text,
        regexp_replace(indice, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS index_text,
        regexp_replace(qtd_total, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS total_text,
        regexp_replace(instituicao_financeira, '[\pZ\t-\r\x85]*\(conglomerado\)', '', 'g') AS bare,
        regexp_replace(bare, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS group_name,
        regexp_full_match(ano, '[0-9]{4}') AND regexp_matches(trimestre, '^[1-4]') AS is_dated
    FROM complaints
)
SELECT
    *,
    CASE WHEN length(id_text) > 8 THEN id_text WHEN id_text <> '' THEN lpad(id_text, 8, '0') END
        AS padded_id,
    CASE WHEN regexp_full_match(replace(index_text, '.', ''), '-?[0-9]+(,[0-9]+)?')
        THEN replace(replace(index_text, '.', ''), ',', '.')::DOUBLE END AS index_value,
    CASE WHEN regexp_full_match(replace(total_text, '.', ''), '-?[0-9]{1,15}')
        THEN replace(total_text, '.', '')::BIGINT END AS whole_total,
    CASE WHEN regexp_full_match(total_text, '-?[0-9]+(\.[0-9]+)?')
        THEN total_text::DOUBLE END AS plain_total,
    CASE WHEN is_dated THEN ano::INT END AS yr,
    CASE WHEN is_dated THEN trimestre[1]::INT END AS qtr,
    CASE tipo WHEN 'Banco/financeira' THEN padded_id
        WHEN 'Conglomerado' THEN nullif(group_name, '') END AS reporter_key
FROM stripped
