SELECT * FROM (VALUES
    ('banks', 'rows',
        (SELECT count(*) FROM banks),
        (SELECT count(*) FROM clean_banks)),
    ('banks', 'garbled_name',
        (SELECT count(*) FROM banks WHERE contains(nome, chr(65533))),
        (SELECT count(*) FROM clean_banks WHERE contains(nome, chr(65533)))),
    ('banks', 'null_name',
        (SELECT count(*) FROM banks WHERE nome IS NULL),
        (SELECT count(*) FROM clean_banks WHERE nome IS NULL)),
    ('banks', 'null_segment',
        (SELECT count(*) FROM banks WHERE segmento IS NULL),
        (SELECT count(*) FROM clean_banks WHERE segmento IS NULL)),
    ('employers', 'rows',
        (SELECT count(*) FROM employers_by_segment),
        (SELECT count(*) FROM clean_employers)),
    ('employers', 'null_founded',
        (SELECT count(*) FROM employers_by_segment WHERE employer_founded IS NULL),
        (SELECT count(*) FROM clean_employers WHERE employer_founded IS NULL)),
    ('complaints', 'rows',
        (SELECT count(*) FROM complaints),
        (SELECT count(*) FROM clean_complaints)),
    ('complaints', 'blank_id',
        (SELECT count(*) FROM parsed_complaints WHERE coalesce(id_text, '') = ''),
        (SELECT count(*) FROM clean_complaints WHERE coalesce(trim(cnpj_if), '') = '')),
    ('complaints', 'null_index',
        (SELECT count(*) FROM complaints WHERE indice IS NULL),
        (SELECT count(*) FROM clean_complaints WHERE indice IS NULL)),
    ('complaints', 'index_unavailable',
        (SELECT count(*) FROM parsed_complaints WHERE coalesce(index_text, '') = ''),
        (SELECT count(*) FROM clean_complaints WHERE NOT indice_disponivel))
) checks (table_name, check_name, count_before, count_after)
