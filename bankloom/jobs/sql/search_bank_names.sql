SELECT * FROM clean_banks WHERE regexp_matches(nome, 'cr[eé]dito|câmbio', 'i')
