SELECT DISTINCT cnpj_if, instituicao_financeira FROM clean_complaints
