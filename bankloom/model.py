"""Shared constants for the source feeds: column names, markers and placeholder values."""

ID_WIDTH = 8

# Placeholders that the trusted layer writes for "not reported" and "not applicable".
NOT_REPORTED = "NAO_INFORMADO"
NOT_APPLICABLE = "NAO_SE_APLICA"

# Values of `tipo` in a complaint row: a single institution or a whole banking group.
INSTITUTION = "Banco/financeira"
GROUP = "Conglomerado"

# Markers that identify a banking group's name in the bank list and complaint reports, respectively.
GROUP_HEAD_MARKER = " - PRUDENCIAL"
GROUP_REPORT_PATTERN = r"\s*\(conglomerado\)"

# Filename substring of a quarterly file that contains a no-data notice instead of a report.
NO_DATA_MARKER = "nao_ha_dados"

# Bank size segments, largest first.
SEGMENTS = ("S1", "S2", "S3", "S4", "S5")

BANK_COLUMNS = ("segmento", "cnpj", "nome")

EMPLOYER_COUNT_COLUMNS = (
    "reviews_count",
    "culture_count",
    "salaries_count",
    "benefits_count",
)
EMPLOYER_PERCENTAGE_COLUMNS = ("recomendam_pct", "perspectiva_positiva_pct")
RATING_COLUMNS = (
    "geral",
    "cultura_e_valores",
    "diversidade_e_inclusao",
    "qualidade_de_vida",
    "alta_lideranca",
    "remuneracao_e_beneficios",
    "oportunidades_de_carreira",
)

# Combined columns of both employer feeds. Each has either `segmento` or `cnpj` for the matched bank.
EMPLOYER_COLUMNS = (
    "employer_name",
    *EMPLOYER_COUNT_COLUMNS,
    "employer_website",
    "employer_headquarters",
    "employer_founded",
    "employer_industry",
    "employer_revenue",
    "url",
    *RATING_COLUMNS,
    *EMPLOYER_PERCENTAGE_COLUMNS,
    "segmento",
    "cnpj",
    "nome",
    "match_percent",
)
EMPLOYER_BY_SEGMENT_COLUMNS = tuple(
    column for column in EMPLOYER_COLUMNS if column != "cnpj"
)
EMPLOYER_BY_ID_COLUMNS = tuple(
    column for column in EMPLOYER_COLUMNS if column != "segmento"
)

# Complaint report columns in file order, mapped to their headers in the source file.
REPORT_HEADERS = {
    "ano": "Ano",
    "trimestre": "Trimestre",
    "categoria": "Categoria",
    "tipo": "Tipo",
    "cnpj_if": "CNPJ IF",
    "instituicao_financeira": "Instituição financeira",
    "indice": "Índice",
    "qtd_procedentes": "Quantidade de reclamações reguladas procedentes",
    "qtd_outras": "Quantidade de reclamações reguladas - outras",
    "qtd_nao_reguladas": "Quantidade de reclamações não reguladas",
    "qtd_total": "Quantidade total de reclamações",
    "clientes_total": "Quantidade total de clientes - CCS e SCR",
    "clientes_ccs": "Quantidade de clientes - CCS",
    "clientes_scr": "Quantidade de clientes - SCR",
}
REPORT_COLUMNS = tuple(REPORT_HEADERS)

MAPPING_COLUMNS = ("cnpj", "nome_depara")

# Per-bank complaint metrics in the delivery layer: total, mean index and quarters reported.
METRIC_COLUMNS = ("total_reclamacoes", "indice_medio", "trimestres_com_reclamacao")
