"""Row-level data quality checks: cleaning audits, duplicates and consistency rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom import model
from bankloom.functions import reports
from bankloom.functions.text import has_value, has_encoding_errors
from bankloom.operators.aggregates import count_by_key
from bankloom.operators.ordering import add_row_numbers, top_n_per_group
from bankloom.operators.profiling import compare_counts
from bankloom.operators.sets import union_with_source_label
from bankloom.plans.totals import parse_delivery_total

# The counts that should add up to `qtd_total`.
TOTAL_COMPONENT_COLUMNS = ("qtd_procedentes", "qtd_outras", "qtd_nao_reguladas")

# A report normally arrives in the quarter after the one it covers.
OVERDUE_AFTER_QUARTERS = 2


def audit_cleaning(
    banks: tuple[DataFrame, DataFrame],
    employers: tuple[DataFrame, DataFrame],
    complaints: tuple[DataFrame, DataFrame],
) -> DataFrame:
    """Count rows and defects before and after cleaning. Each argument is a (raw, trusted) pair."""
    bank_checks = {
        "rows": F.lit(True),
        "garbled_name": has_encoding_errors("nome"),
        "null_name": F.isnull("nome"),
        "null_segment": F.isnull("segmento"),
    }
    employer_checks = {
        "rows": F.lit(True),
        "null_founded": F.isnull("employer_founded"),
    }
    complaint_checks = {
        "rows": F.lit(True),
        "blank_id": ~has_value("cnpj_if"),
        "null_index": F.isnull("indice"),
        "index_unavailable": (~has_value("indice"), ~F.col("indice_disponivel")),
    }
    audits = {
        "banks": compare_counts(*banks, bank_checks),
        "employers": compare_counts(*employers, employer_checks),
        "complaints": compare_counts(*complaints, complaint_checks),
    }
    return union_with_source_label(audits, "table_name")


def count_rows_per_quarter(complaints: DataFrame) -> DataFrame:
    """Count rows per unparsed `ano` and `trimestre`, and number the groups in ascending order."""
    group_columns = ["ano", "trimestre"]
    return add_row_numbers(
        count_by_key(complaints, group_columns), group_columns, "sort_no"
    ).orderBy("sort_no")


def deduplicate_lines(complaints: DataFrame) -> DataFrame:
    """Deduplicate on all report columns, keeping the lowest `line_id` and a count of `copies`."""
    return (
        complaints.groupBy(*model.REPORT_COLUMNS)
        .agg(F.min("line_id").alias("line_id"), F.count("*").alias("copies"))
        .select("line_id", *model.REPORT_COLUMNS, "copies")
    )


def find_consistency_violations(complaints: DataFrame) -> DataFrame:
    """List rule violations for raw rows that are inconsistent or would be left out of totals."""
    count_columns = [*TOTAL_COMPONENT_COLUMNS, "qtd_total"]
    rules = {
        "total_mismatch": F.col("qtd_total")
        != sum(map(F.col, TOTAL_COMPONENT_COLUMNS)),
        "negative_count": F.least(*count_columns) < 0,
        "no_total": F.isnull("qtd_total"),
        "unknown_tipo": _is_not_true(reports.is_institution() | reports.is_group()),
        "no_id": reports.is_institution() & ~has_value("cnpj_if"),
        "no_name": reports.is_group() & ~has_value("instituicao_financeira"),
        "bad_period": _is_not_true(reports.has_valid_period()),
    }
    violations = F.array(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    return (
        complaints.withColumns(
            {column: reports.complaint_count(column) for column in count_columns}
        )
        .select("line_id", F.explode(violations).alias("rule_name"), "source_file")
        .dropna(subset="rule_name")
    )


def find_misparsed_totals(complaints: DataFrame) -> DataFrame:
    """Return rows whose total has a thousands separator that the two jobs parse differently.

    Staging parses `1.234` as 1234. The delivery layer parses it as 1.234 and `1.234.567` as null.
    """
    parsed_totals = complaints.filter(F.col("qtd_total").contains(".")).select(
        "line_id",
        "source_file",
        "qtd_total",
        reports.complaint_count().alias("staged_total"),
        parse_delivery_total().alias("delivered_total"),
    )
    return parsed_totals.filter(
        ~F.col("staged_total").eqNullSafe(F.col("delivered_total"))
    )


def compute_daily_quality(complaints: DataFrame) -> DataFrame:
    """Count raw rows, blank ids, blank indexes and overdue rows per day received.

    Also supports streaming DataFrames.
    """
    delay_quarters = (
        reports.date_to_period("received_at") - reports.parse_report_period()
    )
    return complaints.groupBy(F.to_date("received_at").alias("received_day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(reports.is_institution() & ~has_value("cnpj_if")).alias("blank_ids"),
        F.count_if(~has_value("indice")).alias("blank_indexes"),
        F.count_if(delay_quarters >= OVERDUE_AFTER_QUARTERS).alias("overdue_rows"),
    )


def draw_audit_sample(complaints: DataFrame, rows_per_stratum: int) -> DataFrame:
    """Draw a sample for manual review, stratified by source file and `tipo`.

    Rows are ranked by the SHA-256 of `line_id`, so the sample is reproducible in any input order.
    """
    output_columns = [
        "source_file",
        "tipo",
        "cnpj_if",
        "instituicao_financeira",
        "indice",
        "qtd_total",
    ]
    with_stratum = complaints.withColumn("stratum", F.struct("source_file", "tipo"))
    sort_key = F.sha2(F.col("line_id").cast("string"), 256)
    return (
        top_n_per_group(
            with_stratum, rows_per_stratum, ["source_file", "tipo"], [sort_key], "place"
        )
        .join(count_by_key(with_stratum, ["stratum"], "stratum_rows"), "stratum")
        .select("line_id", *output_columns, "stratum_rows")
    )


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
