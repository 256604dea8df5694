"""Test report and maintenance jobs against hand-computed results, using synthetic input."""

from bankloom.jobs import analytics, audits, maintenance
from bankloom.model import GROUP, INSTITUTION
from tests import made_up
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.made_up import complaint


def report(bank_id: str, year: int, quarter: int, total: str = "1") -> dict:
    return complaint(
        cnpj_if=bank_id, ano=str(year), trimestre=f"{quarter}º", qtd_total=total
    )


def make_group_complaint(name: str, total: str) -> dict:
    return complaint(
        tipo=GROUP, cnpj_if=None, instituicao_financeira=name, qtd_total=total
    )


def test_trend_windows_use_calendar_quarters_not_row_offsets(spark, tmp_path):
    rows = [
        report("1", 2023, 4, "1.000"),
        report("01", 2023, 4, "5"),
        report("1", 2024, 1, "7"),
    ]
    rows += [
        report("1", 2024, 3, "n/d"),
        report("1", 2024, 4, "2"),
        report("1", 24, 4, "99"),
    ]
    rows += [make_group_complaint(" IPÊ (conglomerado)", "3"), report(" ", 2024, 1)]
    trend_df = analytics.quarterly_trend(
        spark, made_up.write_tables(tmp_path, complaints=rows)
    )
    expected = [
        (INSTITUTION, "00000001", 2023, 4, 1005, None, None, 1005),
        (INSTITUTION, "00000001", 2024, 1, 7, 1005, -998, 1012),
        (INSTITUTION, "00000001", 2024, 3, None, None, None, 1012),
        (INSTITUTION, "00000001", 2024, 4, 2, None, None, 9),
        (GROUP, "IPÊ", 2024, 1, 3, None, None, 3),
    ]
    assert_rows_equal(trend_df, expected)


def test_reporting_gaps_ignores_quarters_with_no_reports(spark, tmp_path):
    gap_free_rows = [
        report("1", *quarter)
        for quarter in [(2023, 1), (2023, 2), (2023, 4), (2024, 1)]
    ]
    rows = [
        *gap_free_rows,
        report("2", 2023, 1),
        report("2", 2023, 1),
        report("2", 2024, 1),
    ]
    gaps_df = analytics.reporting_gaps(
        spark, made_up.write_tables(tmp_path, complaints=rows)
    )
    assert_rows_equal(gaps_df, [(INSTITUTION, "00000002", 2023, 1, 2024, 1, 2)])


def test_reconciliation_assigns_one_outcome_per_complaint_row(spark, tmp_path):
    banks = [("1", "IPÊ - PRUDENCIAL"), ("1", "IPÊ - PRUDENCIAL"), ("2", "AÇAÍ")]
    rows = [
        report("1", 2024, 1, "10"),
        report("2", 2024, 1, "n/d"),
        report("3", 2024, 1, "4"),
    ]
    rows += [
        make_group_complaint("IPÊ", "20"),
        make_group_complaint("AÇAÍ (conglomerado)", "30"),
        make_group_complaint("UMBU", "-"),
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        banks=[{"cnpj": cnpj, "nome": name} for cnpj, name in banks],
        complaints=[*rows, complaint(tipo=None, qtd_total="1.5")],
    )
    expected = [
        ("by_id", 2, 10.0),
        ("unknown_id", 1, 4.0),
        ("shadowed", 1, 20.0),
        ("by_name", 1, 30.0),
        ("unknown_name", 1, None),
        ("other_tipo", 1, 1.5),
    ]
    assert_rows_equal(audits.reconcile_complaint_totals(spark, data_dir), expected)


def test_overwriting_latest_quarter_partition_is_idempotent(spark, tmp_path, target):
    rows = (
        [report("1", 2023, 4)] * 2 + [report("2", 2024, 1)] + [report("1", 2024, 1)] * 2
    )
    data_dir = made_up.write_tables(tmp_path, complaints=[*rows, report("1", 24, 1)])
    stats_df = maintenance.rewrite_one_quarter(spark, data_dir, target)
    assert_rows_equal(
        stats_df, [(2023, 4, 2, 2, False), (2024, 1, 2, 4, True), (0, 0, 1, 6, False)]
    )

    path = target.path("raw.complaints_by_quarter")
    first_run_rows = collect_sorted_rows(spark.read.parquet(path))
    assert_rows_equal(
        maintenance.deduplicate_quarter_partition(
            spark.read.parquet(path), path, 2024, 1
        ),
        first_run_rows,
    )
