"""Check physical plan properties that affect cluster performance but go unnoticed on small data."""

import re

import pytest

from bankloom.jobs import analytics, audits, files, registry
from bankloom.jobs.inputs import JobInputs
from bankloom.operators import skew
from bankloom.operators.fields import get_accepted_rows
from bankloom.sources.feeds import COMPLAINTS
from tests.comparing import get_executed_plan, get_physical_plan

pytestmark = pytest.mark.usefixtures("no_broadcast")

REPORT_JOBS = (*files.JOBS, *audits.JOBS, *analytics.JOBS)


@pytest.fixture(autouse=True)
def whole_scan_descriptions(settings):
    config_keys = [
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    ]
    with settings(dict.fromkeys(config_keys, "2000")):
        yield


def get_scanned_columns(plan: str, table: str) -> list[set[str]]:
    schemas = re.findall(rf"/{table}\.parquet\].*ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize("job", [*REPORT_JOBS, registry.official_name_at_report])
def test_reports_avoid_cross_joins_and_python_udfs(spark, awkward_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", get_physical_plan(job(spark, awkward_dir))
    )


def test_summary_scans_complaints_once_with_column_pruning(spark, sample_dir):
    plan = get_executed_plan(JobInputs(spark, sample_dir).summary())
    expected_columns = {
        "tipo",
        "trimestre",
        "indice",
        "qtd_total",
        "cnpj_if",
        "instituicao_financeira",
    }
    assert get_scanned_columns(plan, "complaints") == [expected_columns]
    assert (
        "EqualTo(tipo,Banco/financeira)" in plan
        and "EqualTo(tipo,Conglomerado)" in plan
    )


def test_repair_join_includes_only_banks_with_encoding_errors(spark, sample_dir):
    valid_plan, join_plan = get_physical_plan(
        JobInputs(spark, sample_dir).trusted_banks()
    ).split("SortMergeJoin")
    assert (
        "Exchange" not in valid_plan
        and len(get_scanned_columns(valid_plan, "banks")) == 1
    )
    assert re.search(
        r"banks\.parquet.*PushedFilters: .* StringContains\(nome", join_plan
    )


def test_hot_key_detection_scans_only_the_join_key(spark, sample_dir, monkeypatch):
    plans, original_hot_keys = [], skew.hot_keys

    def capture_plan(df, on):
        plans.append(get_physical_plan(df.select(*on)))
        return original_hot_keys(df, on)

    monkeypatch.setattr(skew, "hot_keys", capture_plan)
    JobInputs(spark, sample_dir).fact()
    assert [get_scanned_columns(plan, "complaints") for plan in plans] == [
        [{"cnpj_if"}]
    ]


def test_fact_table_uses_a_single_salted_join(spark, sample_dir):
    (join,) = re.findall(
        r"SortMergeJoin.*", get_physical_plan(JobInputs(spark, sample_dir).fact())
    )
    assert "_salt" in join


@pytest.mark.parametrize(
    "job", [files.read_complaint_files, files.stack_complaint_layouts]
)
def test_archive_read_pushes_down_feed_filter_and_avoids_shuffle(
    spark, sample_dir, job
):
    plan = get_physical_plan(job(spark, sample_dir))
    assert "Exchange" not in plan
    assert re.search(r"PushedFilters: \[.*(EqualTo|In)\(feed", plan)


def test_field_validation_parses_each_csv_line_once(spark, sample_dir):
    complaints_df = JobInputs(spark, sample_dir).archive().lines(COMPLAINTS)
    assert (
        get_physical_plan(get_accepted_rows(complaints_df, COMPLAINTS.fields)).count(
            "from_csv"
        )
        == 1
    )


@pytest.mark.parametrize("job", [analytics.worst_index_ranking, audits.audit_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit.*Partial", get_physical_plan(job(spark, sample_dir))
    )


def test_reporting_gaps_scans_complaints_once(spark, sample_dir):
    plan = get_executed_plan(analytics.reporting_gaps(spark, sample_dir))
    assert len(get_scanned_columns(plan, "complaints")) == 1
