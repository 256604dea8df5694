"""CLI tests using synthetic input files in local directories."""

import json

import pytest

from bankloom import cli
from bankloom.jobs.catalog import JOBS
from bankloom.storage.database import Database
from tests import made_up
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(*arguments):
        output = tmp_path / f"result_{len(list(tmp_path.iterdir()))}"
        assert cli.main([*map(str, arguments), "--output", str(output)]) == 0
        return spark.read.parquet(str(output))

    return run_cli


@pytest.fixture
def folders(tmp_path):
    return made_up.unpack_archive(made_up.make_small_delivery(), tmp_path / "delivery")


def options(target, feed_dirs, *feeds):
    paths = [f"--{feed.replace('_', '-')}={feed_dirs[feed]}" for feed in feeds]
    return [*paths, "--target", target.root, "--prefix", target.prefix]


def test_list_prints_all_jobs(capsys):
    assert cli.main(["list"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_run_passes_options_to_the_job(run, awkward_dir):
    assert (
        run(
            "run", "preview_complaints", "--data", awkward_dir, "--set", "lines=3"
        ).count()
        == 3
    )
    with pytest.raises(SystemExit, match="does not take: colour"):
        run("run", "preview_complaints", "--data", awkward_dir, "--set", "colour=red")


def test_layers_repairs_names_using_mapping_from_api_responses(
    run, target, folders, tmp_path
):
    for page, name in enumerate(["OLD NAME", "BANCO IPÊ", ""], start=9):
        response = {
            "value": [{"codigoCNPJ8": "00000002", "nomeEntidadeInteresse": name}]
        }
        (tmp_path / f"page_{page}.json").write_text(json.dumps(response, indent=1))
    run("mapping", "--responses", tmp_path / "page_*.json", "--target", target.root)
    mapping_path = f"{target.root}/raw/name_map.jsonl"

    source_args = options(
        target, folders, "banks", "employers_by_segment", "complaints"
    )
    summary_df = run(
        "layers", *source_args, "--name-map", mapping_path, "--deny", "Ipê Tractors"
    )
    repaired_df = summary_df.filter("cnpj = '00000002'").select(
        "nome", "employer_name", "indice_medio"
    )
    assert_rows_equal(repaired_df, [("BANCO IPÊ", "Ipê", 1234.5)])


def test_warehouse_loads_only_provided_feeds(run, target, folders):
    fact_df = run(
        "warehouse", *options(target, folders, "employers_by_id", "complaints")
    )
    assert_rows_equal(
        fact_df.select("nome", "geral"), [(None, None)] * 3 + [(None, 3.3)]
    )
    assert target.table("staging.banks").count() == 0


def test_audit_and_deliver_require_only_a_published_target(
    spark, run, target, folders, monkeypatch
):
    with pytest.raises(FileNotFoundError, match="trusted.banks"):
        run("audit", "--target", target.root)
    feeds = ("banks", "employers_by_segment", "complaints", "name_map")
    run("layers", *options(target, folders, *feeds))

    checks = {
        row[:2]: row[2] for row in run("audit", "--target", target.root).collect()
    }
    assert len(checks) == 15
    assert (checks["banks", "rows"], checks["delivery", "with_both"]) == (3, 3)
    assert (
        run("audit", "--target", target.root, "--report", "fully_enriched").count() == 3
    )
    assert run(
        "audit", "--target", target.root, "--report", "unmatched_employers"
    ).isEmpty()

    monkeypatch.setenv("DB_URL", Database.embedded(spark).url)
    first_df, second_df = (run("deliver", "--target", target.root) for _ in range(2))
    assert first_df.count() == 99
    assert_rows_equal(first_df, second_df)
