"""Test that streaming jobs match batch results regardless of restarts and arrival order."""

from pathlib import Path

import pytest

from bankloom.jobs import sql, streams
from bankloom.sources.tables import SCHEMAS, read_table
from bankloom.storage.warehouse import Warehouse
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal

STREAMED_TABLES = {
    "stream_complaint_files": "source_files",
    "stream_name_mapping": "registry",
}


def list_committed_batches(root: Path) -> list[Path]:
    return sorted(
        root.glob("checkpoints/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )


def delete_last_commit(root: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after a batch wrote its output."""
    last_commit = list_committed_batches(root)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", streams.JOBS)
def test_restart_after_crash_does_not_lose_or_duplicate_rows(spark, tmp_path, job):
    streamed = STREAMED_TABLES.get(job.__name__, "complaints")
    tables = made_up.make_edge_case_tables(seed=2)
    data_dir = tmp_path / "data"
    root = tmp_path / "target"
    for name in SCHEMAS.keys() - {streamed}:
        made_up.write_parquet_file(data_dir / f"{name}.parquet", name, tables[name])
    reversed_rows = made_up.with_sequential_ids(streamed, tables[streamed])[::-1]
    half = len(reversed_rows) // 2
    target = Warehouse(spark, str(root))

    made_up.write_parquet_file(
        data_dir / f"{streamed}.parquet" / "0.parquet", streamed, reversed_rows[:half]
    )
    job(spark, str(data_dir), target)
    delete_last_commit(root)
    made_up.write_parquet_file(
        data_dir / f"{streamed}.parquet" / "1.parquet", streamed, reversed_rows[half:]
    )
    job(spark, str(data_dir), target)
    delete_last_commit(root)

    assert_matches_sql(
        job(spark, str(data_dir), target),
        sql.load_statement(job.__name__),
        str(data_dir),
    )
    assert len(list_committed_batches(root)) == 2


def test_deduplication_stores_one_fixed_size_state_key_per_distinct_line(
    spark, tmp_path
):
    # Synthetic values that would collide if naively concatenated.
    pairs = [
        (None, ""),
        ("", None),
        ("", ""),
        (None, None),
        ("-", None),
        (None, "-"),
        ("a", "b"),
    ]
    pairs += [
        ("ab", ""),
        ("A", "b"),
        ("a ", "b"),
        ("1:a", ""),
        ("", "1:a"),
        ("é" * 5000, None),
    ]
    lines = [made_up.complaint(categoria=first, tipo=second) for first, second in pairs]
    data_dir = tmp_path / "data"
    target = Warehouse(spark, str(tmp_path / "target"))
    for i, rows in enumerate([lines[:7] * 50, lines * 50]):
        made_up.write_parquet_file(
            data_dir / "complaints.parquet" / f"{i}.parquet", "complaints", rows
        )
        deduped_df = streams.stream_dedupe_complaints(spark, str(data_dir), target)

    assert_rows_equal(deduped_df.select("categoria", "tipo"), pairs)
    checkpoint_path = target.path("checkpoints.distinct_complaints")
    assert spark.read.format("state-metadata").load(checkpoint_path).count() == 1
    state_keys = (
        spark.read.format("statestore").load(checkpoint_path).select("key.*").collect()
    )
    assert [sum(map(len, key)) for key in state_keys] == [32] * len(pairs)


def test_accepted_and_rejected_lines_reconcile_with_input(spark, awkward_dir, target):
    accepted_df = streams.stream_complaint_fact(spark, awkward_dir, target).select(
        "line_id"
    )
    rejected_df = spark.read.parquet(target.path("live.rejected_complaints")).select(
        "line_id"
    )
    assert not rejected_df.isEmpty()
    input_df = read_table(spark, awkward_dir, "complaints")
    assert_rows_equal(accepted_df.union(rejected_df), input_df.select("line_id"))


def test_single_file_is_ingested_exactly_once_across_micro_batches(
    spark, awkward_dir, tmp_path
):
    target = Warehouse(spark, str(tmp_path))
    counts = [
        streams.stream_clean_complaints(spark, awkward_dir, target).count()
        for _ in range(2)
    ]
    assert counts == [len(made_up.make_edge_case_tables()["complaints"])] * 2
    assert len(list_committed_batches(tmp_path)) == 3


@pytest.mark.parametrize(
    ("job", "streamed", "row"),
    [
        (
            streams.stream_bank_summary,
            "complaints",
            lambda n: made_up.complaint(cnpj_if=str(n)),
        ),
        (
            streams.stream_name_mapping,
            "registry",
            lambda n: {"codigo_cnpj8": str(n), "nome_entidade": "A"},
        ),
    ],
    ids=["bank summary", "name mapping"],
)
def test_single_row_batch_writes_single_row_delta(spark, tmp_path, job, streamed, row):
    data_dir = tmp_path / "data"
    root = tmp_path / "target"
    for name in SCHEMAS.keys() - {streamed}:
        banks = [{"cnpj": str(n)} for n in range(2000) if name == "banks"]
        made_up.write_parquet_file(data_dir / f"{name}.parquet", name, banks)
    for i, ids in enumerate([range(2000), [7]]):
        path = data_dir / f"{streamed}.parquet" / f"{i}.parquet"
        made_up.write_parquet_file(path, streamed, [row(n) for n in ids])

    assert (
        job(spark, str(data_dir), Warehouse(spark, str(root)), batch=1).count() == 2000
    )
    assert len(list_committed_batches(root)) == 2
    latest_deltas = sorted(root.glob("live/*/changes_*"))[-2:]
    assert sorted(
        spark.read.parquet(str(delta)).count() for delta in latest_deltas
    ) == [1, 2000]
