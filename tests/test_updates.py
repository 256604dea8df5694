"""Test that merges are idempotent, fault tolerant and incremental, using synthetic input."""

import pytest

from bankloom.jobs import updates
from bankloom.sources import feeds
from bankloom.storage.versioned import VersionedTable
from tests import made_up
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.made_up import complaint, make_archive_row, with_failing_task


@pytest.mark.parametrize("job", [updates.upsert_name_mapping, updates.merge_bank_list])
def test_merging_same_delivery_is_idempotent(spark, awkward_dir, target, job):
    first_df, second_df = (job(spark, awkward_dir, target) for _ in range(2))
    assert_rows_equal(
        second_df.drop("outcome", "previous_name"),
        first_df.drop("outcome", "previous_name"),
    )
    assert {row.outcome for row in first_df.collect()} >= {"inserted", "updated"}
    assert {row.outcome for row in second_df.collect()} == {"unchanged", "kept"}
    rows_written = [
        spark.read.parquet(f"{target.path('current')}/*/*_to_{n}").count()
        for n in (2, 3)
    ]
    assert rows_written == [
        first_df.filter("outcome IN ('inserted', 'updated')").count(),
        0,
    ]


def test_restatement_replaces_report_and_rewrites_only_affected_quarter(
    spark, tmp_path, target
):
    history = [
        complaint(ano="2023"),
        complaint(),
        complaint(cnpj_if="01"),
        complaint(cnpj_if="2"),
    ]
    files = [
        make_archive_row(feeds.COMPLAINTS, [complaint(qtd_total="7", indice="1,5")])
    ]
    data_dir = made_up.write_tables(tmp_path, complaints=history, source_files=files)
    report_df = updates.merge_restated_complaints(spark, data_dir, target)
    assert_rows_equal(
        report_df, [("2023", "1º", 1, 0, 0, None), ("2024", "1º", 1, 2, 1, 1.5)]
    )

    table = updates.open_complaint_history(target)
    assert len(table.superseded_folders()) == 1
    merged_rows = collect_sorted_rows(table.read())
    updates.merge_restated_complaints(spark, data_dir, target)
    assert_rows_equal(table.read(), merged_rows)


def test_totals_count_each_file_once_across_runs_and_failures(
    spark, tmp_path, target, monkeypatch
):
    def refresh_totals(run_name, history, *files):
        data_dir = made_up.write_tables(
            tmp_path / run_name, complaints=history, source_files=files
        )
        return updates.refresh_totals_incrementally(spark, data_dir, target)

    first_file = make_archive_row(
        feeds.COMPLAINTS, [complaint(qtd_total="10", indice="4")] * 2
    )
    second_file = make_archive_row(feeds.COMPLAINTS, [complaint(qtd_total="100")])
    assert_rows_equal(
        refresh_totals("a", [complaint(indice="1")], first_file, first_file),
        [("00000001", 21.0, 3.0, 3)],
    )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="broken on purpose"
    ):
        original_write = VersionedTable.write
        patch.setattr(
            VersionedTable,
            "write",
            lambda self, rows: original_write(self, with_failing_task(rows)),
        )
        refresh_totals("b", [], first_file, second_file)

    assert_rows_equal(
        refresh_totals("c", [], second_file, first_file), [("00000001", 121.0, 3.0, 4)]
    )


def test_processed_files_are_not_recounted_after_manifest_compaction(
    spark, tmp_path, target
):
    files = [
        make_archive_row(feeds.COMPLAINTS, [complaint(qtd_total=str(10**n))])
        for n in range(5)
    ]
    for num_files in (1, 2, 3, 3, 4, 5):
        data_dir = made_up.write_tables(
            tmp_path / str(num_files), source_files=files[:num_files]
        )
        totals_df = updates.refresh_totals_incrementally(spark, data_dir, target)
    assert_rows_equal(totals_df.select("total_reclamacoes"), [(11111.0,)])
    assert (
        max(
            len(list(updates._iter_manifest_versions(version)))
            for version in range(1024)
        )
        == 10
    )
