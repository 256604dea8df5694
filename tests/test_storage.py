"""Test Parquet directories, catalog tables, versioned tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bankloom.storage import filesystem, keyed, parquet, scratch
from bankloom.storage.warehouse import Warehouse
from tests.comparing import assert_rows_equal
from tests.made_up import with_failing_task, create_df


def make_fake_session(conf: dict):
    context = SimpleNamespace(applicationId="app", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_session(
        {"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first, second = (scratch.new_scratch_path(session, "step") for _ in range(2))
    assert first != second and first.startswith("hdfs:///shared/bankloom-app/step_")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_fake_session({"spark.master": master}), "step")


@pytest.mark.parametrize(("rows", "files"), [(0, 1), (100, 1), (101, 2), (250, 3)])
def test_compaction_derives_file_count_from_row_count(spark, tmp_path, rows, files):
    fragmented_df = spark.range(rows, numPartitions=7)
    parquet.write_parquet(spark.range(5), str(tmp_path))
    compacted_df = parquet.write_compacted(
        fragmented_df, str(tmp_path), rows_per_file=100
    )
    assert_rows_equal(compacted_df, fragmented_df)
    assert len(list(tmp_path.glob("*.parquet"))) == files
    assert not any(path.is_dir() for path in tmp_path.iterdir())


def test_non_table_files_are_never_overwritten(spark, tmp_path):
    notes_path = tmp_path / "layer" / "rows" / "notes.txt"
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep me")
    for path in (notes_path, notes_path.parent, tmp_path):
        with pytest.raises(FileExistsError):
            parquet.write_parquet(spark.range(1), str(path))
    warehouse = Warehouse(spark, str(tmp_path), "occupied_")
    for write in (warehouse.publish, warehouse.load):
        with pytest.raises(FileExistsError):
            write(spark.range(1), "layer.rows")
    assert notes_path.read_text() == "keep me"


def test_overwrite_partitions_preserves_files_of_other_partitions(spark, tmp_path):
    df = create_df(spark, "value int, part int", [(1, 1), (2, 2), (3, 2)])
    stored_df = parquet.write_parquet(df, str(tmp_path), ["part"])
    untouched_files = sorted(tmp_path.glob("part=1/*"))
    result_df = parquet.overwrite_partitions(
        stored_df.filter("value = 3"), str(tmp_path), ["part"]
    )
    assert_rows_equal(result_df, [(1, 1), (3, 2)])
    assert sorted(tmp_path.glob("part=1/*")) == untouched_files


def test_load_overwrites_unless_append_is_set(spark, target):
    df = create_df(spark, "a int, b string", [(1, "x"), (2, None)])
    target.ensure_table("layer.rows", df.schema)
    assert target.table("layer.rows").count() == 0
    assert [target.load(df, "layer.rows").count() for _ in range(2)] == [2, 2]
    target.ensure_table("layer.rows", df.schema)
    assert_rows_equal(
        target.load(df.select("b", "a"), "layer.rows", append=True), df.union(df)
    )


def test_append_keeps_existing_rows_when_table_is_missing_from_catalog(spark, target):
    target.load(spark.range(3), "layer.rows")
    new_warehouse = Warehouse(spark, target.root, prefix=f"later_{target.prefix}")
    assert new_warehouse.load(spark.range(2), "layer.rows", append=True).count() == 5


def test_published_table_is_readable_as_parquet(spark, target):
    target.publish(spark.range(9), "layer.rows")
    target.publish(spark.range(2).toDF("renamed"), "layer.rows")
    assert (
        spark.sql(f"SELECT max(renamed) FROM {target.prefix}layer.rows").first()[0] == 1
    )
    assert spark.read.parquet(target.path("layer.rows")).count() == 2


def test_write_to_table_of_another_warehouse_is_rejected(spark, target, tmp_path):
    target.load(spark.range(3), "layer.rows")
    other_warehouse = Warehouse(spark, str(tmp_path), target.prefix)
    for write in (other_warehouse.publish, other_warehouse.load):
        with pytest.raises(ValueError, match="prefix"):
            write(spark.range(1), "layer.rows")
    assert target.table("layer.rows").count() == 3


def test_warehouse_recognizes_own_tables_with_special_characters_in_path(
    spark, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/relatórios 100%/", "odd_path_")
    for write in (warehouse.load, warehouse.publish, warehouse.publish, warehouse.load):
        assert write(spark.range(2), "layer.rows").count() == 2


@pytest.mark.parametrize("divided", [False, True])
def test_failed_write_leaves_versioned_table_unchanged(spark, target, divided):
    table = target.versioned("layer.rows", part=F.col("id") % 2 if divided else None)
    table.write(spark.range(4))
    with pytest.raises(Exception, match="broken on purpose"):
        table.write(with_failing_task(spark.range(10, 20)))
    assert_rows_equal(table.read(), spark.range(4))
    table.write(spark.range(6, 8))
    assert_rows_equal(table.read(), spark.range(6, 8))
    assert table.version() == 2


def test_merge_rewrites_only_affected_partitions(spark, target):
    table = target.versioned("layer.rows", part=F.col("id") % 3)
    table.write(spark.range(6))
    snapshot_df = table.read()
    table.merge(spark.range(7, 8), lambda stored, incoming: stored.union(incoming))
    assert_rows_equal(table.read(), [(n,) for n in (0, 1, 2, 3, 4, 5, 7)])
    assert_rows_equal(snapshot_df, spark.range(6))
    superseded = [Path(folder).parts[-2:] for folder in table.superseded_folders()]
    assert superseded == [("version=1", "part=1")]


def test_version_is_committed_only_after_manifest_is_written(
    spark, target, monkeypatch
):
    def fail_manifest_write(*_):
        raise OSError("broken on purpose")

    table = target.versioned("layer.rows", part=F.col("id") % 2)
    table.write(spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="broken on purpose"
    ):
        patch.setattr(filesystem, "create_text", fail_manifest_write)
        table.write(spark.range(10, 12))
    assert_rows_equal(table.read(), spark.range(2))
    assert table.superseded_folders() == []
    table.write(spark.range(21, 22))
    assert_rows_equal(table.read(), [(0,), (21,)])


def test_versioned_table_does_not_list_previous_versions(spark, target, monkeypatch):
    listed_paths, original_glob = [], filesystem.glob

    def spy_glob(session, pattern):
        listed_paths.extend(matches := original_glob(session, pattern))
        return matches

    monkeypatch.setattr(filesystem, "glob", spy_glob)
    table = target.versioned("layer.rows", part=F.least("id", F.lit(2)))
    for version in range(1, 10):
        table.write(spark.range(version, version + 1))
        assert table.version() == version
    assert_rows_equal(table.read(), [(1,), (9,)])
    assert len(listed_paths) == 9


def test_failed_overwrite_preserves_existing_rows(spark, target, tmp_path):
    target.publish(spark.range(3), "layer.rows")
    stored_df = parquet.write_parquet(spark.range(3), f"{tmp_path}/rows")
    failing_df = with_failing_task(spark.range(10, 20))
    for write, destination in [
        (target.publish, "layer.rows"),
        (target.load, "layer.rows"),
        (parquet.write_parquet, f"{tmp_path}/rows"),
    ]:
        with pytest.raises(Exception, match="broken on purpose"):
            write(failing_df, destination)
    assert_rows_equal(target.table("layer.rows"), spark.range(3))
    assert_rows_equal(stored_df, spark.range(3))


def test_table_can_be_overwritten_from_itself_and_keeps_backup(spark, tmp_path):
    stored_df = parquet.write_parquet(spark.range(3), f"{tmp_path}/rows")
    assert_rows_equal(
        parquet.write_parquet(stored_df.filter("id = 1"), f"{tmp_path}/rows"), [(1,)]
    )
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert_rows_equal(spark.read.parquet(str(backup_dir)), spark.range(3))


def test_append_is_idempotent_per_load_id(spark, target):
    counts = [
        target.load(spark.range(2), "layer.rows", True, load_id).count()
        for load_id in "aaba"
    ]
    assert counts == [2, 2, 4, 4]


def test_small_upserts_preserve_base_files_and_bound_delta_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_DELTAS", 3)
    table = keyed.KeyedTable(spark, str(tmp_path), "id")
    table.write(spark.range(50_000).withColumn("batch", F.lit(0)))
    base_files = sorted(tmp_path.glob("*/*.parquet"))
    for batch_id in range(1, 16):
        table.write(
            create_df(spark, "id bigint, batch int", [(batch_id % 2 - 1, batch_id)])
        )
        assert len(list(tmp_path.iterdir())) <= 2 * keyed.MAX_DELTAS
    with pytest.raises(Exception, match="broken on purpose"):
        table.write(with_failing_task(spark.range(9).withColumn("batch", F.lit(99))))
    assert all(file.exists() for file in base_files) and table.read().count() == 50_001
    assert_rows_equal(table.read().filter("batch > 0"), [(-1, 14), (0, 15)])


def test_compaction_preserves_partial_updates_and_deltas_from_other_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_DELTAS", 2)
    rows = [
        (1, "a", "b"),
        (1, None, "B"),
        (None, "c", None),
        (1, "A", None),
        (None, None, "d"),
    ]
    for row in rows:
        table = keyed.KeyedTable(spark, str(tmp_path), "id", patches=True)
        table.write(create_df(spark, "id int, x string, y string", [row]))
    assert_rows_equal(table.read(), [(1, "A", "B"), (None, "c", "d")])
    assert f"{tmp_path}/changes_1_to_1" in table.superseded_folders()


def test_self_cleaning_deletes_only_its_own_intermediate_files(spark):
    input_df = scratch.materialize(spark.range(3))
    intermediate_files = []

    @scratch.self_cleaning
    def duplicate_rows(df):
        intermediate_df = scratch.materialize(df.union(df))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert (duplicate_rows(input_df).count(), input_df.count()) == (6, 3)
    assert intermediate_files and not any(
        filesystem.exists(spark, file) for file in intermediate_files
    )
