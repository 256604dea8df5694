"""Tests for JDBC reads and writes against an embedded, in-process database."""

import pytest
from pyspark.sql import functions as F
from bankloom.storage.database import Database
from tests.comparing import assert_rows_equal
from tests.made_up import complaint, with_failing_task, create_df, write_tables


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


@pytest.fixture
def rows(spark):
    data = [
        (1, " padded ", 0.1),
        (50, "", None),
        (None, None, -2.5),
        (100, "ç銀" * 30_000, 1e300),
    ]
    return create_df(spark, "n bigint, name string, x double", data)


def simulate_task_retry(monkeypatch, times: int):
    """Duplicate a row in the next `times` overwrites, as if an executor died after committing."""
    original_write = Database._write
    remaining_faults = iter(range(times))

    def write_with_duplicate(self, df, table, mode):
        original_write(self, df, table, mode)
        if mode == "overwrite" and next(remaining_faults, None) is not None:
            original_write(self, df.limit(1), table, "append")

    monkeypatch.setattr(Database, "_write", write_with_duplicate)


def test_replace_overwrites_table_and_preserves_values(database, rows):
    database.replace(rows.select("n"), "t")
    database.replace(rows, "t")
    assert_rows_equal(database.query("SELECT * FROM t"), rows)


def test_append_accumulates_rows_and_leaves_no_staging_table(database, rows):
    database.append(rows, "t")
    database.ensure_table("t", rows.schema)
    database.append(rows.select("x", "name", "n"), "t")
    assert_rows_equal(database.read("t", "n"), rows.union(rows))
    tables_df = database.query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert_rows_equal(tables_df, [("T",)])


def test_failed_append_leaves_table_unchanged(database, rows):
    database.append(rows, "t")
    with pytest.raises(Exception, match="broken on purpose"):
        database.append(with_failing_task(rows), "t")
    assert_rows_equal(database.read("t", "n"), rows)


def test_task_retry_does_not_duplicate_rows(database, rows, monkeypatch):
    simulate_task_retry(monkeypatch, times=1)
    database.append(rows, "t")
    assert_rows_equal(database.read("t", "n"), rows)


def test_persistent_row_count_mismatch_raises(database, rows, monkeypatch):
    simulate_task_retry(monkeypatch, times=9)
    with pytest.raises(RuntimeError, match="5 rows instead of 4"):
        database.replace(rows, "t")


@pytest.mark.parametrize("cuts", [None, [], [1, 100], [40, 50, 60], [500, 900], [7, 7]])
def test_partitioned_read_returns_each_row_once(database, rows, cuts):
    database.replace(rows, "t")
    assert_rows_equal(database.read("t", "n", cuts=cuts), rows)


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("column", ["n", "name"])
def test_read_partitions_are_balanced_despite_skew_and_nulls(spark, database, column):
    n = F.when(F.col("id") % 10 > 2, F.col("id") ** 6).cast("bigint")
    df = spark.range(1000).select(n.alias("n"), F.concat(F.lit("d'"), n).alias("name"))
    database.replace(df, "t")
    assert_rows_equal(database.read("t", column), df)
    assert largest_partition_share(database.read("t", column)) <= 0.3
    assert database.read("t", column, slices=1).count() == 1000


def test_declared_table_keeps_schema_and_data_after_failed_load(database, rows):
    valid_df = rows.filter("n IS DISTINCT FROM 100")
    for _ in range(2):
        database.declare_table(
            "t", {"n": "BIGINT", "name": "VARCHAR(8)", "x": "NUMERIC(9, 3)"}
        )
        database.load(valid_df, "t")
    with pytest.raises(Exception, match="truncation"):
        database.load(valid_df.withColumn("name", F.lit("too long by far")), "t")
    expected_types = {
        "n": ("bigint", None),
        "name": ("varchar", 8),
        "x": ("numeric", None),
    }
    assert database.column_types("t") == expected_types
    assert_rows_equal(
        database.read("t", "n").withColumn("x", F.col("x").cast("double")), valid_df
    )


def test_reads_connection_settings_from_environment(spark):
    # The host and credentials are dummy values for this test.
    credentials = {"DB_USER": "nobody", "DB_PASSWORD": "xyzzy"}
    env = credentials | {"DB_HOST": "db.example", "DB_NAME": "banks"}
    database = Database.from_environment(spark, env)
    assert database.url == "jdbc:postgresql://db.example:5432/banks"
    assert database.options["password"] == "xyzzy" and "xyzzy" not in repr(database)
    assert Database.from_environment(spark, env | {"DB_URL": "jdbc:x"}).url == "jdbc:x"
    assert Database.from_environment(spark, {}) is None
