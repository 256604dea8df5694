"""Check that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from bankloom.jobs import estimates, sql
from bankloom.model import INSTITUTION
from bankloom.plans.estimates import QUANTILES, find_hot_reporters
from tests import made_up
from tests.comparing import connect_duckdb


@pytest.fixture(scope="module")
def many_ids_dir(spark, tmp_path_factory):
    """Write synthetic tables with more IDs than any sketch holds; ID 0 has 1/3 of complaints."""
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("many_ids"))
    row_id = F.col("id")
    institution_id = (
        F.when(row_id % 3 == 0, 0).when(row_id % 90 == 1, 1).when(row_id % 210 == 2, 2)
    )
    complaints_df = spark.range(150_000, numPartitions=6).select(
        (row_id % 2).cast("string").alias("source_file"),
        F.lit("2024").alias("ano"),
        F.lit("1º").alias("trimestre"),
        F.lit(INSTITUTION).alias("tipo"),
        institution_id.otherwise(row_id).cast("string").alias("cnpj_if"),
        (row_id * row_id % 70_001).cast("string").alias("indice"),
    )
    banks_df = spark.range(100_000, 190_000).select(row_id.cast("string").alias("cnpj"))
    for name, df in {"complaints": complaints_df, "banks": banks_df}.items():
        aligned_df = made_up.table(spark, name, []).unionByName(
            df, allowMissingColumns=True
        )
        aligned_df.write.parquet(f"{data_dir}/{name}.parquet", mode="overwrite")
    return data_dir


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "many_ids_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir: str, statement: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql.inline_dependencies(statement)).fetchall()


def test_distinct_institutions(spark, data_dir):
    counts_sql = "count(*), count(DISTINCT padded_id) FROM parsed_complaints"
    query = f"SELECT 'file', source_file, {counts_sql} GROUP BY ALL UNION SELECT 'all', NULL, {counts_sql}"
    expected = {row[:2]: row[2:] for row in query_exact_rows(data_dir, query)}
    actual = estimates.approx_distinct_institutions(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        row_count, id_count = expected[row.grain, row.source_file]
        assert (row.row_count, row.distinct_ids) == (
            row_count,
            pytest.approx(id_count, rel=0.05, abs=2),
        )


def test_key_coverage(spark, data_dir):
    ids = {}
    for table, column in estimates.ID_COLUMNS.items():
        values = [
            value or ""
            for (value,) in query_exact_rows(data_dir, f"SELECT {column} FROM {table}")
        ]
        ids[table] = {value.strip().rjust(8, "0") for value in values if value.strip()}
    actual = estimates.approx_key_coverage(spark, data_dir).collect()
    assert (
        len({row[:2] for row in actual if row.left_source < row.right_source})
        == len(actual)
        == 6
    )
    for row in actual:
        left = ids[row.left_source]
        right = ids[row.right_source]
        assert row[2:4] == pytest.approx((len(left), len(right)), rel=0.05, abs=2)
        assert abs(row.common_ids - len(left & right)) <= max(
            2, 0.05 * len(left | right)
        )
        assert 0 <= row.common_ids <= min(row.left_ids, row.right_ids)


def test_index_quantiles(spark, data_dir):
    query = """SELECT yr, qtr, list(index_value ORDER BY index_value) FROM parsed_complaints
        WHERE is_dated AND index_value IS NOT NULL GROUP BY ALL"""
    values_by_quarter = {row[:2]: row[2] for row in query_exact_rows(data_dir, query)}
    actual = estimates.approx_index_quantiles(spark, data_dir).collect()
    assert len(actual) == len(values_by_quarter)
    for row in actual:
        values = values_by_quarter[row.yr, row.qtr]
        assert row.value_count == len(values)
        tolerance = len(values) / 100 + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_hot_keys(spark, data_dir):
    query = """SELECT tipo, reporter_key, count(*) FROM parsed_complaints
        WHERE reporter_key IS NOT NULL GROUP BY ALL"""
    row_counts = {row[:2]: row[2] for row in query_exact_rows(data_dir, query)}
    total = sum(row_counts.values())
    actual = {
        row[:2]: row for row in estimates.approx_hot_keys(spark, data_dir).collect()
    }
    assert actual.keys() >= {
        reporter for reporter, count in row_counts.items() if count >= total / 100
    }
    for reporter, row in actual.items():
        assert row.total_rows == total
        assert (
            abs(row.estimated_rows - row_counts[reporter])
            <= total / 200
            <= row_counts[reporter]
        )


def test_sketch_size_scales_for_small_min_share(spark):
    row_id = F.col("id")
    institution_id = F.when(row_id < 1500, row_id % 50).otherwise(row_id)
    complaints_df = spark.range(200_000, numPartitions=4).select(
        F.lit(INSTITUTION).alias("tipo"),
        institution_id.cast("string").alias("cnpj_if"),
        F.lit("").alias("instituicao_financeira"),
    )
    actual = find_hot_reporters(complaints_df, min_share=0.0001).collect()
    assert sorted(int(row.reporter_key) for row in actual) == list(range(50))
    with pytest.raises(ValueError, match="shares from"):
        find_hot_reporters(complaints_df, min_share=1e-6)
