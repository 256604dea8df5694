"""Test that skew-aware joins match plain joins and spread a hot key across partitions."""

import pytest
from pyspark.sql import functions as F

from bankloom.operators import skew
from tests.comparing import assert_rows_equal, get_executed_plan

pytestmark = pytest.mark.usefixtures("no_broadcast")

NUM_ROWS = 30_000
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def lines(spark):
    """Return skewed rows: a third have key 0, a sixth a null key, and the rest share 1,500 keys."""
    line = F.col("id")
    key = F.when(line % 3 == 0, 0).when(line % 6 != 1, line % 3000)
    return spark.range(NUM_ROWS, numPartitions=8).select(
        line.alias("line"), key.alias("key")
    )


@pytest.fixture
def dimension(spark):
    key = F.when(F.col("id") > 0, F.col("id") % 2000).alias("key")
    return spark.range(4000).groupBy(key).agg(F.max("id").alias("value"))


def largest_partition_share(joined_df) -> float:
    partitions_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("value")
    )
    sizes = [partition.rows for partition in partitions_df.collect()]
    return max(sizes) / sum(sizes)


def test_hot_keys_get_salt_buckets_proportional_to_row_count(lines):
    key_hashes = dict(lines.select("key", F.xxhash64("key")).distinct().collect())
    assert_rows_equal(
        skew.hot_keys(lines, ["key"]), [(key_hashes[0], 11), (key_hashes[None], 6)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(lines, dimension, how):
    salted_df = skew.salted_join(lines, dimension, ["key"], ["line"], how)
    assert_rows_equal(
        salted_df, lines.join(dimension, "key", how).select(salted_df.columns)
    )


@pytest.mark.parametrize(
    "spread_by", ["line", "key"], ids=["all slices used", "slices left empty"]
)
def test_salted_left_join_keeps_unmatched_rows_once(lines, dimension, spread_by):
    salted_df = skew.salted_left_join(dimension, lines, ["key"], [spread_by])
    assert_rows_equal(salted_df, dimension.join(lines, "key", "left"))


def test_salting_spreads_hot_key_across_partitions(lines, dimension, settings):
    with settings(NO_COALESCE_SETTINGS | {"spark.sql.shuffle.partitions": "32"}):
        assert largest_partition_share(lines.join(dimension, "key", "left")) > 1 / 3
        salted_df = skew.salted_join(lines, dimension, ["key"], ["line"], "left")
        assert largest_partition_share(salted_df) < 0.07
        assert (
            largest_partition_share(
                skew.salted_left_join(dimension, lines, ["key"], ["line"])
            )
            < 0.07
        )


def test_aqe_splits_skewed_join_to_aggregate_only_with_skew_splittable_join(
    lines, dimension, settings
):
    with settings(LOW_SKEW_THRESHOLD_SETTINGS):
        assert "skew=true" not in get_executed_plan(
            lines.join(dimension, "key", "left")
        )
        assert "skew=true" in get_executed_plan(
            skew.skew_splittable_join(lines, dimension, ["key"], "left")
        )


def test_mismatched_join_key_types_raise_type_error(lines, dimension):
    with pytest.raises(TypeError, match="bigint against int"):
        skew.skew_splittable_join(
            lines, dimension.withColumn("key", F.col("key").cast("int")), ["key"]
        )


def test_salting_is_skipped_for_broadcastable_dimension(lines, dimension, settings):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = get_executed_plan(
            skew.salted_join(lines, dimension, ["key"], ["line"], "left")
        )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan
