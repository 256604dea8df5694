"""Approximate aggregations that scan the input once and shuffle fixed-size sketches, not rows."""

import math
from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from bankloom.functions import reports
from bankloom.functions.ids import pad_key
from bankloom.operators.sets import union_with_source_label
from bankloom.plans.indexes import filter_indexes_with_period

# Distinct-count sketches have 2 ** 14 entries, for a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With n counters, the error in a key's estimated share of the rows is below 3 / n. Using this many
# counters per potential hot key (1 / min_share of them) keeps the error below min_share / 7.
COUNTERS_PER_HOT_KEY = 22.5
# Maximum number of counters supported by Spark's top-k sketch.
MAX_COUNTERS = 1_000_000

# Partial sketches are first merged in this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def build_id_sketches(complaints: DataFrame) -> DataFrame:
    """Return each source file's `row_count` and a mergeable HLL `sketch` of its padded ids."""
    sketch_agg = F.hll_sketch_agg(pad_key("cnpj_if"), SKETCH_BITS)
    return (
        _group_by_merge_group(complaints, "source_file")
        .agg(F.count("*").alias("row_count"), sketch_agg.alias("sketch"))
        .groupBy("source_file")
        .agg(*_id_sketch_merge_aggs())
    )


def distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per `file` and for `all`, from any subset of `build_id_sketches` rows."""
    overall_df = sketches.agg(*_id_sketch_merge_aggs())
    combined_df = union_with_source_label(
        {"file": sketches, "all": overall_df}, "grain"
    )
    return combined_df.withColumn("distinct_ids", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def estimate_key_overlaps(ids_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the distinct padded ids and their overlap for each pair of single-column tables."""
    ids_df = union_with_source_label(
        {name: df.toDF("id") for name, df in ids_by_source.items()}, "source"
    )
    partial_sketches_df = _group_by_merge_group(ids_df, "source").agg(
        F.theta_sketch_agg(pad_key("id"), SKETCH_BITS).alias("sketch")
    )
    merge_aggs = [
        F.theta_union_agg(
            F.when(F.col("source") == name, F.col("sketch")), SKETCH_BITS
        ).alias(name)
        for name in ids_by_source
    ]

    def estimate_overlap(left: str, right: str) -> Column:
        left_count = F.theta_sketch_estimate(left)
        right_count = F.theta_sketch_estimate(right)
        common_count = F.theta_sketch_estimate(F.theta_intersection(left, right))
        return F.struct(
            F.lit(left).alias("left_source"),
            F.lit(right).alias("right_source"),
            left_count.alias("left_ids"),
            right_count.alias("right_ids"),
            F.least(common_count, left_count, right_count).alias("common_ids"),
        )

    overlaps = [
        estimate_overlap(left, right)
        for left, right in combinations(sorted(ids_by_source), 2)
    ]
    return partial_sketches_df.agg(*merge_aggs).select(F.inline(F.array(*overlaps)))


def estimate_index_quantiles(complaints: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of each quarter's complaint indexes."""
    quantiles = F.percentile_approx(
        "indice", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_indexes_with_period(complaints)
        .groupBy("period")
        .agg(F.count("*").alias("value_count"), quantiles.alias("quantiles"))
        .select(
            *reports.split_period(),
            "value_count",
            *[
                F.col("quantiles")[position].alias(name)
                for position, name in enumerate(QUANTILES)
            ],
        )
    )


def find_hot_reporters(complaints: DataFrame, min_share: float) -> DataFrame:
    """Return the institutions and groups whose estimated share of rows is at least `min_share`."""
    if not COUNTERS_PER_HOT_KEY / MAX_COUNTERS <= min_share <= 1:
        raise ValueError(
            f"a sketch finds shares from {COUNTERS_PER_HOT_KEY / MAX_COUNTERS} to 1"
        )
    # The sketch needs a single string key. A colon is a safe delimiter: neither `tipo` contains one.
    reporters_df = complaints.filter(reports.has_entity_key()).select(
        F.concat_ws(":", "tipo", reports.reporter_key()).alias("reporter")
    )
    num_counters = F.lit(math.ceil(COUNTERS_PER_HOT_KEY / min_share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("reporter"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_reporters = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), num_counters
    )
    reporter_parts = F.split("item", ":", 2)
    return (
        _group_by_merge_group(reporters_df)
        .agg(F.count("*").alias("rows"), partial_sketch.alias("sketch"))
        # approx_top_k_combine fails on empty input; grouping by a constant yields no rows instead.
        .groupBy(F.lit("all").alias("scope"))
        .agg(F.sum("rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select("total_rows", F.inline(top_reporters))
        .filter(F.col("count") >= min_share * F.col("total_rows"))
        .select(
            reporter_parts[0].alias("tipo"),
            reporter_parts[1].alias("reporter_key"),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def _group_by_merge_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group rows by `keys` and a merge group derived from the Spark partition id."""
    with_merge_group_df = df.withColumn(
        "merge_group", F.spark_partition_id() % MERGE_GROUPS
    )
    return with_merge_group_df.groupBy(*keys, "merge_group")


def _id_sketch_merge_aggs() -> list[Column]:
    row_count = F.coalesce(F.sum("row_count"), F.lit(0))
    return [
        row_count.alias("row_count"),
        F.hll_union_agg("sketch", True).alias("sketch"),
    ]
