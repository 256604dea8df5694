"""DataFrame unions and set operations on keys."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_label(
    dfs: Mapping[str | int, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def compare_key_presence(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row per distinct non-null key, with the flags `in_left` and `in_right`.

    Uses a single aggregation instead of a join, so hot keys do not cause skew.
    """
    labelled_df = union_with_source_label(
        {"left": left.select(key), "right": right.select(key)}, "_side"
    )
    # A filter on the key would be pushed below the aggregation and evaluate each key twice.
    flags = [
        F.bool_or((F.col("_side") == side) & F.isnotnull(key)).alias(f"in_{side}")
        for side in ("left", "right")
    ]
    return (
        labelled_df.groupBy(key)
        .agg(*flags)
        .filter(F.col("in_left") | F.col("in_right"))
    )


def intersect_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys present in both DataFrames."""
    return (
        compare_key_presence(left, right, key)
        .filter(F.col("in_left") & F.col("in_right"))
        .select(key)
    )


def subtract_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys present in `left` but not in `right`."""
    return compare_key_presence(left, right, key).filter(~F.col("in_right")).select(key)


def count_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return exact distinct key counts as `left_keys`, `right_keys` and `common_keys`."""
    return compare_key_presence(left, right, key).agg(
        F.count_if("in_left").alias("left_keys"),
        F.count_if("in_right").alias("right_keys"),
        F.count_if(F.col("in_left") & F.col("in_right")).alias("common_keys"),
    )
