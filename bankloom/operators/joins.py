"""Join helpers for lookups, value repair and fallbacks. Null join keys never match."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankloom.operators.aggregates import last_per_key
from bankloom.operators.skew import salted_join, salted_left_join, skew_splittable_join


def enrich(df: DataFrame, details_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join `details_df` on the given keys. Unmatched rows get nulls."""
    return skew_splittable_join(df, details_df, on, "left")


def enrich_one_to_many(
    df: DataFrame, details_df: DataFrame, on: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Like `enrich`, for a `details_df` that may have skewed keys. Rows repeat once per match.

    `salt_by` lists the columns that identify a row of `details_df`, used to salt hot keys.
    """
    return salted_left_join(df, details_df, on, salt_by)


def find_unmatched(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in `other_df`, including rows with a null key."""
    return skew_splittable_join(df, other_df.select(*on).distinct(), on, "left_anti")


def lookup(
    df: DataFrame,
    dimension_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    order_by: Sequence[str] = (),
    defaults: Mapping[str, Any] | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left join a dimension to a large table with hot keys, without adding or dropping rows.

    Args:
        salt_by: Columns that identify a row, used to salt hot keys.
        order_by: Columns used to deduplicate the dimension, keeping the last row per key. They are
            not added to the output. Omit only if the dimension has one row per key.
        defaults: Values for unmatched rows. Nulls from a matched dimension row stay null.
        like: DataFrame used to detect hot keys, as in `salted_join`.
    """
    if order_by:
        dimension_df = last_per_key(dimension_df, on, order_by).drop(*order_by)
    flagged_df = dimension_df.withColumn("_found", F.lit(True))
    joined_df = salted_join(df, flagged_df, on, salt_by, "left", like=like)
    filled_columns = {
        column: F.when(F.col("_found"), F.col(column)).otherwise(default)
        for column, default in (defaults or {}).items()
    }
    return joined_df.withColumns(filled_columns).drop("_found")


def lookup_as_of(
    df: DataFrame,
    history_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    at: str,
    since: str,
) -> DataFrame:
    """As-of join each row to the latest history row for its key where `since` <= `at`.

    The history must have one row per key and date, and few dates. Each history row is valid until
    the next one, so at most one matches and the large table is never sorted by time.
    """
    intervals_df = history_df.withColumn(
        "_until", F.lead(since).over(Window.partitionBy(*on).orderBy(since))
    )
    valid_until = F.col("_until")
    is_valid = (F.col(since) <= F.col(at)) & (
        valid_until.isNull() | (F.col(at) < valid_until)
    )
    return salted_join(df, intervals_df, on, salt_by, "left", is_valid).drop("_until")


def repair_from_lookup(
    df: DataFrame, mapping_df: DataFrame, key: str, column: str, is_invalid: Column
) -> DataFrame:
    """Replace invalid values in a column with the mapped value for the row's key.

    The mapping must have two columns, key and value, and one row per key. Valid values are kept,
    as are invalid ones whose replacement is missing or null. Only invalid rows are joined.
    """
    joined_df = enrich(
        df.filter(is_invalid), mapping_df.toDF(key, "_replacement"), [key]
    )
    repaired_df = joined_df.withColumn(column, F.coalesce("_replacement", column)).drop(
        "_replacement"
    )
    return df.filter(~is_invalid.eqNullSafe(True)).unionByName(repaired_df)


def enrich_from_sources(
    df: DataFrame, sources: Mapping[str, DataFrame], metrics: Sequence[str]
) -> DataFrame:
    """Left join each source's metrics as separate columns named `<metric>_by_<key>`.

    `sources` maps a join key column of `df` to a DataFrame with one row per value of that key.
    """
    for key, source_df in sources.items():
        aliased_metrics = [
            F.col(metric).alias(f"{metric}_by_{key}") for metric in metrics
        ]
        df = enrich(df, source_df.select(key, *aliased_metrics), [key])
    return df


def coalesce_source_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Coalesce the columns added by `enrich_from_sources` into one per metric, in `keys` order."""
    for metric in metrics:
        source_columns = [f"{metric}_by_{key}" for key in keys]
        df = df.withColumn(metric, F.coalesce(*source_columns)).drop(*source_columns)
    return df


def enrich_with_fallback(
    df: DataFrame, sources: Mapping[str, DataFrame], metrics: Sequence[str]
) -> DataFrame:
    """Take each metric from the first source with a non-null value. Sources are never summed."""
    return coalesce_source_metrics(
        enrich_from_sources(df, sources, metrics), list(sources), metrics
    )
