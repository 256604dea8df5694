"""Aggregations to one row per key. Partial aggregation before the shuffle keeps hot keys cheap."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the entire last row for each key, nulls included. Null keys form their own group.

    `order_by` must uniquely order the rows of a key, except for exact duplicates. If `count_as` is
    given, a column with that name is added with the number of input rows for the key.
    """
    return _pick_row_per_key(df, keys, order_by, count_as, F.max_by)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the entire first row for each key. See `last_per_key` for details."""
    return _pick_row_per_key(df, keys, order_by, count_as, F.min_by)


def count_by_key(
    df: DataFrame, keys: Sequence[str], count_column: str = "row_count"
) -> DataFrame:
    """Count the rows for each combination of key values."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_column))


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in keys]
    selected_row = agg_func(F.struct(*value_columns), F.struct(*order_by)).alias(
        "_winner"
    )
    count_columns = [count_as] if count_as else []
    return (
        df.groupBy(*keys)
        .agg(selected_row, *[F.count("*").alias(name) for name in count_columns])
        .select("*", "_winner.*")
        .select(*df.columns, *count_columns)
    )
