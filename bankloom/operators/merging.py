"""Merge incoming rows into existing data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.operators.skew import salted_join, skew_splittable_join


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    remember: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert incoming rows by key, replacing matched rows in full and inserting new ones.

    Both inputs must have unique, non-null keys. The `outcome` column is `inserted`, `updated`,
    `unchanged` (identical in both inputs) or `kept` (absent from `incoming_df`). `remember` maps
    column names to the output columns that hold their previous values.
    """
    value_columns = [column for column in incoming_df.columns if column != key]
    old_df = existing_df.select(key, F.struct(*value_columns).alias("_old"))
    new_df = incoming_df.select(key, F.struct(*value_columns).alias("_new"))
    old, new = F.col("_old"), F.col("_new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return old_df.join(new_df, key, "full").select(
        key,
        *[F.coalesce(new, old)[column].alias(column) for column in value_columns],
        *[old[column].alias(name) for column, name in (remember or {}).items()],
        outcome.alias("outcome"),
    )


def replace_groups(
    existing_df: DataFrame, incoming_df: DataFrame, key: str, salt_by: Sequence[str]
) -> DataFrame:
    """Delete the existing rows whose key appears in `incoming_df`, then append all incoming rows.

    Keys may repeat on either side. `salt_by` identifies an existing row and is used to salt hot keys.
    """
    retained_df = salted_join(
        existing_df, incoming_df.select(key).distinct(), [key], salt_by, "left_anti"
    )
    return retained_df.unionByName(incoming_df, allowMissingColumns=True)


def get_changed_rows(
    existing_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming rows that an `upsert` would insert or update."""
    existing_structs_df = existing_df.select(
        key, F.struct(*incoming_df.columns).alias("_stored")
    )
    is_unchanged = F.col("_stored") == F.struct(*incoming_df.columns)
    return skew_splittable_join(
        incoming_df, existing_structs_df, [key], "left_anti", is_unchanged
    )
