"""The official name registry: current names, name history and point-in-time lookups.

Registry ids and names are used exactly as published, without trimming or padding.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankloom.functions.ids import pad_key
from bankloom.model import MAPPING_COLUMNS
from bankloom.operators.aggregates import last_per_key
from bankloom.operators.filters import where_nonempty
from bankloom.operators.joins import lookup_as_of


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep records that have both an id and a name, renamed to `cnpj` and `nome_depara`."""
    renamed = records.withColumnsRenamed(
        {"codigo_cnpj8": "cnpj", "nome_entidade": "nome_depara"}
    )
    return where_nonempty(renamed, MAPPING_COLUMNS)


def name_mapping(
    records: DataFrame, order_by: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return the latest name per id. Empty records are dropped first so they never overwrite it."""
    names = filter_valid_records(records).select(*MAPPING_COLUMNS, *order_by)
    return last_per_key(names, ["cnpj"], order_by).drop(*order_by)


def get_latest_names_per_snapshot(records: DataFrame) -> DataFrame:
    """Return the latest name (`nome`) for each `cnpj` in each snapshot (`base_date`)."""
    latest = last_per_key(
        filter_valid_records(records), ["cnpj", "base_date"], ["record_id"]
    )
    return latest.select("cnpj", "base_date", F.col("nome_depara").alias("nome"))


def build_name_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per id, with each version valid until the next starts.

    An id's absence from a snapshot does not close its current version.
    """
    window = Window.partitionBy("cnpj").orderBy("base_date")
    return (
        get_latest_names_per_snapshot(records)
        .withColumn("name_before", F.lag("nome").over(window))
        .filter(~F.col("nome").eqNullSafe(F.col("name_before")))
        .select(
            "cnpj",
            F.row_number().over(window).alias("version_no"),
            "nome",
            F.col("base_date").alias("valid_from"),
            F.lead("base_date").over(window).alias("valid_to"),
        )
    )


def diff_snapshots(records: DataFrame) -> DataFrame:
    """Return the ids added, removed or renamed in each snapshot relative to the previous one."""
    snapshot_dates = filter_valid_records(records).agg(
        F.sort_array(F.collect_set("base_date")).alias("dates")
    )
    # Safe to broadcast: one row per snapshot, so at most one per calendar day.
    snapshots = F.broadcast(
        snapshot_dates.select(
            "dates", F.posexplode("dates").alias("place", "base_date")
        )
        .withColumn("next_date", F.get("dates", F.col("place") + 1))
        .drop("dates")
    )
    # Each name is the new value in its own snapshot's diff and the old value in the next diff.
    comparison_dates = F.array(
        F.when(F.col("place") > 0, F.col("base_date")), "next_date"
    )
    is_new = F.col("compared_at") == F.col("base_date")
    old_name = F.col("old_name")
    new_name = F.col("new_name")
    change_kind = F.when(old_name.isNull(), "added").when(new_name.isNull(), "removed")
    return (
        get_latest_names_per_snapshot(records)
        .join(snapshots, "base_date")
        .withColumn("compared_at", F.explode(comparison_dates))
        .filter(F.col("compared_at").isNotNull())
        .groupBy("compared_at", "cnpj")
        .agg(
            F.max(F.when(~is_new, F.col("nome"))).alias("old_name"),
            F.max(F.when(is_new, F.col("nome"))).alias("new_name"),
        )
        .filter(~old_name.eqNullSafe(new_name))
        .select(
            F.col("compared_at").alias("base_date"),
            "cnpj",
            change_kind.otherwise("renamed").alias("change_kind"),
            old_name,
            new_name,
        )
    )


def join_official_name_as_of_report(
    complaints: DataFrame, records: DataFrame
) -> DataFrame:
    """Join each raw complaint row to its id's official name as of the date it was received."""
    complaint_keys = complaints.select(
        "line_id",
        pad_key("cnpj_if").alias("cnpj"),
        F.to_date("received_at").alias("day"),
    )
    names = get_latest_names_per_snapshot(records).withColumnRenamed(
        "nome", "official_name"
    )
    joined = lookup_as_of(
        complaint_keys, names, ["cnpj"], ["line_id"], at="day", since="base_date"
    )
    return joined.select("line_id", "cnpj", "base_date", "official_name")
