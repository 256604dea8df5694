"""Delivery layer: employee ratings and complaint metrics for each bank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom import model
from bankloom.functions.names import bank_name_key, employer_name_key
from bankloom.operators.filters import where_present
from bankloom.operators.joins import enrich_one_to_many, enrich_with_fallback
from bankloom.plans import totals
from bankloom.sources.tables import get_load_order_columns

EMPLOYER_COLUMNS = (
    "employer_name",
    *model.RATING_COLUMNS,
    "reviews_count",
    "match_percent",
)
SUMMARY_COLUMNS = (*model.BANK_COLUMNS, *EMPLOYER_COLUMNS, *model.METRIC_COLUMNS)


def with_group_name(banks: DataFrame) -> DataFrame:
    """Add `group_name`, the key that joins a bank to complaint reports and employer ratings."""
    return banks.withColumn("group_name", bank_name_key())


def build_metric_sources(complaints: DataFrame) -> dict[str, DataFrame]:
    """Return the complaint metric lookup tables by join key column, in priority order.

    Both are filtered from the same aggregation, which Spark computes once and reuses.
    """
    metrics_df = totals.compute_reporter_metrics(complaints)
    filters_by_key = {
        "cnpj": F.col("is_institution"),
        "group_name": ~F.col("is_institution"),
    }
    return {
        key: metrics_df.filter(condition).select(
            F.col("key").alias(key), *model.METRIC_COLUMNS
        )
        for key, condition in filters_by_key.items()
    }


def build_bank_summary(
    banks: DataFrame, employers: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Enrich each trusted bank with its employer ratings and complaint metrics.

    A bank has one row per employer matched by name, or a single row with null ratings if none
    match. Each metric is looked up by bank id, falls back to the group name, and is otherwise null.
    Complaints are aggregated to one row per key before any join.
    """
    order_columns = get_load_order_columns(employers)
    ratings_df = employers.select(
        employer_name_key().alias("group_name"), *EMPLOYER_COLUMNS, *order_columns
    )
    keyed_banks_df = with_group_name(banks.select(*model.BANK_COLUMNS))
    bank_metrics_df = enrich_with_fallback(
        keyed_banks_df, build_metric_sources(complaints), model.METRIC_COLUMNS
    )
    return enrich_one_to_many(
        bank_metrics_df, ratings_df, ["group_name"], order_columns
    ).select(*SUMMARY_COLUMNS)


def fully_enriched(summary: DataFrame) -> DataFrame:
    """Keep the summary rows that have both an overall rating and a complaint total."""
    complete_df = where_present(summary, ["geral", "total_reclamacoes"])
    return complete_df.select("nome", "geral", "total_reclamacoes", "indice_medio")
