"""Audit a published warehouse using only its stored tables, without reading the source files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.functions.text import has_encoding_errors
from bankloom.jobs import layers
from bankloom.operators.profiling import count_where
from bankloom.operators.sets import union_by_name, union_with_source_label
from bankloom.plans import coverage, delivery
from bankloom.storage.warehouse import Warehouse


class Audit(NamedTuple):
    """The results of an audit.

    Attributes:
        checks: A count, `check_value`, for each `table_name` and `check_name`.
        unmatched_employers: The stored employers with no matching bank.
        fully_enriched: The delivery rows that have both a rating and a complaint total.
    """

    checks: DataFrame
    unmatched_employers: DataFrame
    fully_enriched: DataFrame


def audit_layers(target: Warehouse) -> Audit:
    """Compute row counts, data quality checks and join coverage for the trusted and delivery tables.

    The audit is read-only and uses the current state of each table. A missing table raises an error.
    """
    banks, employers, complaints = (
        target.stored(f"trusted.{name}") for name in layers.LAYERS["trusted"]
    )
    summary = target.stored(layers.SUMMARY_TABLE)
    unmatched = coverage.unmatched_employers(employers, banks)
    key_coverage = coverage.compute_key_coverage(banks, complaints)
    all_rows = {"rows": F.lit(True)}
    metrics_by_table = {
        "banks": [
            count_where(
                banks, all_rows | {"garbled_name": has_encoding_errors("nome")}
            ),
            key_coverage.select("bank_ids"),
        ],
        "employers": [
            coverage.compute_employer_match_rate(employers, banks)
            .withColumnRenamed("employer_rows", "rows")
            .withColumn("unmatched_rows", F.col("joined_rows") - F.col("matched_rows"))
            .drop("match_rate")
        ],
        "complaints": [
            count_where(
                complaints,
                all_rows | {"index_unavailable": ~F.col("indice_disponivel")},
            ),
            key_coverage.select("complaint_ids", "common_ids"),
        ],
        "delivery": [
            coverage.compute_enrichment_coverage(banks, summary)
            .withColumnRenamed("summary_rows", "rows")
            .drop("bank_rows")
        ],
    }
    checks = {
        table: union_by_name(
            df.unpivot([], df.columns, "check_name", "check_value") for df in metric_dfs
        )
        for table, metric_dfs in metrics_by_table.items()
    }
    return Audit(
        union_with_source_label(checks, "table_name"),
        unmatched,
        delivery.fully_enriched(summary),
    )


def audit_published_layers(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Publish all layers, then audit the stored tables and return the check results."""
    target = target or Warehouse.scratch(spark)
    layers.publish_layers(spark, data_dir, target)
    return audit_layers(target).checks


JOBS = (audit_published_layers,)
