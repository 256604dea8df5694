"""Approximate aggregations for inexpensive checks before or between the exact jobs."""

from pyspark.sql import DataFrame, SparkSession

from bankloom.jobs.inputs import JobInputs
from bankloom.plans import estimates
from bankloom.storage.warehouse import Warehouse

ID_COLUMNS = {
    "banks": "cnpj",
    "complaints": "cnpj_if",
    "employers_by_id": "cnpj",
    "registry": "codigo_cnpj8",
}


def approx_distinct_institutions(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Write an id sketch per source file and estimate distinct id counts per file and overall."""
    sketches = estimates.build_id_sketches(JobInputs(spark, data_dir)["complaints"])
    stored_sketches = (target or Warehouse.scratch(spark)).publish(
        sketches, "sketches.institution_ids"
    )
    return estimates.distinct_ids(stored_sketches)


def approx_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many ids each pair of sources has in common."""
    inputs = JobInputs(spark, data_dir)
    ids_by_table = {
        table: inputs[table].select(column) for table, column in ID_COLUMNS.items()
    }
    return estimates.estimate_key_overlaps(ids_by_table)


def approx_index_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of the complaint index per quarter."""
    return estimates.estimate_index_quantiles(JobInputs(spark, data_dir)["complaints"])


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Find the institutions and groups that account for a large share of all complaint rows.

    The default allows for estimation error: it finds every key with a share of at least 1% and
    none below 0.5%.
    """
    return estimates.find_hot_reporters(
        JobInputs(spark, data_dir)["complaints"], min_share
    )


JOBS = (
    approx_distinct_institutions,
    approx_key_coverage,
    approx_index_quantiles,
    approx_hot_keys,
)
