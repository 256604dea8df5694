"""Jobs on the official name registry."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.jobs.inputs import JobInputs
from bankloom.plans import registry
from bankloom.sources import json_documents
from bankloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def unreadable_registry_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unparseable responses that must be downloaded again, with the reason for each."""
    return json_documents.find_unparseable_responses(
        JobInputs(spark, data_dir)["registry_pages"]
    )


def registry_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of each id, with the validity date range of each name."""
    return registry.build_name_history(JobInputs(spark, data_dir)["registry"])


def registry_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the institutions added, removed or renamed between consecutive snapshots."""
    return registry.diff_snapshots(JobInputs(spark, data_dir)["registry"])


def official_name_at_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each complaint row to the official name as of the time the row was received."""
    inputs = JobInputs(spark, data_dir)
    return registry.join_official_name_as_of_report(
        inputs["complaints"], inputs["registry"]
    )


JOBS = (
    unreadable_registry_pages,
    registry_name_history,
    registry_snapshot_diff,
    official_name_at_report,
)
