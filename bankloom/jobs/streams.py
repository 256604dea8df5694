"""Streaming jobs. Each processes the data that arrived since its last run on the target, then stops.

`batch` is the maximum number of files per micro-batch and defaults to one per core. To run a job
continuously, pass its writer from `bankloom.streaming` to `running.start` instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.jobs.inputs import JobInputs
from bankloom.model import NOT_APPLICABLE, REPORT_COLUMNS
from bankloom.plans import staging, trusted
from bankloom.sources import feeds
from bankloom.sources.archive import ArchivedDelivery
from bankloom.storage.scratch import materialize
from bankloom.storage.warehouse import Warehouse
from bankloom.streaming import complaints, registry
from bankloom.streaming.running import read_table_stream, run_available_now
from bankloom.streaming.sinks import parquet_append_writer


def stream_complaint_files(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Append the cleaned rows of each new report file to a table and return per-file statistics."""
    target = target or Warehouse.scratch(spark)
    path = target.path("live.file_complaints")
    archive = ArchivedDelivery(
        read_table_stream(target, data_dir, "source_files", batch)
    )
    cleaned = trusted.clean_complaints(
        archive.lines(feeds.COMPLAINTS), keep=["file_name"]
    )
    run_available_now(parquet_append_writer(cleaned, path), target, "file_complaints")
    stored = spark.read.schema(cleaned.schema).parquet(path)
    return stored.groupBy("file_id", "file_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("cnpj_if") == NOT_APPLICABLE).alias("rows_without_id"),
        F.count_if("indice_disponivel").alias("rows_with_index"),
        F.avg("indice").alias("indice_medio"),
    )


def stream_clean_complaints(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Clean incoming complaint rows and append them to a trusted table."""
    target = target or Warehouse.scratch(spark)
    path = target.path("live.complaints")
    cleaned = trusted.clean_complaints(
        read_table_stream(target, data_dir, "complaints", batch)
    )
    run_available_now(parquet_append_writer(cleaned, path), target, "complaints")
    return spark.read.schema(cleaned.schema).parquet(path)


def stream_complaint_fact(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Cast incoming complaint rows, quarantine invalid ones, and append the rest to a fact table."""
    target = target or Warehouse.scratch(spark)
    fact_path = target.path("live.fact")
    rejects_path = target.path("live.rejected_complaints")
    details = materialize(
        JobInputs(spark, data_dir).institution_details(), "institution_details"
    )
    complaint_stream = read_table_stream(target, data_dir, "complaints", batch)
    run_available_now(
        complaints.fact_writer(complaint_stream, details, fact_path, rejects_path),
        target,
        "fact",
    )
    fact_columns = ["ano", "trimestre", "indice", "qtd_total"]
    return spark.read.parquet(fact_path).select(
        "line_id",
        *fact_columns,
        staging.FACT_KEY,
        *staging.BANK_DETAIL_COLUMNS,
        *staging.EMPLOYER_DETAIL_COLUMNS
    )


def stream_bank_summary(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Incrementally update each bank's complaint metrics from incoming rows."""
    target = target or Warehouse.scratch(spark)
    table = complaints.open_bank_metrics_table(target, "live.bank_metrics")
    complaint_stream = read_table_stream(target, data_dir, "complaints", batch)
    banks = JobInputs(spark, data_dir).trusted_banks()
    run_available_now(
        complaints.bank_metrics_writer(complaint_stream, banks, table),
        target,
        "bank_metrics",
    )
    return complaints.read_current_bank_metrics(table)


def stream_name_mapping(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Upsert each id's official name from registry records, handling late and duplicate records."""
    target = target or Warehouse.scratch(spark)
    table = registry.open_name_mapping_table(target, "live.name_map")
    registry_stream = read_table_stream(target, data_dir, "registry", batch)
    run_available_now(
        registry.name_mapping_writer(registry_stream, table), target, "name_map"
    )
    return table.read()


def stream_dedupe_complaints(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Deduplicate incoming complaint rows, appending the first occurrence of each to a table."""
    target = target or Warehouse.scratch(spark)
    path = target.path("live.distinct_complaints")
    complaint_stream = read_table_stream(target, data_dir, "complaints", batch)
    run_available_now(
        complaints.deduplicated_lines_writer(complaint_stream, path),
        target,
        "distinct_complaints",
    )
    return spark.read.parquet(path).select(*REPORT_COLUMNS)


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Compute daily counts of incoming complaint rows: total, missing id, missing index and overdue."""
    target = target or Warehouse.scratch(spark)
    table = target.keyed("live.daily_quality", "received_day")
    complaint_stream = read_table_stream(target, data_dir, "complaints", batch)
    writer = complaints.daily_quality_writer(complaint_stream, table)
    # The state holds one row per day regardless of input volume, so a few partitions are enough.
    run_available_now(writer, target, "daily_quality", state_partitions=4)
    return table.read()


JOBS = (
    stream_complaint_files,
    stream_clean_complaints,
    stream_complaint_fact,
    stream_bank_summary,
    stream_name_mapping,
    stream_dedupe_complaints,
    stream_daily_quality,
)
