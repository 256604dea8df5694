"""File compaction and partition rewrites for stored complaint tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.functions.reports import parse_report_period, split_period
from bankloom.jobs.inputs import JobInputs
from bankloom.model import REPORT_COLUMNS
from bankloom.operators.aggregates import first_per_key
from bankloom.plans import trusted
from bankloom.storage import parquet
from bankloom.storage.warehouse import Warehouse

QUARTER_PARTITION_COLUMNS = ["yr", "qtr"]


def compact_trusted_complaints(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    rows_per_file: int = parquet.ROWS_PER_FILE,
) -> DataFrame:
    """Write trusted complaints partitioned by source file, compact them, and return statistics."""
    target = target or Warehouse.scratch(spark)
    complaints = trusted.clean_complaints(
        JobInputs(spark, data_dir)["complaints"], keep=["source_file"]
    )
    partitioned_path = target.path("trusted.complaints_by_file")
    compacted_path = target.path("trusted.complaints_compacted")
    partitioned = parquet.write_parquet(
        complaints, partitioned_path, ["source_file"]
    ).drop("source_file")
    compacted = parquet.write_compacted(
        partitioned, compacted_path, rows_per_file=rows_per_file
    )
    return compacted.agg(
        F.lit(len(compacted.inputFiles())).cast("bigint").alias("data_files"),
        F.count("*").alias("row_count"),
        F.count_distinct("line_id").alias("distinct_lines"),
        F.count("indice").alias("rows_with_index"),
        F.avg("indice").alias("indice_medio"),
    )


def write_partitioned_by_quarter(complaints: DataFrame, path: str) -> DataFrame:
    """Write raw rows partitioned by year and quarter; both are 0 if either is malformed."""
    with_quarter = complaints.select("*", *split_period(parse_report_period())).fillna(
        0, QUARTER_PARTITION_COLUMNS
    )
    return parquet.write_parquet(with_quarter, path, QUARTER_PARTITION_COLUMNS)


def deduplicate_quarter_partition(
    stored: DataFrame, path: str, year: int, quarter: int
) -> DataFrame:
    """Deduplicate one `write_partitioned_by_quarter` partition in place, keeping first occurrences."""
    partition_rows = stored.filter((F.col("yr") == year) & (F.col("qtr") == quarter))
    deduplicated = first_per_key(partition_rows, REPORT_COLUMNS, ["line_id"])
    return parquet.overwrite_partitions(deduplicated, path, QUARTER_PARTITION_COLUMNS)


def rewrite_one_quarter(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Write complaints by quarter, deduplicate the latest partition, and return partition stats."""
    path = (target or Warehouse.scratch(spark)).path("raw.complaints_by_quarter")
    stored = write_partitioned_by_quarter(
        JobInputs(spark, data_dir)["complaints"], path
    )
    year, quarter = stored.agg(F.max(F.struct(*QUARTER_PARTITION_COLUMNS))).first()[
        0
    ] or (0, 0)
    return (
        deduplicate_quarter_partition(stored, path, year, quarter)
        .groupBy(*QUARTER_PARTITION_COLUMNS)
        .agg(F.count("*").alias("row_count"), F.max("line_id").alias("max_line_id"))
        .withColumn("rewritten", (F.col("yr") == year) & (F.col("qtr") == quarter))
    )


JOBS = (compact_trusted_complaints, rewrite_one_quarter)
