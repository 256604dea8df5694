"""Parquet writers. Overwrites return the stored table, so downstream steps do not recompute it."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from bankloom.storage import filesystem

ROWS_PER_FILE = 1_000_000


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or replace the table at `path`. A failed write leaves the existing table unchanged."""
    with filesystem.replacing(rows.sparkSession, path) as output_path:
        rows.write.parquet(output_path, partitionBy=list(partition_by))
    return _read_back(rows, path)


def append_idempotent(rows: DataFrame, path: str, load_id: str) -> None:
    """Append rows to the table at `path`, unless they were already appended under `load_id`.

    The rows are committed to a hidden per-load staging folder, and its files are then moved into
    the table. The folder is kept as a commit marker, so a retry moves only the remaining files.
    """
    spark = rows.sparkSession
    staging_path = f"{path}/_loads/{load_id}"
    if not filesystem.is_complete(spark, staging_path):
        write_parquet(rows, staging_path)
    for part_file in filesystem.glob(spark, f"{staging_path}/part-*"):
        filesystem.move(spark, part_file, f"{path}/{part_file.rsplit('/', 1)[1]}")


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite.

    The new files are swapped in after the last task finishes, so `rows` may be derived from the
    partitions that it overwrites.
    """
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return _read_back(rows, path)


def write_compacted(
    rows: DataFrame,
    path: str,
    num_files: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Overwrite the table at `path` with `num_files` evenly sized files, or as many as needed.

    Uses `repartition` because `coalesce` would also reduce the parallelism of the upstream stage,
    down to a single task when writing one file.
    """
    if num_files is None:
        num_files = max(1, math.ceil(rows.count() / rows_per_file))
    return write_parquet(rows.repartition(num_files), path)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
