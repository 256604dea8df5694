"""Helpers for reading input tables as streams and starting checkpointed streaming queries."""

import math
import threading

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bankloom.session import changed_settings
from bankloom.sources.tables import read_table, table_path
from bankloom.storage import filesystem
from bankloom.storage.parquet import write_parquet
from bankloom.storage.scratch import is_local_mode
from bankloom.storage.warehouse import Warehouse

# A single-file table is split into files of about this size, with enough files for several
# micro-batches so that a restart does not have to reprocess the whole table.
LANDING_FILE_BYTES = 128 << 20
LANDING_BATCHES = 3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each micro-batch's changelog. Full snapshots are uploaded in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra lookup per row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def read_table_stream(
    warehouse: Warehouse, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream with its declared schema.

    A directory is streamed in place, and files added later are picked up. Spark cannot stream a
    single file, so a single-file table is first copied to a landing directory in the warehouse.

    Args:
        files_per_batch: Maximum number of files per micro-batch. Defaults to one per core.
    """
    spark = warehouse.spark
    path = table_path(data_dir, table)
    df = read_table(spark, data_dir, table)
    max_files = files_per_batch or spark.sparkContext.defaultParallelism
    if not filesystem.is_folder(spark, path):
        min_files = math.ceil(
            filesystem.size_in_bytes(spark, path) / LANDING_FILE_BYTES
        )
        path = warehouse.path(f"landing.{table}")
        num_files = max(min_files, LANDING_BATCHES * max_files)
        if not filesystem.is_complete(spark, path):
            write_parquet(df.repartition(num_files, df.columns[0]), path)
    reader = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", max_files)
    # By default, Spark ignores files modified more than a week before the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint for `name` if one exists.

    State grows with key cardinality, so it is kept on disk in RocksDB unless the session overrides it.

    Args:
        state_partitions: Number of state store partitions, fixed permanently on the first start.
            Each one adds overhead to every micro-batch. Defaults to the number of shuffle
            partitions on a cluster, and to the number of cores in local mode.
    """
    spark = warehouse.spark
    settings = {
        key: spark.conf.get(key, default)
        for key, default in _STATE_STORE_SETTINGS.items()
    }
    if state_partitions or is_local_mode(spark):
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            state_partitions or spark.sparkContext.defaultParallelism
        )
    # A query copies the session config when it starts.
    with _QUERY_START_LOCK, changed_settings(spark, settings):
        return writer.option(
            "checkpointLocation", warehouse.path(f"checkpoints.{name}")
        ).start()


def run_available_now(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    state_partitions: int | None = None,
) -> None:
    """Run a streaming query until it has processed all currently available data."""
    start(
        writer.trigger(availableNow=True), warehouse, name, state_partitions
    ).awaitTermination()
