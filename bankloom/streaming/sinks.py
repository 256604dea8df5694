"""Streaming sinks with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from bankloom.storage.parquet import write_parquet


def parquet_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Return a Parquet append writer. Spark's metadata log hides files from uncommitted batches."""
    return df.writeStream.format("parquet").option("path", path)


def foreach_batch_writer(
    df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return an update-mode writer that calls `handler` per batch, cached to avoid recomputation."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # State is committed only if every partition is computed, and `handler` may not read all.
            batch_df.count()
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return df.writeStream.outputMode("update").foreachBatch(process_batch)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch idempotently to its own `batch_id` partition, which a retry overwrites."""
    write_parquet(df, f"{path}/batch_id={batch_id}")
