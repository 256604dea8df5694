"""Streaming tables built from raw complaint records. Writers are returned unstarted."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bankloom.functions.reports import is_group, is_institution
from bankloom.model import METRIC_COLUMNS, REPORT_COLUMNS
from bankloom.operators.fields import get_accepted_rows, get_rejected_rows
from bankloom.operators.joins import coalesce_source_metrics
from bankloom.operators.sets import union_by_name
from bankloom.operators.skew import skew_splittable_join
from bankloom.plans import delivery, quality, staging, totals, trusted
from bankloom.sources.feeds import COMPLAINTS
from bankloom.storage.keyed import KeyedTable
from bankloom.storage.scratch import materialize
from bankloom.storage.warehouse import Warehouse
from bankloom.streaming.sinks import (
    parquet_append_writer,
    foreach_batch_writer,
    write_batch,
)

# Join keys for matching complaint metrics to banks, in priority order.
_METRIC_KEYS = ("cnpj", "group_name")


def fact_writer(
    complaints_df: DataFrame, details_df: DataFrame, fact_path: str, rejects_path: str
) -> DataStreamWriter:
    """Append valid records, typed and enriched with institution details; quarantine the rest."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            get_rejected_rows(batch_df, COMPLAINTS.fields), rejects_path, batch_id
        )
        fact_df = staging.build_complaint_fact(
            get_accepted_rows(batch_df, COMPLAINTS.fields), details_df, raw=batch_df
        )
        write_batch(fact_df, fact_path, batch_id)

    return foreach_batch_writer(complaints_df, process_batch)


def deduplicated_lines_writer(complaints_df: DataFrame, path: str) -> DataStreamWriter:
    """Append records deduplicated on the report columns, however late the duplicates arrive.

    Deduplication relies only on Spark's state store, which holds one SHA-256 digest per distinct
    record. Each Arrow batch is also deduplicated before the shuffle, so that a heavily repeated
    record does not skew a single task.
    """
    # Length-prefix each value so that nulls and column boundaries are unambiguous in the hash.
    encoded_columns = [
        F.coalesce(
            F.concat(F.octet_length(column).cast("string"), F.lit(":"), column),
            F.lit("-"),
        )
        for column in REPORT_COLUMNS
    ]
    hashed_df = complaints_df.select(
        *REPORT_COLUMNS,
        F.unhex(F.sha2(F.concat(*encoded_columns), 256)).alias("digest"),
    )
    locally_deduped_df = hashed_df.mapInArrow(
        _deduplicate_arrow_batches, hashed_df.schema
    )
    return parquet_append_writer(
        locally_deduped_df.dropDuplicates(["digest"]).drop("digest"), path
    )


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(
            pc.index_in(batch["digest"].unique(), value_set=batch["digest"])
        )


def daily_quality_writer(
    complaints_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Upsert `quality.compute_daily_quality` results by day. Late records update their day."""
    daily_df = quality.compute_daily_quality(complaints_df)
    return daily_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.write(batch_df)
    )


def open_bank_metrics_table(target: Warehouse, name: str) -> KeyedTable:
    """Open a table for `bank_metrics_writer`.

    Sums never revert to null, so a null in a partial update can safely mean unchanged.
    """
    return target.keyed(name, "line_id", patches=True)


def bank_metrics_writer(
    complaints_df: DataFrame, banks_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Upsert complaint metrics for each trusted bank; read them with `read_current_bank_metrics`.

    Spark's state store holds the running sums for each reporter. Each micro-batch emits the sums
    that changed and updates only the affected banks. Metrics matched by CNPJ and by group name are
    stored in separate columns, so the CNPJ metrics take precedence as soon as the first records
    for that CNPJ arrive.
    """
    reporter_metrics_df = totals.compute_reporter_metrics(
        trusted.clean_complaints(complaints_df)
    )
    null_metrics = {
        f"{metric}_by_{key}": F.lit(None).cast(
            reporter_metrics_df.schema[metric].dataType
        )
        for key in _METRIC_KEYS
        for metric in METRIC_COLUMNS
    }
    if not table.exists():
        banks_with_group_df = delivery.with_group_name(
            banks_df.select("line_id", "cnpj", "nome")
        )
        table.write(banks_with_group_df.withColumns(null_metrics))
    bank_keys_df = materialize(
        table.read().select("line_id", *_METRIC_KEYS), "listed_banks"
    )

    def join_metrics_to_banks(key: str, changed_df: DataFrame) -> DataFrame:
        metric_columns = [
            F.col(metric).alias(f"{metric}_by_{key}") for metric in METRIC_COLUMNS
        ]
        matched_df = skew_splittable_join(
            bank_keys_df, changed_df.withColumnRenamed("key", key), [key]
        )
        return matched_df.select("line_id", *metric_columns)

    def upsert_batch(changed_df: DataFrame, _: int) -> None:
        key_filters = zip(_METRIC_KEYS, [is_institution(), is_group()])
        updates_df = union_by_name(
            join_metrics_to_banks(key, changed_df.filter(condition))
            for key, condition in key_filters
        )
        agg_exprs = [F.max(column).alias(column) for column in null_metrics]
        table.write(updates_df.groupBy("line_id").agg(*agg_exprs))

    return foreach_batch_writer(reporter_metrics_df, upsert_batch)


def read_current_bank_metrics(table: KeyedTable) -> DataFrame:
    """Read the `bank_metrics_writer` table, taking each metric by CNPJ or else by group name."""
    return coalesce_source_metrics(table.read(), _METRIC_KEYS, METRIC_COLUMNS).drop(
        "group_name"
    )
