"""Streaming upserts of registry records into the name mapping table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from bankloom.model import MAPPING_COLUMNS
from bankloom.operators.aggregates import last_per_key
from bankloom.plans.registry import filter_valid_records
from bankloom.storage.keyed import KeyedTable
from bankloom.storage.warehouse import Warehouse


def open_name_mapping_table(warehouse: Warehouse, name: str) -> KeyedTable:
    """Open a table that keeps the highest `record_id` per `cnpj`, regardless of write order."""
    return warehouse.keyed(name, "cnpj", order_by=["record_id"])


def name_mapping_writer(records: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts each CNPJ's name into a table from `open_name_mapping_table`.

    Each micro-batch writes one row per CNPJ it contains. It is stateless and never reads the table.
    """
    mapping_df = filter_valid_records(records).select(*MAPPING_COLUMNS, "record_id")
    return mapping_df.writeStream.foreachBatch(
        lambda batch_df, _: table.write(last_per_key(batch_df, ["cnpj"], ["record_id"]))
    )
