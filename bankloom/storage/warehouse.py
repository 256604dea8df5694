"""Job output storage: Parquet folders under one root, registered as tables in the Spark catalog."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from bankloom.session import run_concurrently
from bankloom.storage import filesystem
from bankloom.storage.database import Database
from bankloom.storage.keyed import KeyedTable
from bankloom.storage.parquet import append_idempotent, write_parquet
from bankloom.storage.scratch import new_scratch_path
from bankloom.storage.versioned import VersionedTable


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables named `layer.table` and stored at `root/layer/table`.

    Tables are external, so one write serves both SQL users and plain Parquet readers, and a
    session without a metastore can still find data from earlier runs. New data is staged next to
    the table and swapped in only when complete, so a failed job leaves the last good data intact.

    Attributes:
        prefix: Prepended to each layer name in the catalog. Warehouses with different roots need
            different prefixes to share a catalog.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the session's shared scratch directory."""
        root = new_scratch_path(spark, "run")
        return cls(spark, root, prefix=root.rsplit("/", 1)[1] + "_")

    def path(self, name: str) -> str:
        """Return the storage path of a layer or table."""
        return "/".join([self._qualified_root, *name.split(".")])

    def ensure_layers(self, *layers: str) -> None:
        """Create a catalog schema for each layer if it does not exist."""
        for layer in layers:
            self.spark.sql(
                "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
                args={"name": self.prefix + layer, "folder": self.path(layer)},
            )

    def ensure_table(self, table: str, schema: StructType) -> None:
        """Create a table with the given schema if it does not exist, keeping any existing data."""
        self._check_own(table)
        if not self._is_registered(table):
            filesystem.make_folder(self.spark, self.path(table))
            self._register(table, schema)

    def load(
        self,
        df: DataFrame,
        table: str,
        append: bool = False,
        load_id: str | None = None,
    ) -> DataFrame:
        """Overwrite or append to a table, preserving its schema, and return the stored table.

        Appends with the same `load_id` are idempotent, so they are safe to retry.
        """
        if self._is_registered(table):
            target_schema = self.table(table).schema
            df = df.select(target_schema.names).to(target_schema)
        if not append:
            return self.publish(df, table)
        self.ensure_table(table, df.schema)
        append_idempotent(df, self.path(table), load_id or uuid.uuid4().hex)
        self.spark.catalog.refreshTable(self.prefix + table)
        return self.table(table)

    def publish(self, df: DataFrame, table: str) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored table.

        The table is registered in the catalog only after the write completes.
        """
        self._check_own(table)
        stored_df = write_parquet(df, self.path(table))
        if not self._is_registered(table):
            self._register(table, stored_df.schema)
        elif self.table(table).dtypes == stored_df.dtypes:
            self.spark.catalog.refreshTable(self.prefix + table)
        else:
            # The table is external, so this drops only its metadata, not its files.
            self.spark.sql("DROP TABLE IDENTIFIER(?)", args=[self.prefix + table])
            self._register(table, stored_df.schema)
        return stored_df

    def publish_layer(
        self, layer: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Publish independent tables concurrently and return them by name."""
        self.ensure_layers(layer)
        tasks = {
            name: partial(self.publish, tables[name], f"{layer}.{name}")
            for name in tables
        }
        return run_concurrently(self.spark, tasks)

    def stored(self, table: str) -> DataFrame:
        """Read a published table directly from its path, even if another session wrote it."""
        if not filesystem.is_complete(self.spark, self.path(table)):
            raise FileNotFoundError(f"{table} has not been published to {self.root}")
        return self.spark.read.parquet(self.path(table))

    def table(self, table: str) -> DataFrame:
        """Read a table through the catalog."""
        return self.spark.table(self.prefix + table)

    def copy_to(self, database: Database, tables: Iterable[str]) -> None:
        """Copy tables to a database with one schema per layer, replacing any of the same name."""
        for table in tables:
            database.ensure_schema(_get_layer(table))
            database.replace(self.table(table), table)

    def versioned(self, table: str, part: Column | None = None) -> VersionedTable:
        """Open a versioned table for merges. Its data paths change, so it is not in the catalog."""
        return VersionedTable(self.spark, self.path(table), part)

    def keyed(
        self, table: str, key: str, order_by: Sequence[str] = (), patches: bool = False
    ) -> KeyedTable:
        """Open a table with one row per key for delta-based upserts. It is not in the catalog."""
        return KeyedTable(self.spark, self.path(table), key, order_by, patches)

    def _register(self, table: str, schema: StructType) -> None:
        if not self.spark.catalog.databaseExists(self.prefix + _get_layer(table)):
            self.ensure_layers(_get_layer(table))
        self.spark.catalog.createTable(
            self.prefix + table, self.path(table), "parquet", schema
        )

    def _is_registered(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.prefix + table)

    def _check_own(self, table: str) -> None:
        """Raise if the table's name or path is used by anything but this warehouse's table."""
        name, path = self.prefix + table, self.path(table)
        filesystem.check_safe_to_overwrite(self.spark, path)
        if self._is_registered(table):
            metadata_df = self.spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", args=[name]
            )
            location = json.loads(metadata_df.first()[0])["location"]
            if filesystem.qualify_path(self.spark, location) != path:
                raise ValueError(
                    f"{name} lies in {location}; give this warehouse another prefix"
                )

    @cached_property
    def _qualified_root(self) -> str:
        """Return the fully qualified root path.

        The catalog would resolve a relative path against its own directory, not the working one.
        """
        return filesystem.qualify_path(self.spark, self.root)


def _get_layer(table: str) -> str:
    return table.split(".")[0]
