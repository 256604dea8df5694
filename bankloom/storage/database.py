"""Read and load relational tables over JDBC."""

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from bankloom.storage.filesystem import qualify_path
from bankloom.storage.scratch import is_local_mode, new_scratch_path

BATCH_SIZE = 1000
MAX_CONNECTIONS = 16
MAX_LOAD_ATTEMPTS = 3

# Maps environment variables to JDBC options.
_DRIVER_OPTION = "driver"
_ENV_VAR_TO_OPTION = {
    "DB_USER": "user",
    "DB_PASSWORD": "password",
    "DB_JDBC_CLASS": _DRIVER_OPTION,
}

# The SQL type for unbounded text, and aliases that normalize vendor-specific type names.
LONG_TEXT_TYPE = "TEXT"
_TYPE_ALIASES = {
    "clob": "text",
    "decimal": "numeric",
    "float8": "double",
    "int8": "bigint",
}

# Derby casts long text only to this type, its widest that supports comparison and assignment.
_MAX_VARCHAR_TYPE = "VARCHAR(32672)"


@dataclass(frozen=True)
class Database:
    """A JDBC database. Its driver must be on Spark's classpath.

    Attributes:
        options: Additional options for Spark's JDBC source, such as `user` and `password`.
        batch_rows: Number of rows per write batch or fetch.
        max_connections: Maximum number of tasks that write to the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_rows: int = BATCH_SIZE
    max_connections: int = MAX_CONNECTIONS

    @classmethod
    def from_environment(
        cls, spark: SparkSession, env: Mapping[str, str] = os.environ
    ) -> "Database | None":
        """Return the database configured by environment variables, or None if there is none.

        Uses the JDBC URL in `DB_URL` if set, otherwise builds a PostgreSQL URL from `DB_HOST`,
        `DB_PORT` and `DB_NAME`. Credentials come from `DB_USER` and `DB_PASSWORD`.
        """
        options = {
            option: env[env_var]
            for env_var, option in _ENV_VAR_TO_OPTION.items()
            if env_var in env
        }
        if "DB_URL" in env:
            return cls(spark, env["DB_URL"], options)
        if "DB_HOST" not in env:
            return None
        server = f"{env['DB_HOST']}:{env.get('DB_PORT', '5432')}"
        options.setdefault(_DRIVER_OPTION, "org.postgresql.Driver")
        return cls(
            spark, f"jdbc:postgresql://{server}/{env.get('DB_NAME', '')}", options
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a new embedded Derby database for trial runs, visible only to this process.

        It is stored in the scratch directory if that is local, and in memory otherwise.
        """
        if not is_local_mode(spark):
            raise RuntimeError(
                "executors cannot reach an embedded database: set DB_URL or DB_HOST"
            )
        scheme, path = qualify_path(spark, new_scratch_path(spark, "database")).split(
            ":", 1
        )
        location = path if scheme == "file" else f"memory:{uuid.uuid4().hex}"
        spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
        # Disable predicate pushdown: Spark stores strings as CLOB, which Derby cannot compare.
        return cls(
            spark, f"jdbc:derby:{location};create=true", {"pushDownPredicate": "false"}
        )

    def ensure_schema(self, schema: str) -> None:
        """Create a schema if it does not exist. Derby does so implicitly with the first table."""
        if not self._is_derby():
            self.execute(f"CREATE SCHEMA IF NOT EXISTS {schema}")

    def ensure_table(self, table: str, schema: StructType) -> None:
        """Create a table from a Spark schema if it does not exist. Existing rows are preserved."""
        columns = [
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        self._write(self.spark.range(0).select(columns), table, "ignore")

    def declare_table(self, table: str, column_types: Mapping[str, str]) -> None:
        """Create a table with the given SQL column types if it does not exist."""
        text_type = "CLOB" if self._is_derby() else LONG_TEXT_TYPE
        column_defs = [
            f'"{name}" {text_type if sql_type == LONG_TEXT_TYPE else sql_type}'
            for name, sql_type in column_types.items()
        ]
        try:
            self.column_types(table)
        except Py4JJavaError:
            self.execute(f"CREATE TABLE {table} ({', '.join(column_defs)})")

    def column_types(self, table: str) -> dict[str, tuple[str, int | None]]:
        """Return each column's lowercase type name and its length (None unless varchar)."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            )
            metadata, types = result_set.getMetaData(), {}
            for index in range(1, metadata.getColumnCount() + 1):
                type_name = metadata.getColumnTypeName(index).lower()
                length = (
                    metadata.getPrecision(index) if type_name == "varchar" else None
                )
                types[metadata.getColumnName(index)] = (
                    _TYPE_ALIASES.get(type_name, type_name),
                    length,
                )
        return types

    def replace(self, df: DataFrame, table: str) -> None:
        """Drop, recreate and load a table. `df` is evaluated twice, so it should be materialized.

        Each task writes in one transaction. If an executor is lost just after committing, its task
        is rerun and inserts duplicates, so the load is retried when the row counts do not match.
        """
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._write(df, table, "overwrite")
            (actual_count,) = self._values(f"SELECT COUNT(*) FROM {table}")
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {actual_count} rows instead of {expected_count}"
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a table, creating it if needed. The table is never truncated.

        Each load is atomic and inserts its rows exactly once. There is no deduplication across
        loads: rows that appear in two loads are stored twice.
        """
        self.ensure_table(table, df.schema)
        self.load(df, table, append=True)

    def load(self, df: DataFrame, table: str, append: bool = False) -> None:
        """Overwrite or append to an existing table, preserving its declared column types.

        Rows are written to a per-load staging table and then copied into `table` in one
        transaction, so a failed load changes nothing. Strings that are too long raise an error.
        """
        column_types = self.column_types(table)
        quoted_names = [f'"{column}"' for column in df.columns]
        select_exprs = [
            (
                f"CAST({name} AS {_MAX_VARCHAR_TYPE})"
                if column_types[column][1] and self._is_derby()
                else name
            )
            for column, name in zip(df.columns, quoted_names)
        ]
        with self._load_table(table, df.schema) as staging_table:
            self.replace(df, staging_table)
            select_sql = f"SELECT {', '.join(select_exprs)} FROM {staging_table}"
            insert_sql = f"INSERT INTO {table} ({', '.join(quoted_names)}) {select_sql}"
            self.execute(
                *([insert_sql] if append else [f"DELETE FROM {table}", insert_sql])
            )

    def query(self, sql: str) -> DataFrame:
        """Read the result of a SQL query over a single connection."""
        reader = self.spark.read.format("jdbc")
        return reader.options(url=self.url, query=sql, **self._read_options()).load()

    def read(
        self,
        table: str,
        partition_column: str,
        slices: int = 4,
        cuts: Sequence | None = None,
    ) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on `partition_column`.

        Unless `cuts` are given, the partition boundaries are the column's quantiles, which keeps
        partitions balanced on skewed data. Rows with the same value always share a partition.
        The outer ranges are unbounded and the first includes nulls, so each row is read once.
        """
        key = f'"{partition_column}"'
        if isinstance(
            self.query(f"SELECT {key} FROM {table}").schema[0].dataType, StringType
        ):
            key = f"CAST({key} AS VARCHAR(64))"
        boundaries = self._quantiles(table, key, slices) if cuts is None else cuts
        predicates = []
        for lower, upper in pairwise(
            [None, *dict.fromkeys(map(_sql_literal, boundaries)), None]
        ):
            upper_clause = f"{key} < {upper}" if upper else "1 = 1"
            predicates.append(
                f"{key} >= {lower} AND {upper_clause}"
                if lower
                else f"({key} IS NULL OR {upper_clause})"
            )
        options = self._read_options()
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def execute(self, *statements: str) -> None:
        """Execute DDL or DML statements in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    def _quantiles(self, table: str, key: str, slices: int) -> list:
        """Compute balanced partition boundaries in the database, using a single sort."""
        if slices < 2:
            return []
        row_count, non_null_count = self._values(
            f"SELECT COUNT(*), COUNT({key}) FROM {table}"
        )
        # Non-null rows that fit in the first partition after the nulls; the rest are split evenly.
        offset = max(0, row_count // slices - (row_count - non_null_count))
        positions = [
            offset + 1 + (non_null_count - offset) * i // (slices - 1)
            for i in range(slices - 1)
        ]
        values_sql = f"SELECT {key} AS cut FROM {table} WHERE {key} IS NOT NULL"
        order_by = "ORDER BY cut"
        if self._is_derby():
            # Derby does not support ORDER BY in a window. It numbers rows in subquery order.
            values_sql = f"{values_sql} {order_by}"
            order_by = ""
        ranked_sql = f"SELECT cut, ROW_NUMBER() OVER ({order_by}) AS place FROM ({values_sql}) filled"
        is_boundary = f"place IN ({', '.join(map(str, positions))})"
        return self._values(
            f"SELECT cut FROM ({ranked_sql}) numbered WHERE {is_boundary} ORDER BY place"
        )

    def _values(self, sql: str) -> list:
        """Fetch a small query result as a flat, row-major list without running a Spark job."""
        with self._connection() as connection:
            result_set, values = connection.createStatement().executeQuery(sql), []
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                values += map(result_set.getObject, column_indexes)
        return values

    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a connection via Spark's JDBC dialect. Uncommitted work is rolled back on exit."""
        jvm = self.spark._jvm
        parameters = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "none"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            parameters
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

    @contextmanager
    def _load_table(self, target_table: str, schema: StructType) -> Iterator[str]:
        """Create a uniquely named staging table and drop it on exit."""
        staging_table = f"{target_table}_load_{uuid.uuid4().hex[:12]}"
        self.ensure_table(staging_table, schema)
        try:
            yield staging_table
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        write_options = {
            "batchsize": str(self.batch_rows),
            "numPartitions": str(self.max_connections),
        }
        df.write.jdbc(self.url, table, mode, {**self.options, **write_options})

    def _read_options(self) -> dict[str, str]:
        """Return read options with a fetch size; some drivers otherwise buffer the whole result."""
        return {"fetchsize": str(self.batch_rows), **self.options}


def _sql_literal(value: object) -> str:
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )
