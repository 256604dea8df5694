"""Schemas and readers for the input tables, each a Parquet file or folder named `<table>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from bankloom.model import (
    BANK_COLUMNS,
    EMPLOYER_BY_ID_COLUMNS,
    EMPLOYER_BY_SEGMENT_COLUMNS,
    REPORT_COLUMNS,
)


def text_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema that declares every column as a string."""
    return ", ".join(f"`{column}` string" for column in columns)


SCHEMAS = {
    "banks": f"line_id bigint, {text_schema(BANK_COLUMNS)}",
    "employers_by_segment": f"line_id bigint, {text_schema(EMPLOYER_BY_SEGMENT_COLUMNS)}",
    "employers_by_id": f"line_id bigint, {text_schema(EMPLOYER_BY_ID_COLUMNS)}",
    "employer_denylist": "employer_name string, reason string",
    "match_reviews": "line_id bigint, reviewer string, is_match boolean",
    "complaints": (
        "line_id bigint, source_file string, received_at timestamp_ntz, "
        f"{text_schema(REPORT_COLUMNS)}, unnamed_14 string"
    ),
    "registry": "record_id bigint, base_date date, codigo_cnpj8 string, nome_entidade string",
    "registry_pages": "page_id bigint, response_json string",
    "source_files": "file_id bigint, feed string, file_name string, file_bytes binary",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read input tables with inferred schemas, keyed by table name, for schema drift checks."""
    return {table: spark.read.parquet(table_path(data_dir, table)) for table in tables}


def get_load_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a row and define load order; higher values are more recent.

    `line_id` is unique across an input table, but only within each file for rows read from files.
    """
    return ["file_id", "line_id"] if "file_id" in df.columns else ["line_id"]
