"""Helpers for adding intermediate columns without colliding with the caller's column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.functions import ColumnOrName, as_column


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def fingerprint(text: ColumnOrName = "text") -> Column:
    """Return a 16-byte content hash of the text, with negligible collision probability."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def document_key() -> Column:
    """Return a composite key of ID and text fingerprint, which tolerates null or duplicate IDs.

    Duplicate texts with different IDs get different keys, so they do not skew joins on this key.
    """
    return F.struct("doc_id", fingerprint().alias("fingerprint"))


def pack_rows(df: DataFrame, **extra_columns: ColumnOrName) -> DataFrame:
    """Pack all columns into a `row` struct and add the extra columns alongside it."""
    return df.select(F.struct("*").alias("row"), *_alias_columns(extra_columns))


def unpack_rows(packed_df: DataFrame, **result_columns: ColumnOrName) -> DataFrame:
    """Restore the packed columns and add result columns, replacing any of the same name in place."""
    # Use a separate select, or a name in a result expression could resolve to a restored column.
    computed = packed_df.select("row", *_alias_columns(result_columns))
    new_columns = {name: computed[name] for name in result_columns}
    restored_columns = [
        new_columns.pop(name.lower(), computed["row"].getField(name).alias(name))
        for name in packed_df.schema["row"].dataType.names
    ]
    return computed.select(*restored_columns, *new_columns.values())


def pushdown_barrier(expression: Column) -> Column:
    """Wrap an expensive expression so that Spark cannot inline it into downstream filters."""
    return F.explode(F.array(expression))


def _alias_columns(columns: dict[str, ColumnOrName]) -> list[Column]:
    return [as_column(column).alias(name) for name, column in columns.items()]
