"""Column expressions for parsing the reporter, metrics and period of raw complaint rows.

A period is a zero-based quarter index since year zero, so consecutive quarters differ by one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankloom.functions import ColumnOrName, as_column
from bankloom.functions.ids import pad_key
from bankloom.functions.names import group_name_key
from bankloom.functions.numbers import (
    BRAZILIAN_DECIMAL,
    BRAZILIAN_INTEGER,
    parse_number,
)
from bankloom.functions.text import has_value
from bankloom.model import GROUP, INSTITUTION


def parse_complaint_index() -> Column:
    """Parse `indice`, formatted like `1.234,56`; null if it is missing or invalid."""
    return parse_number("indice", BRAZILIAN_DECIMAL)


def complaint_count(cell: str = "qtd_total") -> Column:
    """Parse a count column, formatted like `1234` or `1.234`; null if it is not an integer."""
    return parse_number(cell, BRAZILIAN_INTEGER)


def is_institution() -> Column:
    """Check whether the row refers to a single institution."""
    return F.col("tipo") == INSTITUTION


def is_group() -> Column:
    """Check whether the row refers to a banking group."""
    return F.col("tipo") == GROUP


def has_entity_key() -> Column:
    """Check whether the row identifies an institution by id or a group by name."""
    return (is_institution() & has_value("cnpj_if")) | (
        is_group() & (group_name_key() != "")
    )


def reporter_key() -> Column:
    """Return the padded id of an institution or the cleaned name of a group."""
    return F.when(is_institution(), pad_key("cnpj_if")).when(
        is_group(), group_name_key()
    )


def has_valid_period() -> Column:
    """Check whether `ano` is four digits and `trimestre` starts with a digit from 1 to 4."""
    return F.col("ano").rlike(r"\A[0-9]{4}\z") & F.substring("trimestre", 1, 1).between(
        "1", "4"
    )


def parse_report_period() -> Column:
    """Return the row's reporting period; null if the year or quarter is malformed."""
    year = F.col("ano").cast("int")
    quarter = F.substring("trimestre", 1, 1).cast("int")
    return F.when(has_valid_period(), year * 4 + quarter - 1)


def date_to_period(date: ColumnOrName) -> Column:
    """Return the period that contains a date or timestamp."""
    return F.year(date) * 4 + F.quarter(date) - 1


def split_period(
    period: ColumnOrName = "period", prefix: str = ""
) -> tuple[Column, Column]:
    """Split a period into `yr` and `qtr` columns, with an optional column name prefix."""
    period = as_column(period)
    return (period / 4).cast("int").alias(f"{prefix}yr"), (period % 4 + 1).alias(
        f"{prefix}qtr"
    )
