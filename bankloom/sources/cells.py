"""Column expressions for parsing delimited lines whose layout is defined by their file's header."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankloom.functions.text import replace_text
from bankloom.operators.headers import MISREAD_DASH

_QUOTED_CELL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def has_content(line: Column) -> Column:
    """Return whether a line contains anything other than spaces and tabs."""
    return F.btrim(line, F.lit(" \t")) != ""


def split_cells(line: Column, separator: str) -> Column:
    """Split a line into a variable-length array of cells.

    A double-quoted cell may contain the separator and backslash-escaped quotes.
    """
    sep = re.escape(separator)
    cell_pattern = F.lit(f"(?s)({_QUOTED_CELL_PATTERN}|[^{sep}]*){sep}")
    cells = F.regexp_extract_all(F.concat(line, F.lit(separator)), cell_pattern)
    return F.when(line.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(line, sep)
    )


def parse_header(header: Column, separator: str) -> Column:
    """Split a header line into column names, with mis-encoded dashes repaired."""
    return split_cells(replace_text(header, MISREAD_DASH, "-"), separator)


def find_header_positions(headers: Iterable[str]) -> Column:
    """Return each header's first zero-based index in the `names` array, or -1 if it is absent."""
    positions = [F.array_position("names", header) - 1 for header in headers]
    return F.array(*positions).cast("array<int>")


def select_cells_by_position(columns: Iterable[str]) -> list[Column]:
    """Select from the `cells` array at the indexes in `places`. Empty and missing cells are null."""
    return [
        F.nullif(F.get("cells", F.col("places")[index]), F.lit("")).alias(column)
        for index, column in enumerate(columns)
    ]


def _unquote(cell: Column) -> Column:
    unquoted = F.regexp_replace(
        F.substring(cell, 2, F.length(cell) - 2), r'\\(["\\])', "$1"
    )
    return F.when(cell.rlike(rf"(?s)\A{_QUOTED_CELL_PATTERN}\z"), unquoted).otherwise(
        cell
    )
