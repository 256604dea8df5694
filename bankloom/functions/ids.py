"""Zero-padding for ids whose leading zeros were dropped by spreadsheets."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankloom.functions import ColumnOrName
from bankloom.functions.text import strip_to_null
from bankloom.model import ID_WIDTH

Overflow = Literal["keep", "first", "last"]


def pad_key(
    key: ColumnOrName, width: int = ID_WIDTH, overflow: Overflow = "keep"
) -> Column:
    """Strip an id and left-pad it with zeros.

    A null or blank id returns null rather than all zeros, which is a real institution's id. An id
    longer than `width` is left intact (`keep`) or truncated to its `first` or `last` characters.
    """
    key = strip_to_null(key)
    if overflow == "keep":
        return F.lpad(key, F.greatest(F.length(key), F.lit(width)), "0")
    if overflow == "first":
        return F.lpad(key, width, "0")
    if overflow == "last":
        return F.lpad(F.substring(key, -width, width), width, "0")
    raise ValueError(f"overflow must be keep, first or last, not {overflow!r}")
