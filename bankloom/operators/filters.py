"""Row filters with explicit handling of nulls, empty strings and accented text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.operators.skew import skew_splittable_join


def exclude_values(
    df: DataFrame, column: str, denylist: DataFrame | Sequence[str]
) -> DataFrame:
    """Drop the rows whose value exactly matches a denylist entry. Rows with a null value are kept.

    The denylist is either a sequence of values or a DataFrame with a column of the same name.
    """
    if isinstance(denylist, DataFrame):
        return skew_splittable_join(
            df, denylist.select(column).distinct(), [column], "left_anti"
        )
    value = F.col(column)
    return df.filter(value.isNull() | ~value.isin(list(denylist)))


def search(
    df: DataFrame, column: str, pattern: str, ignore_case: bool = False
) -> DataFrame:
    """Keep the rows where the column contains a match for the regex. Nulls never match.

    Case-insensitive matching also applies to accented letters.
    """
    return df.filter(F.col(column).rlike(f"(?iu){pattern}" if ignore_case else pattern))


def where_present(
    df: DataFrame, present: Sequence[str], absent: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows where all `present` columns are non-null and all `absent` columns are null."""
    for column in present:
        df = df.filter(F.col(column).isNotNull())
    for column in absent:
        df = df.filter(F.col(column).isNull())
    return df


def where_nonempty(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows where none of the columns is null or empty. Whitespace counts as non-empty."""
    for column in columns:
        df = df.filter(F.col(column) != "")
    return df
