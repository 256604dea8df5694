"""Clean up the column names of delimited files."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

# The Windows-1252 en dash when incorrectly decoded as Latin-1.
MISREAD_DASH = "\x96"

# Matches missing headers: empty names, or the placeholders that pandas and Spark generate.
UNNAMED_COLUMN_PATTERN = "|Unnamed(?s:.*)|_c[0-9]+"


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop columns without a header, such as the one created by a trailing delimiter."""
    return df.drop(
        *[name for name in df.columns if re.fullmatch(UNNAMED_COLUMN_PATTERN, name)]
    )


def repair_headers(
    df: DataFrame, replacements: Mapping[str, str] | None = None
) -> DataFrame:
    """Replace characters in every column name. By default, mis-decoded en dashes become `-`."""
    translation_table = str.maketrans(dict(replacements or {MISREAD_DASH: "-"}))
    return df.toDF(*[name.translate(translation_table) for name in df.columns])
