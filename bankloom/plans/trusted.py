"""The trusted layer: raw rows with normalised ids, repaired names and missing-value placeholders.

Cleaning is lenient: duplicates are kept, and an invalid value never causes a row to be dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bankloom import model
from bankloom.functions.ids import pad_key
from bankloom.functions.reports import parse_complaint_index
from bankloom.functions.text import (
    fill_blank,
    fill_null,
    has_value,
    has_encoding_errors,
)
from bankloom.operators.filters import exclude_values
from bankloom.operators.joins import repair_from_lookup
from bankloom.sources.tables import get_load_order_columns


def clean_banks(banks: DataFrame, mapping: DataFrame) -> DataFrame:
    """Pad ids, replace mis-encoded names with official ones, and fill null segments and names."""
    padded = banks.select(
        *get_load_order_columns(banks), *model.BANK_COLUMNS
    ).withColumn("cnpj", pad_key("cnpj"))
    official_names = mapping.select(*model.MAPPING_COLUMNS)
    repaired = repair_from_lookup(
        padded, official_names, "cnpj", "nome", has_encoding_errors("nome")
    )
    return repaired.fillna(model.NOT_REPORTED, ["segmento", "nome"])


def clean_employers(
    employers: DataFrame, denylist: DataFrame | Sequence[str]
) -> DataFrame:
    """Drop employers known to be matched to the wrong bank, and fill missing founding years."""
    selected = employers.select(
        *get_load_order_columns(employers), *model.EMPLOYER_BY_SEGMENT_COLUMNS
    )
    allowed = exclude_values(selected, "employer_name", denylist)
    return allowed.fillna(model.NOT_REPORTED, ["employer_founded"])


def clean_complaints(
    complaints: DataFrame, keep: Sequence[str] = (), pad_ids: bool = True
) -> DataFrame:
    """Normalise ids, fill missing ones with a placeholder, and parse the index as a number.

    `indice_disponivel` flags whether an index was published, which distinguishes a missing value
    from an unparseable one. Also supports streaming DataFrames.

    Args:
        keep: Additional columns to pass through.
        pad_ids: Whether to zero-pad ids. Without padding, an id that lost its leading zeros does
            not join to any bank.
    """
    if pad_ids:
        institution_id = fill_null(pad_key("cnpj_if"), model.NOT_APPLICABLE)
    else:
        institution_id = fill_blank("cnpj_if", model.NOT_APPLICABLE)
    return complaints.select(
        *get_load_order_columns(complaints), *keep, *model.REPORT_COLUMNS
    ).withColumns(
        {
            "cnpj_if": institution_id,
            "indice": parse_complaint_index(),
            "indice_disponivel": has_value("indice"),
        }
    )
