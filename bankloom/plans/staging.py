"""The typed warehouse layer: staged feeds and a fact table with one row per complaint line.

Staging is stricter than the trusted layer: a row with any invalid field is rejected entirely.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom import model
from bankloom.functions.ids import pad_key
from bankloom.operators.fields import get_rejected_rows
from bankloom.operators.joins import lookup
from bankloom.operators.sets import union_by_name, union_with_source_label
from bankloom.sources.feeds import Feed
from bankloom.sources.tables import get_load_order_columns

FACT_KEY = "cnpj_padronizado"
BANK_DETAIL_COLUMNS = ("nome", "segmento")
EMPLOYER_DETAIL_COLUMNS = (
    "cultura_e_valores",
    "geral",
    "remuneracao_e_beneficios",
    "reviews_count",
)
FACT_COLUMNS = (
    *model.REPORT_COLUMNS,
    FACT_KEY,
    *BANK_DETAIL_COLUMNS,
    *EMPLOYER_DETAIL_COLUMNS,
)


def union_employer_feeds(segment_feed: DataFrame, id_feed: DataFrame) -> DataFrame:
    """Union the two employer feeds into a common schema, with `source_rank` 1 and 2."""
    combined = union_with_source_label({1: segment_feed, 2: id_feed}, "source_rank")
    metadata_columns = [
        column for column in combined.columns if column not in model.EMPLOYER_COLUMNS
    ]
    return combined.select(*metadata_columns, *model.EMPLOYER_COLUMNS)


def find_rejected_cells(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return every cell that fails staging validation, with its raw value and rejection reason."""
    rejected_by_feed = {
        feed.name: get_rejected_rows(raw, feed.fields).select(
            *get_load_order_columns(raw), F.inline("problems")
        )
        for feed, raw in raw_by_feed.items()
    }
    return union_with_source_label(rejected_by_feed, "table_name")


def to_fact_key(column: str) -> Column:
    """Normalize a staged id to the fact table's join key of exactly eight characters."""
    return pad_key(column, overflow="last").alias(FACT_KEY)


def institution_details(banks: DataFrame, employers: DataFrame) -> DataFrame:
    """Return the latest staged bank and employer attributes for each padded id.

    Combining the two here lets the much larger complaint table be joined once instead of twice.
    """
    order_columns = get_load_order_columns(banks)
    common_columns = [to_fact_key("cnpj"), *order_columns]
    bank_rows = banks.select(
        *common_columns, F.struct(*BANK_DETAIL_COLUMNS).alias("bank")
    )
    employer_rows = employers.select(
        *common_columns, F.struct(*EMPLOYER_DETAIL_COLUMNS).alias("employer")
    )
    combined = union_by_name([bank_rows, employer_rows])
    latest_per_source = [
        F.max_by(source, F.when(F.isnotnull(source), F.struct(*order_columns))).alias(
            source
        )
        for source in ("bank", "employer")
    ]
    return (
        combined.groupBy(FACT_KEY)
        .agg(*latest_per_source)
        .select(FACT_KEY, "bank.*", "employer.*")
    )


def build_complaint_fact(
    complaints: DataFrame, details: DataFrame, raw: DataFrame | None = None
) -> DataFrame:
    """Left join staged complaint rows to `institution_details` on the fact key.

    If `complaints` is staged on the fly, also pass the unstaged rows as `raw`. Hot keys are then
    detected from a single column instead of validating every field a second time.
    """
    order_columns = get_load_order_columns(complaints)
    join_key = to_fact_key("cnpj_if")
    raw_keys = None if raw is None else raw.select(join_key)
    facts = lookup(
        complaints.select("*", join_key),
        details,
        [FACT_KEY],
        order_columns,
        like=raw_keys,
    )
    return facts.select(*order_columns, *FACT_COLUMNS)
