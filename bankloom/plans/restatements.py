"""Upserts for restatements: quarterly reports resubmitted with revised figures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.model import NOT_APPLICABLE
from bankloom.operators.merging import replace_groups
from bankloom.operators.sets import union_with_source_label
from bankloom.sources.tables import get_load_order_columns


def report_key() -> Column:
    """Return a trusted row's report key: quarter, type and id, plus the name if it has no id.

    The key is a struct, so equality on its fields is null-safe.
    """
    fallback_name = F.when(
        F.col("cnpj_if") == NOT_APPLICABLE, F.col("instituicao_financeira")
    )
    return F.struct(
        "ano", "trimestre", "tipo", "cnpj_if", fallback_name.alias("name")
    ).alias("report")


def apply_restatements(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by report key: replace all stored rows of each incoming report and insert new ones."""
    stored, incoming = [df.select("*", report_key()) for df in (stored, incoming)]
    return replace_groups(
        stored, incoming, "report", get_load_order_columns(stored)
    ).drop("report")


def summarize_merge(
    before: DataFrame, incoming: DataFrame, after: DataFrame
) -> DataFrame:
    """Count the rows that a merge kept, removed and added per unparsed `ano` and `trimestre`.

    `before` only needs the quarters that the merge rewrote, since the others lost no rows.
    """
    dfs_by_state = {"before": before, "incoming": incoming, "after": after}
    row_counts = {state: F.count_if(F.col("state") == state) for state in dfs_by_state}
    kept_count = row_counts["after"] - row_counts["incoming"]
    return (
        union_with_source_label(dfs_by_state, "state")
        .groupBy("ano", "trimestre")
        .agg(
            kept_count.alias("rows_kept"),
            F.greatest(row_counts["before"] - kept_count, F.lit(0)).alias(
                "rows_removed"
            ),
            row_counts["incoming"].alias("rows_added"),
            F.avg(F.when(F.col("state") == "after", F.col("indice"))).alias(
                "indice_medio"
            ),
        )
    )
