"""Complaint metrics per institution and per banking group, from trusted complaint rows.

Metrics are derived from sums and counts, which are additive across files and batches. This lets
the full rebuild, the incremental refresh and the streaming job share one definition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.functions import ColumnOrName
from bankloom.functions.names import group_name_key
from bankloom.functions.numbers import PLAIN_DECIMAL, parse_number
from bankloom.functions.reports import is_group, is_institution

SUM_COLUMNS = ("total_sum", "index_sum", "index_count", "quarter_count")


def parse_delivery_total() -> Column:
    """Parse `qtd_total` as the delivery layer does, treating a dot as a decimal point."""
    return parse_number("qtd_total", PLAIN_DECIMAL)


def metric_key() -> Column:
    """Return the aggregation key: an institution's id or a group's cleaned name."""
    return F.when(is_institution(), F.col("cnpj_if")).when(is_group(), group_name_key())


def aggregate_sums(
    complaints: DataFrame, keys: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Compute additive sums and counts per key. Quarters are counted per row, not deduplicated."""
    return complaints.groupBy(*keys).agg(
        F.sum(parse_delivery_total()).alias("total_sum"),
        F.sum("indice").alias("index_sum"),
        F.count("indice").alias("index_count"),
        F.count("trimestre").alias("quarter_count"),
        *extra_aggs,
    )


def merge_sums(existing_sums: DataFrame, new_sums: DataFrame) -> DataFrame:
    """Merge two tables of partial sums that have the same key columns."""
    keys = [column for column in existing_sums.columns if column not in SUM_COLUMNS]
    sum_exprs = [F.sum(name).alias(name) for name in SUM_COLUMNS]
    return existing_sums.unionByName(new_sums).groupBy(*keys).agg(*sum_exprs)


def sums_to_metrics(sums: DataFrame) -> DataFrame:
    """Convert sums to the total, the unweighted mean index and the number of reported quarters."""
    return sums.withColumns(
        {
            "total_reclamacoes": F.col("total_sum"),
            "indice_medio": F.try_divide("index_sum", "index_count"),
            "trimestres_com_reclamacao": F.col("quarter_count"),
        }
    ).drop(*SUM_COLUMNS)


def sum_by_institution(complaints: DataFrame) -> DataFrame:
    """Compute sums for individual institutions by `cnpj`."""
    return aggregate_sums(
        complaints.filter(is_institution()), [F.col("cnpj_if").alias("cnpj")]
    )


def compute_institution_metrics(complaints: DataFrame) -> DataFrame:
    """Return metrics for individual institutions by `cnpj`."""
    return sums_to_metrics(sum_by_institution(complaints))


def compute_group_metrics(complaints: DataFrame) -> DataFrame:
    """Return metrics for banking groups by cleaned `group_name`, merging spelling variants."""
    return sums_to_metrics(
        aggregate_sums(
            complaints.filter(is_group()), [group_name_key().alias("group_name")]
        )
    )


def compute_reporter_metrics(complaints: DataFrame) -> DataFrame:
    """Return metrics for both institutions and groups, by `key` and `is_institution`."""
    # Make the flag an aggregate so filters on it cannot be pushed down and split the scan in two.
    institution_flag = F.bool_or(is_institution()).alias("is_institution")
    reporter_rows = complaints.filter(is_institution() | is_group())
    return sums_to_metrics(
        aggregate_sums(
            reporter_rows, ["tipo", metric_key().alias("key")], institution_flag
        )
    )
