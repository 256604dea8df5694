"""Complaint index rankings, outliers and baselines by peer group, computed from raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.functions import reports
from bankloom.functions.numbers import BRAZILIAN_DECIMAL, is_number
from bankloom.functions.reports import split_period
from bankloom.operators.ordering import top_n_per_group
from bankloom.operators.skew import salted_join
from bankloom.operators.statistics import median_and_deviation, sigma_clip

# A peer group is the set of rows with the same quarter and size category.
PEER_GROUP_COLUMNS = ("period", "categoria")

# Indexes are published with two decimal places.
INDEX_PRECISION = 0.01


def filter_valid_indexes(complaints: DataFrame) -> DataFrame:
    """Keep rows with a parseable index and convert `indice` to a number."""
    valid_rows = complaints.filter(is_number("indice", BRAZILIAN_DECIMAL))
    return valid_rows.withColumn("indice", reports.parse_complaint_index())


def filter_indexes_with_period(complaints: DataFrame) -> DataFrame:
    """Apply `filter_valid_indexes` to rows with a valid quarter and add a `period` column."""
    valid_rows = filter_valid_indexes(complaints.filter(reports.has_valid_period()))
    return valid_rows.withColumn("period", reports.parse_report_period())


def rank_highest_indexes(complaints: DataFrame, top_n: int) -> DataFrame:
    """Rank the `top_n` highest indexes per peer group, breaking ties by lowest `line_id`."""
    order_by = [F.desc("indice"), "line_id"]
    return top_n_per_group(
        filter_indexes_with_period(complaints),
        top_n,
        PEER_GROUP_COLUMNS,
        order_by,
        "place",
    ).select(
        *split_period(),
        "categoria",
        "place",
        "line_id",
        "instituicao_financeira",
        "indice"
    )


def flag_index_outliers(complaints: DataFrame, max_deviations: float) -> DataFrame:
    """Flag indexes more than `max_deviations` MADs away from their peer group's median.

    The median and MAD (median absolute deviation) are used because the target errors, such as a
    missing decimal comma, would skew a mean. Peer groups with a MAD of zero yield no outliers.
    """
    indexes = filter_indexes_with_period(complaints).select(
        "line_id", *PEER_GROUP_COLUMNS, "indice"
    )
    peer_key = F.struct(*PEER_GROUP_COLUMNS).alias("peers")
    peer_stats = (
        median_and_deviation(indexes, PEER_GROUP_COLUMNS, "indice")
        .filter(F.col("deviation") > 0)
        .select(
            peer_key,
            F.col("median").alias("peer_median"),
            F.col("deviation").alias("peer_mad"),
        )
    )
    is_outlier = F.abs(F.col("indice") - F.col("peer_median")) > max_deviations * F.col(
        "peer_mad"
    )
    outliers = salted_join(
        indexes.select("*", peer_key),
        peer_stats,
        ["peers"],
        ["line_id"],
        "inner",
        is_outlier,
    )
    return outliers.select(
        "line_id", *split_period(), "categoria", "indice", "peer_median", "peer_mad"
    )


def find_index_mismatches(complaints: DataFrame) -> DataFrame:
    """Return rows whose published index differs from the index recomputed from their counts.

    The index is the number of upheld complaints per million customers. The `likely_cause` of a
    mismatch is `lost_comma`, `wrong_sign` or `unknown`.
    """
    upheld_count, customer_count = map(
        reports.complaint_count, ["qtd_procedentes", "clientes_total"]
    )

    def matches_with_factor(factor: float) -> Column:
        return F.abs(F.col("indice") / factor - F.col("recomputed")) < INDEX_PRECISION

    cause = F.when(matches_with_factor(100), "lost_comma").when(
        matches_with_factor(-1), "wrong_sign"
    )
    return (
        filter_valid_indexes(complaints)
        .withColumn("recomputed", F.try_divide(upheld_count * 1e6, customer_count))
        .select("line_id", "source_file", "indice", "recomputed")
        .filter(~matches_with_factor(1))
        .withColumn("likely_cause", cause.otherwise("unknown"))
    )


def compute_sigma_clipped_baseline(complaints: DataFrame, sigmas: float) -> DataFrame:
    """Return the mean index per size category after iteratively sigma-clipping outliers."""
    clipped_stats = sigma_clip(
        filter_valid_indexes(complaints), ["categoria"], "indice", sigmas
    )
    return clipped_stats.withColumnsRenamed(
        {"passes": "rounds", "mean": "mean_index", "stddev": "stddev_index"}
    )
