"""Analytical reports: totals, trends, rankings and comparisons."""

from pyspark.sql import DataFrame, SparkSession

from bankloom.jobs.inputs import JobInputs
from bankloom.plans import delivery, indexes, segments, totals, trends
from bankloom.sources.feeds import COMPLAINTS


def totals_by_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the complaint total, mean index and reported quarters per institution id."""
    return totals.compute_institution_metrics(
        JobInputs(spark, data_dir).trusted_complaints()
    )


def totals_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the complaint total, mean index and reported quarters per banking group name."""
    return totals.compute_group_metrics(JobInputs(spark, data_dir).trusted_complaints())


def fully_enriched_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the banks that have both an employer rating and a complaint total."""
    return delivery.fully_enriched(JobInputs(spark, data_dir).summary())


def latest_report_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last received row per reporter and quarter, so corrections take precedence."""
    return trends.get_latest_reports(JobInputs(spark, data_dir)["complaints"])


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter and trailing-year complaint trends per reporter."""
    return trends.compute_quarterly_trend(JobInputs(spark, data_dir)["complaints"])


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive published quarters that a reporter skipped."""
    return trends.find_reporting_gaps(JobInputs(spark, data_dir)["complaints"])


def yearly_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot complaint totals to one row per reporter and year, with a column per quarter."""
    return trends.pivot_quarterly_totals(JobInputs(spark, data_dir)["complaints"])


def worst_index_ranking(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the highest complaint indexes within each quarter and size category."""
    return indexes.rank_highest_indexes(
        JobInputs(spark, data_dir)["complaints"], places
    )


def index_outliers(
    spark: SparkSession, data_dir: str, max_deviations: float = 10.0
) -> DataFrame:
    """Flag complaint index outliers within each quarter and size category."""
    return indexes.flag_index_outliers(
        JobInputs(spark, data_dir)["complaints"], max_deviations
    )


def clipped_index_baseline(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0
) -> DataFrame:
    """Compute a sigma-clipped baseline complaint index per size category."""
    return indexes.compute_sigma_clipped_baseline(
        JobInputs(spark, data_dir)["complaints"], sigmas
    )


def segment_quarter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the complaint facts by segment, year and quarter, with subtotals."""
    inputs = JobInputs(spark, data_dir)
    return segments.build_quarterly_rollup(
        inputs.staged(COMPLAINTS), inputs.institution_details()
    )


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bank segments by employer rating, share of complaints and median index."""
    return segments.build_segment_scorecard(JobInputs(spark, data_dir).summary())


def rating_complaint_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each employer rating and a bank's mean complaint index."""
    return segments.compute_rating_correlations(JobInputs(spark, data_dir).summary())


JOBS = (
    totals_by_institution,
    totals_by_group,
    fully_enriched_banks,
    latest_report_per_quarter,
    quarterly_trend,
    reporting_gaps,
    yearly_quarter_pivot,
    worst_index_ranking,
    index_outliers,
    clipped_index_baseline,
    segment_quarter_rollup,
    segment_scorecard,
    rating_complaint_correlation,
)
