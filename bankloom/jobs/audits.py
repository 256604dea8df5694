"""Data quality reports: profiling, validation and join coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bankloom.jobs.inputs import JobInputs
from bankloom.operators import profiling
from bankloom.operators.filters import search
from bankloom.operators.ordering import top_n
from bankloom.plans import coverage, indexes, quality
from bankloom.sources.feeds import DELIMITED_FEEDS
from bankloom.sources.tables import read_with_inferred_schema

FEED_TABLES = tuple(feed.name for feed in DELIMITED_FEEDS)

# Default institution names for `trace_entities` and line-of-business regex for `search_bank_names`.
WATCHLIST_NAMES = ("zorvante", "quelmarã", "uldramir")
CREDIT_OR_EXCHANGE_PATTERN = "cr[eé]dito|câmbio"


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and stored columns of each feed table and the registry."""
    return profiling.shapes(
        read_with_inferred_schema(spark, data_dir, *FEED_TABLES, "registry")
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in every column of the feed tables."""
    metrics = {
        "null_count": profiling.count_nulls,
        "blank_count": profiling.count_blanks,
    }
    return profiling.profile_columns(
        read_with_inferred_schema(spark, data_dir, *FEED_TABLES), metrics
    )


def rows_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaint rows per raw year and quarter value, numbered in ascending order."""
    return quality.count_rows_per_quarter(JobInputs(spark, data_dir)["complaints"])


def preview_complaints(
    spark: SparkSession, data_dir: str, lines: int = 15
) -> DataFrame:
    """Return the first trusted complaint rows in load order."""
    columns = [
        "line_id",
        "ano",
        "trimestre",
        "instituicao_financeira",
        "cnpj_if",
        "tipo",
        "indice",
    ]
    complaints = JobInputs(spark, data_dir).trusted_complaints().select(*columns)
    return top_n(complaints, lines, ["line_id"], "row_no")


def search_bank_names(
    spark: SparkSession, data_dir: str, pattern: str = CREDIT_OR_EXCHANGE_PATTERN
) -> DataFrame:
    """Find the trusted banks whose name contains a case-insensitive regex match."""
    return search(
        JobInputs(spark, data_dir).trusted_banks(), "nome", pattern, ignore_case=True
    )


def institution_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct (id, name) pairs in the trusted complaints."""
    complaints = JobInputs(spark, data_dir).trusted_complaints()
    return complaints.select("cnpj_if", "instituicao_financeira").distinct()


def trace_entities(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = WATCHLIST_NAMES
) -> DataFrame:
    """List the ids and name variants in each source for institutions matching the search terms."""
    return coverage.trace_entities(*JobInputs(spark, data_dir).trusted_tables(), terms)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and data quality issues before and after each table is cleaned."""
    inputs = JobInputs(spark, data_dir)
    return quality.audit_cleaning(
        banks=(inputs["banks"], inputs.trusted_banks()),
        employers=(inputs["employers_by_segment"], inputs.trusted_employers()),
        complaints=(inputs["complaints"], inputs.trusted_complaints()),
    )


def dedupe_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate complaint rows with identical values and count the occurrences of each."""
    return quality.deduplicate_lines(JobInputs(spark, data_dir)["complaints"])


def complaint_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List complaint rows that are internally inconsistent or would be excluded from the totals."""
    return quality.find_consistency_violations(JobInputs(spark, data_dir)["complaints"])


def index_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each complaint index from the row's counts and list the mismatches."""
    return indexes.find_index_mismatches(JobInputs(spark, data_dir)["complaints"])


def misread_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the totals whose thousands separator the delivery layer parses as a decimal point."""
    return quality.find_misparsed_totals(JobInputs(spark, data_dir)["complaints"])


def audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 20
) -> DataFrame:
    """Draw a deterministic sample of rows, stratified by source file and reporter type."""
    return quality.draw_audit_sample(
        JobInputs(spark, data_dir)["complaints"], per_stratum
    )


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct ids in banks, in complaints, and in both."""
    inputs = JobInputs(spark, data_dir)
    return coverage.compute_key_coverage(inputs["banks"], inputs["complaints"])


def common_bank_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids present in both the bank list and the complaints."""
    inputs = JobInputs(spark, data_dir)
    return coverage.common_ids(inputs["banks"], inputs["complaints"])


def unlisted_complaint_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that have complaints but are not in the bank list."""
    inputs = JobInputs(spark, data_dir)
    return coverage.find_unmatched_complaint_ids(inputs["banks"], inputs["complaints"])


def id_padding_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many complaints match a bank under each id padding strategy."""
    inputs = JobInputs(spark, data_dir)
    return coverage.compare_id_padding_strategies(inputs["banks"], inputs["complaints"])


def employer_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of trusted employers that match a bank by exact name."""
    inputs = JobInputs(spark, data_dir)
    return coverage.compute_employer_match_rate(
        inputs.trusted_employers(), inputs.trusted_banks()
    )


def unmatched_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trusted employers that do not match any bank by exact name."""
    inputs = JobInputs(spark, data_dir)
    return coverage.unmatched_employers(
        inputs.trusted_employers(), inputs.trusted_banks()
    )


def denylist_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants of denylisted employers that the exact-match filter misses."""
    inputs = JobInputs(spark, data_dir)
    return coverage.count_denylist_near_misses(
        inputs.trusted_employers(), inputs["employer_denylist"]
    )


def compare_employer_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the two feeds match each employer to the same bank."""
    inputs = JobInputs(spark, data_dir)
    by_segment = inputs["employers_by_segment"]
    by_id = inputs["employers_by_id"]
    return coverage.compare_employer_feeds(by_segment, by_id)


def duplicate_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids and names that cause join fan-out or ambiguous lookups."""
    inputs = JobInputs(spark, data_dir)
    return coverage.find_duplicate_join_keys(
        inputs.trusted_banks(), inputs.trusted_employers()
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the summary rows that have a rating, complaints, and both."""
    inputs = JobInputs(spark, data_dir)
    return coverage.compute_enrichment_coverage(inputs["banks"], inputs.summary())


def metric_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bank's complaint metrics are joined by id or by group name."""
    inputs = JobInputs(spark, data_dir)
    return coverage.audit_metric_sources(
        inputs.trusted_banks(), inputs.trusted_complaints()
    )


def reconcile_complaint_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complaint rows included in bank totals, and the excluded rows by reason."""
    inputs = JobInputs(spark, data_dir)
    return coverage.reconcile_totals(
        inputs.trusted_banks(), inputs.trusted_complaints()
    )


JOBS = (
    table_shapes,
    null_profile,
    rows_per_quarter,
    preview_complaints,
    search_bank_names,
    institution_spellings,
    trace_entities,
    cleaning_audit,
    dedupe_complaints,
    complaint_consistency_checks,
    index_mismatches,
    misread_totals,
    audit_sample,
    key_coverage,
    common_bank_ids,
    unlisted_complaint_ids,
    id_padding_impact,
    employer_match_rate,
    unmatched_employers,
    denylist_near_misses,
    compare_employer_feeds,
    duplicate_join_keys,
    enrichment_coverage,
    metric_source_audit,
    reconcile_complaint_totals,
)
