"""Fuzzy matching and entity resolution for records that exact name joins miss."""

from pyspark.sql import DataFrame, SparkSession

from bankloom.jobs.inputs import JobInputs
from bankloom.plans import linking, trade_names


def match_folded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match employers to banks by exact name, falling back to the normalized name."""
    inputs = JobInputs(spark, data_dir)
    return linking.match_normalized_names(
        inputs.trusted_employers(), inputs.trusted_banks()
    )


def match_nearest_bank_name(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest bank for each employer whose bank name has a typo or encoding error."""
    inputs = JobInputs(spark, data_dir)
    return linking.find_nearest_bank_names(
        inputs["employers_by_segment"], inputs["banks"], max_distance
    )


def match_employers_from_scratch(
    spark: SparkSession, data_dir: str, min_percent: int = 80, max_typos: int = 2
) -> DataFrame:
    """Find and score a bank match for each employer trade name, and compare it with the feed's."""
    inputs = JobInputs(spark, data_dir)
    return trade_names.match_trade_names(
        inputs.all_employers(),
        inputs.trusted_banks(),
        inputs["registry"],
        min_percent,
        max_typos,
    )


def similar_bank_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of similar names in the bank list, which may be duplicate entries."""
    return linking.similar_bank_names(JobInputs(spark, data_dir)["banks"], threshold)


def recover_garbled_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spellings from complaint reports for bank names that still have encoding errors."""
    inputs = JobInputs(spark, data_dir)
    return linking.recover_garbled_names(inputs.trusted_banks(), inputs["complaints"])


def resolve_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that are transitively linked by shared names, across renames and successions."""
    inputs = JobInputs(spark, data_dir)
    return linking.resolve_institutions(
        inputs["banks"], inputs["complaints"], inputs["registry"]
    )


JOBS = (
    match_folded_names,
    match_nearest_bank_name,
    match_employers_from_scratch,
    similar_bank_names,
    recover_garbled_names,
    resolve_institutions,
)
