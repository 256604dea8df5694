"""Jobs that read and validate the archived source files without publishing tables."""

from pyspark.sql import DataFrame, SparkSession

from bankloom import model
from bankloom.jobs.inputs import JobInputs
from bankloom.operators.sets import union_by_name, union_with_source_label
from bankloom.plans import files
from bankloom.sources import feeds
from bankloom.storage.scratch import materialize


def read_bank_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tab-delimited bank lists into one DataFrame of raw string values."""
    return (
        JobInputs(spark, data_dir)
        .archive()
        .lines(feeds.BANKS)
        .select("file_id", *model.BANK_COLUMNS)
    )


def read_employer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both pipe-delimited employer feeds into one DataFrame of raw string values."""
    archive = JobInputs(spark, data_dir).archive()
    employer_feeds = (feeds.EMPLOYERS_BY_SEGMENT, feeds.EMPLOYERS_BY_ID)
    employers = union_with_source_label(
        {feed.name: archive.lines(feed) for feed in employer_feeds}, "feed"
    )
    return employers.select("file_id", "feed", *model.EMPLOYER_COLUMNS)


def read_complaint_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quarterly Latin-1 reports into one DataFrame, skipping quarters without data."""
    complaints = JobInputs(spark, data_dir).archive().lines(feeds.COMPLAINTS)
    return complaints.select("file_id", *model.REPORT_COLUMNS)


def stack_complaint_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and legacy report layouts, matching columns by header name."""
    archive = JobInputs(spark, data_dir).archive()
    return archive.lines_by_header(
        feeds.COMPLAINTS, model.REPORT_HEADERS, [feeds.OLD_COMPLAINTS]
    )


def read_mapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON files mapping ids to official names into a DataFrame with one row per id."""
    return JobInputs(spark, data_dir).archive().name_mapping()


def repair_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report file's column names, with dashes repaired and unnamed columns dropped."""
    return (
        JobInputs(spark, data_dir)
        .archive()
        .headers(feeds.COMPLAINTS, [feeds.OLD_COMPLAINTS])
    )


def ragged_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines with missing or extra fields, which the readers silently pad or truncate."""
    archive = JobInputs(spark, data_dir).archive()
    legacy_feeds = {feeds.COMPLAINTS: [feeds.OLD_COMPLAINTS]}
    return union_by_name(
        archive.ragged_lines(feed, legacy_feeds.get(feed, []))
        for feed in feeds.DELIMITED_FEEDS
    )


def file_load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's size, checksum and line count, and whether it is ready to load."""
    file_stats = files.compute_file_stats(JobInputs(spark, data_dir)["source_files"])
    return files.build_load_manifest(materialize(file_stats, "file_measures"))


JOBS = (
    read_bank_files,
    read_employer_files,
    read_complaint_files,
    stack_complaint_layouts,
    read_mapping_files,
    repair_file_headers,
    ragged_file_lines,
    file_load_manifest,
)
