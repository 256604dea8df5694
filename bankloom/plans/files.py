"""Pre-load validation of archived files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.model import NO_DATA_MARKER
from bankloom.operators.joins import enrich
from bankloom.sources.archive import split_file_lines, has_content
from bankloom.sources.feeds import LATIN_1, NAME_MAP

# Files that match on these columns are duplicates.
FILE_IDENTITY_COLUMNS = ("feed", "file_name", "checksum")


def file_checksum() -> Column:
    """Return the SHA-256 checksum used to compare file contents."""
    return F.sha2("file_bytes", 256).alias("checksum")


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Return the smallest `file_id` of each distinct file. Requires a `checksum` column."""
    return files.groupBy(*FILE_IDENTITY_COLUMNS).agg(F.min("file_id").alias("file_id"))


def compute_file_stats(files: DataFrame) -> DataFrame:
    """Return each file's byte count, checksum and data line count, dropping its contents."""
    # Latin-1 can decode any byte sequence and yields the same line breaks as UTF-8.
    nonblank_line_count = F.size(F.filter(split_file_lines(LATIN_1), has_content))
    data_line_count = F.when(
        F.col("feed") != NAME_MAP, F.greatest(nonblank_line_count - 1, F.lit(0))
    )
    return files.select(
        "file_id",
        "feed",
        "file_name",
        F.length("file_bytes").cast("bigint").alias("byte_count"),
        file_checksum(),
        data_line_count.cast("bigint").alias("data_lines"),
    )


def build_load_manifest(file_stats: DataFrame) -> DataFrame:
    """Assign each file a load status: `no_data`, `empty`, `resent` or `ready`."""
    originals = deduplicate_files(file_stats).withColumnRenamed(
        "file_id", "original_id"
    )
    status = (
        F.when(F.col("file_name").contains(NO_DATA_MARKER), "no_data")
        .when(F.col("byte_count") == 0, "empty")
        .when(F.col("original_id") < F.col("file_id"), "resent")
        .otherwise("ready")
        .alias("status")
    )
    return enrich(file_stats, originals, FILE_IDENTITY_COLUMNS).select(
        "file_id", "feed", "file_name", "byte_count", "checksum", status, "data_lines"
    )
