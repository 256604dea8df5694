"""Readers for deliveries archived as raw bytes in a table, one row per file.

Many small files are far cheaper to list and scan this way than in folders. Decoding, splitting
and parsing are all column expressions, so a feed is read in one stage, without a shuffle. Each file
is read by one task and limited to 2 GB, the maximum size of a binary value;
`bankloom.sources.folders` can split larger files.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.functions.text import replace_text
from bankloom.operators.headers import MISREAD_DASH, UNNAMED_COLUMN_PATTERN
from bankloom.sources.cells import (
    select_cells_by_position,
    has_content,
    parse_header,
    find_header_positions,
    split_cells,
)
from bankloom.sources.feeds import NAME_MAP, UTF_8, Feed
from bankloom.sources.json_documents import get_latest_entries, explode_mapping_entries
from bankloom.sources.tables import text_schema


def decode_file_text(charset: str) -> Column:
    """Decode `file_bytes`. Invalid UTF-8 bytes become U+FFFD instead of failing the job."""
    if charset == UTF_8:
        return F.make_valid_utf8(F.col("file_bytes").cast("string"))
    return F.decode("file_bytes", charset)


def split_file_lines(charset: str) -> Column:
    """Split a file into lines, which may end in LF or CRLF."""
    return F.split(replace_text(decode_file_text(charset), "\r\n", "\n"), "\n")


def header_line(charset: str) -> Column:
    """Return a file's first line."""
    return F.split(decode_file_text(charset), "\r?\n", 2)[0]


def explode_data_lines(files: DataFrame, charset: str) -> DataFrame:
    """Explode `file_bytes` into a row per non-blank data `line`, with its number as `line_id`."""
    passthrough_columns = [column for column in files.columns if column != "file_bytes"]
    return (
        files.select(
            *passthrough_columns,
            F.posexplode(split_file_lines(charset)).alias("place", "line"),
        )
        .filter((F.col("place") > 0) & has_content(F.col("line")))
        .select(
            *passthrough_columns,
            (F.col("place") + 1).cast("bigint").alias("line_id"),
            "line",
        )
    )


@dataclass(frozen=True)
class ArchivedDelivery:
    """Delivered files as rows of `file_id`, `feed`, `file_name` and `file_bytes`."""

    files: DataFrame

    def files_of(self, feed: Feed, extra_feeds: Sequence[str] = ()) -> DataFrame:
        """Return the files of `feed` and `extra_feeds`, excluding names with the skip marker."""
        files = self.files.filter(F.col("feed").isin(feed.name, *extra_feeds))
        if feed.skip_marker:
            files = files.filter(~F.col("file_name").contains(feed.skip_marker))
        return files

    def lines(self, feed: Feed) -> DataFrame:
        """Return `file_id`, `file_name`, `line_id` and the string cells of each data line.

        Cells map to columns by position: empty and missing ones are null, extra ones are dropped.
        """
        cells = F.from_csv("line", text_schema(feed.cells), {"sep": feed.separator})
        # Using a generator (`inline`) parses each line once. With a plain projection, the optimizer
        # would repeat `from_csv` for every cell reference in a downstream filter.
        lines = explode_data_lines(self.files_of(feed), feed.charset)
        return lines.select("file_id", "file_name", "line_id", F.inline(F.array(cells)))

    def lines_by_header(
        self, feed: Feed, headers: Mapping[str, str], extra_feeds: Sequence[str] = ()
    ) -> DataFrame:
        """Return `file_id` and the string cells of each data line, mapped by each file's header.

        `headers` maps output columns to source headers. A column missing from a file is null.
        Positions are resolved once per file, so any number of layouts is read in one scan.
        """
        files = (
            self.files_of(feed, extra_feeds)
            .withColumn(
                "names", parse_header(header_line(feed.charset), feed.separator)
            )
            .select(
                "file_id",
                "file_bytes",
                find_header_positions(headers.values()).alias("places"),
            )
        )
        return (
            explode_data_lines(files, feed.charset)
            .withColumn("cells", split_cells(F.col("line"), feed.separator))
            .select("file_id", *select_cells_by_position(headers))
        )

    def ragged_lines(self, feed: Feed, extra_feeds: Sequence[str] = ()) -> DataFrame:
        """Return the data lines that have more or fewer cells than their file's header."""
        files = self.files_of(feed, extra_feeds).withColumn(
            "header_cells",
            F.size(split_cells(header_line(feed.charset), feed.separator)),
        )
        return (
            explode_data_lines(files, feed.charset)
            .withColumn(
                "line_cells", F.size(split_cells(F.col("line"), feed.separator))
            )
            .filter(F.col("line_cells") != F.col("header_cells"))
            .select(
                "file_id",
                "feed",
                "file_name",
                "line_id",
                "header_cells",
                "line_cells",
                "line",
            )
        )

    def headers(self, feed: Feed, extra_feeds: Sequence[str] = ()) -> DataFrame:
        """Return each file's named columns, with mis-encoded dashes in the names repaired."""
        cells = F.split(header_line(feed.charset), re.escape(feed.separator))
        return (
            self.files_of(feed, extra_feeds)
            .select("file_id", F.posexplode(cells).alias("place", "cell"))
            .filter(~F.col("cell").rlike(rf"\A(?:{UNNAMED_COLUMN_PATTERN})\z"))
            .select(
                "file_id",
                (F.col("place") + 1).alias("column_no"),
                replace_text("cell", MISREAD_DASH, "-").alias("column_name"),
                F.col("cell").contains(MISREAD_DASH).alias("was_repaired"),
            )
        )

    def name_mapping(self) -> DataFrame:
        """Return the latest official name for each id in the mapping files."""
        documents = self.files.filter(F.col("feed") == NAME_MAP)
        return get_latest_entries(
            explode_mapping_entries(documents, decode_file_text(UTF_8))
        )
