"""Readers for deliveries stored as plain files on any file system that Spark supports.

Large delimited files are split across tasks, while a JSON document is always read by one task.
Files are ordered by a natural sort of their paths, and the last one counts as the latest.
"""

import codecs
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.operators.headers import drop_unnamed_columns
from bankloom.operators.sets import union_by_name
from bankloom.operators.skew import salted_join
from bankloom.sources.cells import (
    select_cells_by_position,
    has_content,
    parse_header,
    find_header_positions,
    split_cells,
)
from bankloom.sources.feeds import LATIN_1, NAME_MAP, UTF_8, Feed
from bankloom.sources.json_documents import (
    get_latest_entries,
    explode_mapping_entries,
    read_mapping_jsonl,
)
from bankloom.sources.tables import text_schema
from bankloom.storage import filesystem
from bankloom.storage.scratch import materialize

Paths = str | Sequence[str]

# More distinct column names than this means the files have no header row or use another separator.
MAX_COLUMNS = 2000

# The bits of `monotonically_increasing_id` that hold the row number within a partition.
_ROW_IN_TASK_MASK = 2**33 - 1
# Numbers in paths are zero-padded to this many digits so that they sort numerically.
_SORT_PAD_WIDTH = 20
# With a separator that never occurs in text and quoting disabled, the CSV reader returns whole lines.
_WHOLE_LINE_OPTIONS = {"schema": "line string", "sep": "\uffff\ufffe", "quote": ""}


def read_delimited(
    spark: SparkSession,
    paths: Paths,
    separator: str,
    charset: str = UTF_8,
    skip_marker: str | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read files with mixed layouts into string columns, mapped by each file's repaired header.

    Headers are read from the first block of each file, and all data lines in one scan. A column
    missing from a file is null, and the first of any duplicate headers is used. Files whose name
    contains `skip_marker` are skipped.

    Args:
        headers: Maps output columns to source headers. Defaults to one column per distinct header,
            in order of first appearance, or no columns if there are no files.
    """

    def read_lines(skip_header: bool) -> DataFrame:
        rows = _scan_files(
            spark,
            paths,
            charset,
            skip_marker,
            header=skip_header,
            **_WHOLE_LINE_OPTIONS,
        )
        return rows.withColumns(
            {"file": F.col("_metadata.file_path"), "place": _line_id()}
        )

    first_blocks = read_lines(skip_header=False).filter(
        F.col("_metadata.file_block_start") == 0
    )
    header_names = parse_header(F.min_by("line", "place"), separator).alias("names")
    file_headers = materialize(
        first_blocks.groupBy("file").agg(header_names), "headers"
    )
    column_mapping = (
        {name: name for name in _union_column_names(file_headers)}
        if headers is None
        else headers
    )

    positions = file_headers.select(
        "file", find_header_positions(column_mapping.values()).alias("places")
    )
    data_lines = (
        read_lines(skip_header=True)
        .select("file", "line")
        .filter(has_content(F.col("line")))
    )
    joined = salted_join(data_lines, positions, ["file"], spread_by=["line"])
    parsed = joined.withColumn("cells", split_cells(F.col("line"), separator))
    return drop_unnamed_columns(
        parsed.select(*select_cells_by_position(column_mapping))
    )


def read_responses(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read saved registry responses, one per file, using the path's sort key as `page_id`."""
    return _read_whole_files(spark, paths).toDF("page_id", "response_json")


@dataclass(frozen=True)
class FolderDelivery:
    """Delivered files, given per feed name as file paths, globs or folders (read recursively).

    A file's `file_id` is its path, with every number zero-padded so that `page_10` sorts after
    `page_9`. A feed without paths has no rows.

    Attributes:
        allow_missing: Ignore paths that match nothing. By default they raise an error, so that a
            typo cannot overwrite a table with an empty one.
    """

    spark: SparkSession
    paths: Mapping[str, Paths]
    allow_missing: bool = False

    def lines(self, feed: Feed) -> DataFrame:
        """Return `file_id`, `file_name`, `line_id` and the string cells of each data line.

        `line_id` increases monotonically within a file. It is not a line number, because a task
        that reads a split from the middle of a file does not know how many lines precede it.
        """
        csv_options = {
            "schema": text_schema(feed.cells),
            "sep": feed.separator,
            "header": True,
        }
        paths = self._paths_of(feed.name)
        return _scan_files(
            self.spark, paths, feed.charset, feed.skip_marker, **csv_options
        ).select(
            _file_id(),
            F.col("_metadata.file_name").alias("file_name"),
            _line_id().alias("line_id"),
            *feed.cells,
        )

    def lines_by_header(self, feed: Feed, headers: Mapping[str, str]) -> DataFrame:
        """Return the string cells of each data line, mapped by each file's header.

        `headers` maps output columns to source headers. A column missing from a file is null.
        """
        dialect = feed.separator, feed.charset, feed.skip_marker
        return read_delimited(self.spark, self._paths_of(feed.name), *dialect, headers)

    def name_mapping(self) -> DataFrame:
        """Return the latest official name for each id in the mapping files.

        Paths that end in `.jsonl` are read as JSON Lines, and all others as one JSON object per file.
        """
        paths = self._paths_of(NAME_MAP)
        jsonl_paths = [path for path in paths if path.rstrip("/").endswith(".jsonl")]
        documents = _read_whole_files(
            self.spark, [path for path in paths if path not in jsonl_paths]
        )
        jsonl_entries = read_mapping_jsonl(
            self.spark, _to_glob_patterns(self.spark, jsonl_paths)
        )
        entries = [
            explode_mapping_entries(documents, F.col("value")),
            jsonl_entries.select(_file_id(), _line_id().alias("place"), "*"),
        ]
        return get_latest_entries(union_by_name(entries))

    def _paths_of(self, feed_name: str) -> list[str]:
        paths = _as_list(self.paths.get(feed_name, []))
        patterns = zip(paths, _to_glob_patterns(self.spark, paths))
        missing = [
            path
            for path, pattern in patterns
            if not filesystem.exists(self.spark, pattern)
        ]
        if missing and not self.allow_missing:
            raise FileNotFoundError(f"no {feed_name} files at {', '.join(missing)}")
        return [path for path in paths if path not in missing]


def _scan_files(
    spark: SparkSession, paths: Paths, charset: str, skip_marker: str | None, **options
) -> DataFrame:
    reader = spark.read.options(
        encoding=_java_charset_name(charset), recursiveFileLookup=True
    )
    rows = reader.csv(_to_glob_patterns(spark, paths), **options)
    return (
        rows.filter(~F.col("_metadata.file_name").contains(skip_marker))
        if skip_marker
        else rows
    )


def _read_whole_files(spark: SparkSession, paths: Paths) -> DataFrame:
    documents = spark.read.text(
        _to_glob_patterns(spark, paths), wholetext=True, recursiveFileLookup=True
    )
    return documents.select(_file_id(), "value")


def _union_column_names(file_headers: DataFrame) -> list[str]:
    occurrences = file_headers.select("file", F.posexplode("names").alias("at", "name"))
    first_occurrences = occurrences.groupBy("name").agg(
        F.min(F.struct(_natural_sort_key("file"), "at")).alias("first")
    )
    names = [
        row.name
        for row in first_occurrences.orderBy("first").limit(MAX_COLUMNS + 1).collect()
    ]
    if len(names) > MAX_COLUMNS:
        raise ValueError(f"the files have more than {MAX_COLUMNS} different headers")
    return names


def _file_id() -> Column:
    return _natural_sort_key("_metadata.file_path").alias("file_id")


def _natural_sort_key(path_column: str) -> Column:
    padded = F.regexp_replace(path_column, "[0-9]+", "0" * _SORT_PAD_WIDTH + "$0")
    return F.regexp_replace(padded, f"0*([0-9]{{{_SORT_PAD_WIDTH},}})", "$1")


def _line_id() -> Column:
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
    return F.col("_metadata.file_block_start") + row_in_partition


def _to_glob_patterns(spark: SparkSession, paths: Paths) -> list[str]:
    return [filesystem.to_glob_pattern(spark, path) for path in _as_list(paths)]


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _java_charset_name(charset: str) -> str:
    """Resolve aliases such as `latin1`, which Spark's reader does not accept."""
    return {"iso8859-1": LATIN_1, "utf-8": UTF_8}.get(
        codecs.lookup(charset).name, charset
    )
