"""Path utilities that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Matches Spark output in a table folder: data files, partition folders, markers and checksums.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|\w+=.*|[_.].*")
_GLOB_CHAR_PATTERN = re.compile(r"[][{}*?\\]")

# Staging and backup folders next to a table. Spark's readers ignore them.
INCOMING_FOLDER = "_incoming"
REPLACED_FOLDER = "_replaced"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a path or glob, in ascending order."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Escape glob metacharacters if the literal path exists; otherwise return it unchanged."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", str(path))
        if filesystem.exists(hadoop_path)
        else path
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a committed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise if overwriting the folder would delete anything other than a Spark-written table."""
    if not exists(spark, folder) or is_complete(spark, folder):
        return
    names = (entry.rsplit("/", 1)[1] for entry in glob(spark, f"{folder}/*"))
    if not is_folder(spark, folder) or not all(
        map(_SPARK_OUTPUT_PATTERN.fullmatch, names)
    ):
        raise FileExistsError(
            f"{folder} is not an earlier table, so it is not replaced"
        )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder rather than a file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isDirectory()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder, creating parents as needed. The destination must not exist."""
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    _, destination_path = _resolve_hadoop_path(spark, destination)
    filesystem.mkdirs(destination_path.getParent())
    if filesystem.exists(destination_path) or not filesystem.rename(
        source_path, destination_path
    ):
        raise OSError(f"cannot move {source} to {destination}")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file. The path must not exist."""
    temp_path = f"{path}.{uuid.uuid4().hex[:8]}.draft"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(filesystem.create(hadoop_path)) as file:
        file.write(text.encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created in this run."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.delete(hadoop_path, True)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a path to write a table to, and swap it in as `folder` if the block succeeds.

    On failure, the existing table is unchanged. On success, it is moved to the sibling `_replaced`
    folder, where it remains available for rollback until a retention policy deletes it.
    """
    if not exists(spark, folder):
        yield folder
        return
    check_safe_to_overwrite(spark, folder)
    parent, name = qualify_path(spark, folder).rsplit("/", 1)
    version = f"{name}.{datetime.now(UTC):%Y%m%dT%H%M%S}.{uuid.uuid4().hex[:8]}"
    staging_path, backup_path = (
        f"{parent}/{subfolder}/{version}"
        for subfolder in (INCOMING_FOLDER, REPLACED_FOLDER)
    )
    try:
        yield staging_path
    except Exception:
        delete_folder(spark, staging_path)
        raise
    move(spark, folder, backup_path)
    try:
        move(spark, staging_path, folder)
    except Exception:
        move(spark, backup_path, folder)
        raise
