"""Copy-on-write Parquet tables that support merges without overwriting data in place."""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.storage import filesystem
from bankloom.storage.parquet import write_parquet

_VERSION_FOLDER_PATTERN = re.compile(
    r"/version=(?P<version>\d+)(?:/part=(?P<part>-?\d+))?$"
)
# The partition ID used for an unpartitioned table.
_WHOLE_TABLE_PART = 0


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A table that writes every change to a new folder, `path/version=N/part=P`.

    A version contains only the partitions it changed, and its manifest maps every partition to
    the version that holds it. The manifest is written last and commits the version, so a failed
    write leaves the table unchanged. Earlier versions are never listed, so merge cost depends on
    the affected partitions rather than the length of the history. Assumes a single writer.

    Attributes:
        part: A non-null, low-cardinality integer expression to partition by, such as the quarter.
            If None, each version contains the whole table.
    """

    spark: SparkSession
    path: str
    part: Column | None = None

    def version(self) -> int:
        """Return the latest committed version number, starting at 1, or 0 if there is none."""
        # Manifests are numbered consecutively, so an exponential search finds the latest.
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return not self._is_free(1)

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions, unaffected by later writes."""
        manifest = self._versions_by_part(self.version())
        selected_parts = [
            part for part in manifest if partitions is None or part in partitions
        ]
        if selected_parts:
            return self.spark.read.parquet(
                *[self._folder(manifest[part], part) for part in selected_parts]
            )
        if not self.exists():
            raise FileNotFoundError(f"nothing has been committed to {self.path} yet")
        return self.spark.read.parquet(f"{self.path}/columns")

    def write(self, df: DataFrame) -> None:
        """Commit a new version that replaces the partitions present in `df`."""
        version = self.version() + 1
        updated_entries = dict.fromkeys(self._write_parts(df, version), version)
        manifest_entries = sorted(
            (self._versions_by_part(version - 1) | updated_entries).items()
        )
        filesystem.create_text(
            self.spark, self._manifest(version), json.dumps(manifest_entries)
        )

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Replace the partitions in `incoming_df` with `merge_fn(existing_df, incoming_df)`.

        Returns the rows that those partitions held before the merge.
        """
        existing_df = (
            self.read(self.parts_of(incoming_df))
            if self.exists()
            else incoming_df.limit(0)
        )
        self.write(merge_fn(existing_df, incoming_df))
        return existing_df

    def parts_of(self, df: DataFrame) -> list[int] | None:
        """Return the distinct partition values in `df`, or None if the table is unpartitioned."""
        return (
            None if self.part is None else df.agg(F.collect_set(self.part)).first()[0]
        )

    def superseded_folders(self) -> list[str]:
        """List the data folders that new readers no longer need, for retention cleanup."""
        manifest = self._versions_by_part(self.version())
        superseded = []
        for folder in filesystem.glob(self.spark, self._folder("*", "*")):
            version, part = map(
                int, _VERSION_FOLDER_PATTERN.search(folder).groups(_WHOLE_TABLE_PART)
            )
            if version < manifest.get(part, 0):
                superseded.append((version, part, folder))
        return [folder for _, _, folder in sorted(superseded)]

    def _write_parts(self, df: DataFrame, version: int) -> list[int]:
        """Write a version's data files and return the partitions written."""
        folder = f"{self.path}/version={version}"
        if self.part is None:
            write_parquet(df, folder)
            return [_WHOLE_TABLE_PART]
        if version == 1:
            # Store the schema separately, as an empty table has no partitions to infer it from.
            write_parquet(df.limit(0), f"{self.path}/columns")
        write_parquet(df.withColumn("part", self.part), folder, ["part"])
        partition_paths = filesystem.glob(self.spark, self._folder(version, "*"))
        return [
            int(_VERSION_FOLDER_PATTERN.search(path)["part"])
            for path in partition_paths
        ]

    def _versions_by_part(self, version: int) -> dict[int, int]:
        """Read the partition-to-version mapping from a version's manifest."""
        if not version:
            return {}
        return dict(
            json.loads(filesystem.read_text(self.spark, self._manifest(version)))
        )

    def _is_free(self, version: int) -> bool:
        return not filesystem.exists(self.spark, self._manifest(version))

    def _manifest(self, version: int) -> str:
        return f"{self.path}/_manifests/{version}.json"

    def _folder(self, version: int | str, part: int | str) -> str:
        folder = f"{self.path}/version={version}"
        return folder if self.part is None else f"{folder}/part={part}"
