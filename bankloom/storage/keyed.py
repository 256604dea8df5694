"""Merge-on-read Parquet tables with one row per key, where upserts write only the changed rows."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.operators.aggregates import last_per_key
from bankloom.operators.sets import union_with_source_label
from bankloom.storage import filesystem
from bankloom.storage.parquet import write_parquet

MAX_DELTAS = 8

_COMMITTED_DELTA_PATTERN = re.compile(r"/changes_(\d+)_to_(\d+)/_SUCCESS$")


class _Delta(NamedTuple):
    """A folder holding the changes with sequence numbers `first` through `last`."""

    first: int
    last: int


@dataclass(eq=False)
class KeyedTable:
    """A table stored as delta folders, each of which becomes visible once Spark commits it.

    Reads resolve each key to the latest delta that contains it. When there are more than
    `MAX_DELTAS`, the newest are compacted into one. An older delta is included only once the newer
    ones total half its size, so a row is rewritten a logarithmic number of times rather than on
    every update. Assumes a single writer.

    Attributes:
        key: The primary key column.
        order_by: Precedence columns. The highest value wins, even if a lower one is written later.
        patches: Whether deltas are partial updates, where missing or null columns keep their
            previous values.
    """

    spark: SparkSession
    path: str
    key: str
    order_by: Sequence[str] = ()
    patches: bool = False
    _written: set[_Delta] = field(default_factory=set, init=False, repr=False)

    def exists(self) -> bool:
        """Return whether any delta has been committed."""
        return bool(self._committed())

    def read(self) -> DataFrame:
        """Return a snapshot of the table, valid until the second subsequent compaction."""
        if not (deltas := self._current()):
            raise FileNotFoundError(f"nothing has been committed to {self.path} yet")
        return self._combined(deltas)

    def write(self, changes_df: DataFrame) -> None:
        """Idempotently upsert rows. `changes_df` must have at most one row per key."""
        deltas = self._current()
        sequence_number = deltas[-1].last + 1 if deltas else 1
        deltas.append(
            self._commit(changes_df, _Delta(sequence_number, sequence_number))
        )
        if len(deltas) > MAX_DELTAS:
            self._compact(deltas)

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer need, for a retention policy to delete.

        A writer deletes only the deltas it wrote itself, so each earlier run leaves a few behind.
        """
        return [
            self._folder(delta)
            for delta in sorted(self._committed() - set(self._current()))
        ]

    def _compact(self, deltas: list[_Delta]) -> None:
        # Delete deltas superseded by the previous compaction; readers have had time to finish.
        for delta in self._written - set(deltas):
            filesystem.delete_folder(self.spark, self._folder(delta))
            self._written.remove(delta)
        sizes = [
            filesystem.size_in_bytes(self.spark, self._folder(delta))
            for delta in deltas
        ]
        start = len(deltas) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self._commit(
            self._combined(deltas[start:]), _Delta(deltas[start].first, deltas[-1].last)
        )

    def _commit(self, rows: DataFrame, delta: _Delta) -> _Delta:
        write_parquet(rows, self._folder(delta))
        self._written.add(delta)
        return delta

    def _combined(self, deltas: list[_Delta]) -> DataFrame:
        delta_dfs = {
            delta.last: self.spark.read.parquet(self._folder(delta)) for delta in deltas
        }
        union_df = union_with_source_label(delta_dfs, "_change")
        order_columns = [*self.order_by, "_change"]
        if len(deltas) == 1:
            return union_df.drop("_change")
        if not self.patches:
            return last_per_key(union_df, [self.key], order_columns).drop("_change")
        latest_non_null = [
            F.max_by(
                column, F.when(F.isnotnull(column), F.struct(*order_columns))
            ).alias(column)
            for column in union_df.drop("_change", self.key).columns
        ]
        return union_df.groupBy(self.key).agg(*latest_non_null)

    def _committed(self) -> set[_Delta]:
        markers = filesystem.glob(self.spark, f"{self.path}/changes_*/_SUCCESS")
        return {
            _Delta(*map(int, _COMMITTED_DELTA_PATTERN.search(marker).groups()))
            for marker in markers
        }

    def _current(self) -> list[_Delta]:
        """List the deltas that have not been superseded by compaction, oldest first."""
        active_deltas: list[_Delta] = []
        for delta in sorted(
            self._committed(), key=lambda delta: (delta.first, -delta.last)
        ):
            if not active_deltas or delta.first > active_deltas[-1].last:
                active_deltas.append(delta)
        return active_deltas

    def _folder(self, delta: _Delta) -> str:
        return f"{self.path}/changes_{delta.first}_to_{delta.last}"
