"""A progress log, stored in the target warehouse, that tracks the completed steps of a build."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.operators.sets import union_by_name
from bankloom.storage import filesystem
from bankloom.storage.warehouse import Warehouse


@dataclass
class Attempt:
    """One attempt at a build. Completed steps are never rerun, so new inputs need a new target."""

    target: Warehouse
    number: int
    finished_in: dict[str, int]
    tables: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def start(cls, target: Warehouse) -> "Attempt":
        """Start the next attempt and log it, so it is counted even if it completes no steps."""
        entries = []
        if filesystem.is_complete(target.spark, target.path("progress")):
            # The log is small enough to collect: one entry per attempt and one per step.
            reader = target.spark.read.schema("attempt int, step string")
            entries = reader.json(target.path("progress")).collect()
        attempt_number = max((entry.attempt for entry in entries), default=0) + 1
        attempt_by_step = {entry.step: entry.attempt for entry in entries if entry.step}
        attempt = cls(target, attempt_number, attempt_by_step)
        attempt._record(None)
        return attempt

    def step(self, name: str, df: DataFrame, table: str) -> DataFrame:
        """Publish `df` unless this step has already completed, and return the stored table.

        A step is logged only after its write has been committed.
        """
        if name in self.finished_in:
            self.target.ensure_table(table, df.schema)
        else:
            self.target.publish(df, table)
            self._record(name)
            self.finished_in[name] = self.number
        self.tables[name] = self.target.table(table)
        return self.tables[name]

    def report(self) -> DataFrame:
        """Return one row per step so far, with the attempt that completed it and its row count."""
        return union_by_name(
            table_df.agg(
                F.lit(step_no).alias("step_no"),
                F.lit(name).alias("table_name"),
                F.lit(self.finished_in[name]).alias("finished_in_attempt"),
                F.count("*").alias("row_count"),
            )
            for step_no, (name, table_df) in enumerate(self.tables.items(), start=1)
        )

    def _record(self, step: str | None) -> None:
        entry_df = self.target.spark.range(1, numPartitions=1).select(
            F.lit(self.number).alias("attempt"),
            F.lit(step).cast("string").alias("step"),
        )
        entry_df.write.json(self.target.path("progress"), mode="append")
