"""Access to the input tables in a data directory and the derived views shared across jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bankloom.operators.fields import get_accepted_rows
from bankloom.plans import delivery, registry, staging, trusted
from bankloom.sources import feeds
from bankloom.sources.archive import ArchivedDelivery
from bankloom.sources.tables import read_table


@dataclass(frozen=True)
class JobInputs:
    """`inputs[name]` returns a raw table. Views are lazy, so a job reads only what it needs."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def archive(self) -> ArchivedDelivery:
        """Return a reader for the archived source files."""
        return ArchivedDelivery(self["source_files"])

    def official_names(self) -> DataFrame:
        """Return the registry's latest name for each id."""
        return registry.name_mapping(self["registry"])

    def trusted_banks(self) -> DataFrame:
        """Return the cleaned bank list."""
        return trusted.clean_banks(self["banks"], self.official_names())

    def trusted_employers(self) -> DataFrame:
        """Return the cleaned employer ratings."""
        return trusted.clean_employers(
            self["employers_by_segment"], self["employer_denylist"]
        )

    def trusted_complaints(self) -> DataFrame:
        """Return the cleaned complaint rows."""
        return trusted.clean_complaints(self["complaints"])

    def trusted_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the cleaned banks, employers and complaints."""
        return self.trusted_banks(), self.trusted_employers(), self.trusted_complaints()

    def summary(self) -> DataFrame:
        """Return each bank with its employer ratings and complaint metrics."""
        return delivery.build_bank_summary(*self.trusted_tables())

    def all_employers(self) -> DataFrame:
        """Return the union of both raw employer feeds."""
        return staging.union_employer_feeds(
            self["employers_by_segment"], self["employers_by_id"]
        )

    def staged(self, feed: feeds.Feed) -> DataFrame:
        """Return a feed's typed rows that pass staging validation."""
        return get_accepted_rows(self[feed.name], feed.fields)

    def institution_details(self) -> DataFrame:
        """Return the staged bank and employer details per id."""
        banks = self.staged(feeds.BANKS)
        employers = self.staged(feeds.EMPLOYERS_BY_ID)
        return staging.institution_details(banks, employers)

    def fact(self) -> DataFrame:
        """Return the staged complaint rows enriched with bank and employer details."""
        complaints = self.staged(feeds.COMPLAINTS)
        return staging.build_complaint_fact(
            complaints, self.institution_details(), raw=self["complaints"]
        )
