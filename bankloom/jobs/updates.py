"""Jobs that incrementally update stored tables from new deliveries.

Each job bootstraps its table from the loaded history if it does not exist in the target. The tables
are versioned, so a failed update leaves the previous version readable. Updates are idempotent.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.functions.reports import parse_report_period
from bankloom.jobs.inputs import JobInputs
from bankloom.operators.aggregates import last_per_key
from bankloom.operators.joins import find_unmatched
from bankloom.operators.merging import get_changed_rows, upsert
from bankloom.operators.sets import union_by_name
from bankloom.plans import files, registry, restatements, totals, trusted
from bankloom.sources import feeds, json_documents
from bankloom.sources.archive import ArchivedDelivery
from bankloom.sources.tables import get_load_order_columns
from bankloom.storage.keyed import KeyedTable
from bankloom.storage.parquet import write_parquet
from bankloom.storage.scratch import materialize
from bankloom.storage.versioned import VersionedTable
from bankloom.storage.warehouse import Warehouse


def merge_into(
    table: KeyedTable, incoming: DataFrame, remember: Mapping[str, str] | None = None
) -> DataFrame:
    """Upsert only the new or changed incoming rows and return the merge outcome for every key."""
    existing = table.read()
    incoming = materialize(incoming, "incoming")
    table.write(get_changed_rows(existing, incoming, table.key))
    return upsert(existing, incoming, table.key, remember)


def upsert_name_mapping(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Upsert the saved registry responses into the name mapping and return the outcome per id."""
    inputs = JobInputs(spark, data_dir)
    table = (target or Warehouse.scratch(spark)).keyed("current.name_map", "cnpj")
    if not table.exists():
        table.write(inputs.official_names())
    records = json_documents.parse_registry_records(inputs["registry_pages"])
    incoming = registry.name_mapping(records, json_documents.RECORD_ORDER)
    return merge_into(table, incoming, remember={"nome_depara": "previous_name"})


def merge_bank_list(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Upsert the archived bank lists into a table keyed by id and return the outcome per id."""
    inputs = JobInputs(spark, data_dir)
    official_names = materialize(inputs.official_names(), "official_names")

    def get_latest_banks(raw_banks: DataFrame) -> DataFrame:
        banks = trusted.clean_banks(raw_banks, official_names).dropna(subset="cnpj")
        return last_per_key(banks, ["cnpj"], get_load_order_columns(banks)).select(
            "cnpj", "segmento", "nome"
        )

    table = (target or Warehouse.scratch(spark)).keyed("current.banks", "cnpj")
    if not table.exists():
        table.write(get_latest_banks(inputs["banks"]))
    return merge_into(table, get_latest_banks(inputs.archive().lines(feeds.BANKS)))


def open_complaint_history(target: Warehouse) -> VersionedTable:
    """Open the merged complaints table, partitioned by quarter. Malformed quarters share a partition."""
    return target.versioned(
        "current.complaints", part=F.coalesce(parse_report_period(), F.lit(-1))
    )


def merge_restated_complaints(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Merge new and restated reports into the complaints table, rewriting only affected quarters."""
    inputs = JobInputs(spark, data_dir)
    table = open_complaint_history(target or Warehouse.scratch(spark))
    if not table.exists():
        null_file_id = F.lit(None).cast("bigint").alias("file_id")
        table.write(inputs.trusted_complaints().select(null_file_id, "*"))
    cleaned = trusted.clean_complaints(inputs.archive().lines(feeds.COMPLAINTS))
    incoming = materialize(cleaned, "incoming_complaints")
    replaced = table.merge(incoming, restatements.apply_restatements)
    return restatements.summarize_merge(replaced, incoming, table.read())


def aggregate_new_files(sums_table: VersionedTable, archive: ArchivedDelivery) -> None:
    """Add unprocessed report files to the stored `totals.sum_by_institution` aggregates.

    Each refresh writes a manifest of the files it processed. The manifest is written first and takes
    effect only once the sums are committed, so a failure in between neither loses nor double-counts
    data. Smaller, earlier manifests are compacted into the new one, so only about log2(n) manifests
    are read after n refreshes.
    """
    version = sums_table.version()
    manifest_dir = f"{sums_table.path}/counted_files"
    manifests = {
        v: sums_table.spark.read.parquet(f"{manifest_dir}/{v}")
        for v in _iter_manifest_versions(version - 1)
    }
    report_files = archive.files_of(feeds.COMPLAINTS)
    new_files = files.deduplicate_files(report_files.select("*", files.file_checksum()))
    if manifests:
        new_files = find_unmatched(
            new_files, union_by_name(manifests.values()), files.FILE_IDENTITY_COLUMNS
        )
    new_files = materialize(new_files, "new_files")
    if new_files.isEmpty():
        return
    manifests_to_compact = [
        manifests[v] for v in manifests.keys() - _iter_manifest_versions(version)
    ]
    write_parquet(
        union_by_name([new_files, *manifests_to_compact]), f"{manifest_dir}/{version}"
    )
    new_complaints = ArchivedDelivery(
        report_files.join(new_files, "file_id", "left_semi")
    ).lines(feeds.COMPLAINTS)
    new_sums = totals.sum_by_institution(trusted.clean_complaints(new_complaints))
    sums_table.write(totals.merge_sums(sums_table.read(), new_sums))


def _iter_manifest_versions(version: int) -> Iterator[int]:
    """Yield the manifest versions that cover all refreshes through `version`, e.g. 13, 12, 8 for 13."""
    while version > 0:
        yield version
        version &= version - 1


def refresh_totals_incrementally(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Update the stored per-institution totals from archived reports not yet processed."""
    inputs = JobInputs(spark, data_dir)
    sums_table = (target or Warehouse.scratch(spark)).versioned(
        "current.institution_sums"
    )
    if not sums_table.exists():
        sums_table.write(totals.sum_by_institution(inputs.trusted_complaints()))
    aggregate_new_files(sums_table, inputs.archive())
    return totals.sums_to_metrics(sums_table.read())


JOBS = (
    upsert_name_mapping,
    merge_bank_list,
    merge_restated_complaints,
    refresh_totals_incrementally,
)
