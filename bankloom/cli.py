"""Command-line interface. Job errors propagate, so the process exits with a non-zero status."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bankloom.jobs import catalog, layers, published, registry, warehouse
from bankloom.jobs.database import build_fact_in_database, deliver_layers
from bankloom.session import build_session
from bankloom.sources import feeds, folders
from bankloom.storage.database import Database
from bankloom.storage.warehouse import Warehouse

_LAYER_FEEDS = ("banks", "employers_by_segment", "complaints", feeds.NAME_MAP)
_WAREHOUSE_FEEDS = tuple(feed.name for feed in feeds.DELIMITED_FEEDS)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        _print_jobs()
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("bankloom").setLevel(logging.INFO)
    spark = build_session(arguments.master)
    if arguments.quiet:
        spark.sparkContext.setLogLevel("ERROR")
    result = arguments.run(spark, arguments)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show)
    return 0


def _print_jobs() -> None:
    for module in catalog.MODULES:
        print(f"\n{_get_doc_summary(module)}")
        for job in module.JOBS:
            print(f"  {job.__name__:<30} {_get_doc_summary(job)}")


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = catalog.JOBS[arguments.job]
    options = dict(arguments.set)
    if arguments.target:
        options["target"] = _get_target_warehouse(spark, arguments)
    unknown_options = sorted(set(options) - set(inspect.signature(job).parameters))
    if unknown_options:
        raise SystemExit(f"{arguments.job} does not take: {', '.join(unknown_options)}")
    return job(spark, arguments.data, **options)


def _publish_layers(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    source = _create_folder_source(spark, arguments, _LAYER_FEEDS)
    target = _get_target_warehouse(spark, arguments)
    return layers.build_layers(
        source, arguments.deny, target, _get_optional_database(spark, arguments)
    )


def _load_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    source = _create_folder_source(spark, arguments, _WAREHOUSE_FEEDS)
    target = _get_target_warehouse(spark, arguments)
    database = _get_optional_database(spark, arguments)
    return warehouse.build_warehouse(
        source, target, arguments.strict, arguments.append, database
    )


def _build_mapping(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    pages = folders.read_responses(spark, arguments.responses)
    return registry.save_name_mapping(pages, _get_target_warehouse(spark, arguments))


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return getattr(
        published.audit_layers(_get_target_warehouse(spark, arguments)),
        arguments.report,
    )


def _deliver(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return deliver_layers(
        _get_target_warehouse(spark, arguments), _get_configured_database(spark)
    )


def _build_fact(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return build_fact_in_database(_get_configured_database(spark), arguments.append)


def _create_folder_source(
    spark: SparkSession, arguments: argparse.Namespace, feed_names: Sequence[str]
) -> folders.FolderDelivery:
    paths = {name: getattr(arguments, name) or [] for name in feed_names}
    return folders.FolderDelivery(spark, paths, arguments.allow_missing)


def _get_target_warehouse(
    spark: SparkSession, arguments: argparse.Namespace
) -> Warehouse:
    return Warehouse(spark, arguments.target, arguments.prefix)


def _get_optional_database(
    spark: SparkSession, arguments: argparse.Namespace
) -> Database | None:
    return _get_configured_database(spark) if arguments.database else None


def _get_configured_database(spark: SparkSession) -> Database:
    database = Database.from_environment(spark)
    if database is None:
        raise SystemExit("name the database by DB_URL or DB_HOST in the environment")
    return database


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bankloom")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs that `run` knows")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        command.add_argument(
            "--master", help="Spark master, if spark-submit has not set one"
        )
        command.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        command.add_argument(
            "--quiet", action="store_true", help="hide Spark's own warnings"
        )
        return command

    command = add_command("run", _run_job, "run a job over a folder of input tables")
    command.add_argument("job", choices=catalog.JOBS, metavar="JOB")
    command.add_argument("--data", required=True, help="folder of the input tables")
    command.add_argument(
        "--set", action="append", default=[], type=_option, metavar="NAME=VALUE"
    )
    _add_target_arguments(command, required=False)

    command = add_command(
        "layers", _publish_layers, "publish all layers from delivered files"
    )
    _add_file_arguments(command, _LAYER_FEEDS, required=True)
    command.add_argument(
        "--deny", nargs="+", default=[], metavar="NAME", help="employers to drop"
    )

    command = add_command(
        "warehouse", _load_warehouse, "load typed tables from delivered files"
    )
    _add_file_arguments(command, _WAREHOUSE_FEEDS, required=False)
    command.add_argument(
        "--strict", action="store_true", help="fail if any line is rejected"
    )
    command.add_argument(
        "--append", action="store_true", help="keep the lines staged earlier"
    )

    command = add_command(
        "mapping", _build_mapping, "build the name mapping from saved responses"
    )
    command.add_argument("--responses", nargs="+", required=True, metavar="PATH")
    _add_target_arguments(command, required=True)

    command = add_command(
        "audit", _audit, "audit the stored tables of a published target"
    )
    command.add_argument("--report", choices=published.Audit._fields, default="checks")
    _add_target_arguments(command, required=True)

    command = add_command(
        "deliver", _deliver, "copy a published target to the database"
    )
    _add_target_arguments(command, required=True)

    command = add_command(
        "fact", _build_fact, "build the database's fact table from its staging"
    )
    command.add_argument(
        "--append", action="store_true", help="keep the rows stored earlier"
    )
    return parser


def _add_target_arguments(command: argparse.ArgumentParser, required: bool) -> None:
    command.add_argument(
        "--target", required=required, help="folder to keep the tables in"
    )
    command.add_argument(
        "--prefix", default="", help="put before each layer's name in the catalog"
    )


def _add_file_arguments(
    command: argparse.ArgumentParser, feed_names: Sequence[str], required: bool
) -> None:
    for name in feed_names:
        flag = "--" + name.replace("_", "-")
        command.add_argument(flag, nargs="+", required=required, metavar="PATH")
    command.add_argument(
        "--allow-missing", action="store_true", help="skip paths without files"
    )
    _add_target_arguments(command, required=True)
    command.add_argument(
        "--database", action="store_true", help="also load the tables over JDBC"
    )


def _option(text: str) -> tuple[str, object]:
    """Split `name=value` and parse the value as JSON, falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_doc_summary(obj) -> str:
    return inspect.getdoc(obj).splitlines()[0]
