"""Parsing of JSON documents stored in a string column: registry responses and id-to-name mappings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.functions import ColumnOrName
from bankloom.functions.text import has_value
from bankloom.model import MAPPING_COLUMNS
from bankloom.operators.aggregates import last_per_key
from bankloom.sources.tables import text_schema
from bankloom.storage import filesystem

# The fields that are read from each record of a registry response: the id and the official name.
RECORD_SCHEMA = "struct<codigoCNPJ8: string, nomeEntidadeInteresse: string>"

# Sort columns for exploded records; higher values are more recent.
RECORD_ORDER = ("page_id", "record_no")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict_json(text: ColumnOrName, schema: str) -> Column:
    """Parse text that is exactly one valid JSON value of the given schema; otherwise return null.

    `from_json` alone returns partial results for truncated documents and ignores content after the
    first value. The text is therefore wrapped in an envelope with a trailing sentinel field, which
    is only parsed if the text before it is complete. Trailing object syntax in the text could close
    the envelope early, so the text must also parse as the only element of an array, where such
    syntax is invalid.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    envelope = F.when(
        is_single_value, F.concat(F.lit('{"body":'), text, F.lit(',"complete":true}'))
    )
    parsed = F.from_json(
        envelope, f"body {schema}, complete boolean", _STRICT_JSON_OPTIONS
    )
    return F.get(F.filter(F.array(parsed), lambda result: result["complete"]), 0)[
        "body"
    ]


def parse_response_records(response: ColumnOrName = "response_json") -> Column:
    """Return the record array of a registry response; null for error and malformed responses."""
    records = parse_strict_json(response, f"struct<value: array<{RECORD_SCHEMA}>>")[
        "value"
    ]
    # One non-object element makes the whole array null, so fall back to parsing each element.
    elements = parse_strict_json(response, "struct<value: array<string>>")["value"]
    return F.coalesce(
        records,
        F.transform(elements, lambda element: F.from_json(element, RECORD_SCHEMA)),
    )


def explode_records(pages: DataFrame, records: ColumnOrName) -> DataFrame:
    """Explode pages into one row per record, with its one-based position as `record_no`."""
    return pages.select(
        "page_id", F.posexplode(records).alias("place", "record")
    ).select(
        "page_id",
        (F.col("place") + 1).alias("record_no"),
        F.col("record.codigoCNPJ8").alias("codigo_cnpj8"),
        F.col("record.nomeEntidadeInteresse").alias("nome_entidade"),
    )


def parse_registry_records(pages: DataFrame) -> DataFrame:
    """Flatten saved responses (`page_id`, `response_json`). Unparseable ones produce no rows."""
    return explode_records(pages, parse_response_records())


def find_unparseable_responses(pages: DataFrame) -> DataFrame:
    """Return unparseable pages with their `problem`: `missing`, `not_json` or `no_records`."""
    problem = (
        F.when(~has_value("response_json"), "missing")
        .when(F.isnull(parse_strict_json("response_json", "variant")), "not_json")
        .otherwise("no_records")
    )
    return pages.filter(F.isnull(parse_response_records())).select(
        "page_id", problem.alias("problem")
    )


def explode_mapping_entries(documents: DataFrame, text: Column) -> DataFrame:
    """Explode id-to-name JSON objects into a row per entry, with `file_id` and position (`place`)."""
    entries = F.posexplode(parse_strict_json(text, "map<string, string>"))
    return documents.select("file_id", entries.alias("place", *MAPPING_COLUMNS))


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate `explode_mapping_entries` output by id, keeping the latest by file and position."""
    return last_per_key(entries, ["cnpj"], ["file_id", "place"]).select(
        *MAPPING_COLUMNS
    )


def write_mapping_jsonl(mapping: DataFrame, path: str) -> DataFrame:
    """Overwrite the folder at `path` with the mapping as UTF-8 JSON Lines, and read it back."""
    with filesystem.replacing(mapping.sparkSession, path) as folder:
        mapping.select(*MAPPING_COLUMNS).write.json(folder)
    return read_mapping_jsonl(mapping.sparkSession, [path])


def read_mapping_jsonl(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read mappings that were saved as JSON Lines."""
    schema = text_schema(MAPPING_COLUMNS)
    return spark.read.json(
        list(paths), schema, mode="FAILFAST", recursiveFileLookup=True
    )
