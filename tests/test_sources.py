"""Test the source file readers on synthetic input, some of it deliberately malformed."""

import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from bankloom import model
from bankloom.sources import feeds, folders, json_documents
from bankloom.sources.archive import ArchivedDelivery
from bankloom.sources.cells import split_cells
from bankloom.sources.tables import read_table
from tests import made_up
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.made_up import REPLACEMENT_CHAR, create_df


def make_archive(spark, feed: str, *contents: bytes) -> ArchivedDelivery:
    files = [
        {"feed": feed, "file_name": "file", "file_bytes": content}
        for content in contents
    ]
    return ArchivedDelivery(made_up.table(spark, "source_files", files))


def test_lines_maps_columns_by_position_and_preserves_line_numbers(spark):
    content = b'head\r\nS1\t007\t"A\tB \\"C\\""\r\n \t\n\nS2\n\t-\t x \tsurplus\nS3\t1\tA\xc7O'
    lines_df = make_archive(spark, "banks", content, b"", b"only a header\n").lines(
        feeds.BANKS
    )
    assert_rows_equal(
        lines_df.drop("file_id", "file_name"),
        [
            (2, "S1", "007", 'A\tB "C"'),
            (5, "S2", None, None),
            (6, None, "-", " x "),
            (7, "S3", "1", f"A{REPLACEMENT_CHAR}O"),
        ],
    )


@pytest.mark.parametrize("separator", [";", "|", "\t"])
def test_split_cells_round_trips_delimited_lines(spark, separator):
    cells = [
        "",
        " ",
        "a",
        '"',
        separator,
        f'a "b"{separator} c',
        f'"{separator}"',
        "a\\b",
    ]
    rows = [list(row) for row in itertools.product(cells, repeat=3)]
    lines_df = create_df(
        spark,
        "line string",
        [(made_up.format_delimited_line(row, separator),) for row in rows],
    )
    assert [
        row[0]
        for row in lines_df.select(split_cells(F.col("line"), separator)).collect()
    ] == rows


def test_lines_by_header_uses_first_duplicate_header(spark):
    archive = make_archive(
        spark, "complaints", b"B \x96 C;other;A;A\n1;2;3;4", b"\xcd;A\n5;6"
    )
    lines_df = archive.lines_by_header(
        feeds.COMPLAINTS, {"a": "A", "b": "B - C", "i": "Í"}
    )
    assert_rows_equal(lines_df, [(1, "3", "1", None), (2, "6", None, "5")])


def test_name_mapping_keeps_latest_entry_per_key_from_valid_files(spark):
    files = [
        b'{"1": "a", "2": "b", "3": "c"}',
        b'{"1": "x", "1": "y", "2": null}',
        b'{"3": "z"',
    ]
    mapping_df = make_archive(spark, feeds.NAME_MAP, *files).name_mapping()
    assert_rows_equal(mapping_df, [("1", "y"), ("2", None), ("3", "c")])


def test_responses_with_truncation_or_trailing_characters_are_skipped(spark):
    valid_json = '{"value": [{"codigoCNPJ8": "1", "nomeEntidadeInteresse": "A"}], "next": {"a": 1}}'
    malformed = [valid_json[:length] for length in range(len(valid_json))] + [
        valid_json + char for char in "x}],"
    ]
    pages_df = made_up.table(
        spark,
        "registry_pages",
        [{"response_json": r} for r in [valid_json, *malformed]],
    )
    assert_rows_equal(
        json_documents.parse_registry_records(pages_df), [(1, 1, "1", "A")]
    )


def test_json_with_members_after_closing_brace_is_rejected(spark):
    pages = [{"response_json": '{"value": [{"codigoCNPJ8": "1"}]},"x":1'}]
    pages = made_up.table(spark, "registry_pages", pages)
    assert json_documents.parse_registry_records(pages).isEmpty()
    assert_rows_equal(
        json_documents.find_unparseable_responses(pages), [(1, "not_json")]
    )
    assert (
        make_archive(spark, feeds.NAME_MAP, b'{"1":"A"},"2":"B"')
        .name_mapping()
        .isEmpty()
    )


def test_response_parsing_matches_json_loads_on_fuzzed_input(spark):
    valid_json = '{"n":[1.5, null], "value": [{"codigoCNPJ8": "1", "x":{"y":"\\""}}, {}, 7], "z": true}'
    rng, texts = random.Random(4), {valid_json}
    for _ in range(4000):
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice([rng.randrange(len(text)), len(text)])
            inserted = rng.choice(
                ["", *"{}[],:\"' 0\n", ',"k":1', ',"complete":true}', "],["]
            )
            text = text[:pos] + inserted + text[pos + rng.randrange(2) :]
        texts.add(text)

    def count_records(text):
        try:
            value = json.loads(text)["value"]
        except (ValueError, KeyError, TypeError):
            return None
        return len(value) if isinstance(value, list) else None

    pages_df = create_df(spark, "response_json string", [(text,) for text in texts])
    result_df = pages_df.select(
        "*", F.array_size(json_documents.parse_response_records())
    )
    assert_rows_equal(result_df, [(text, count_records(text)) for text in texts])


def test_name_mapping_reads_mixed_formats_and_prefers_higher_numbered_files(
    spark, tmp_path
):
    files = {
        "names_9.jsonl": '{"cnpj": "1", "nome_depara": "old"}\n{"cnpj": "2", "nome_depara": "B"}',
        "names_10.jsonl": '{"cnpj": "1", "nome_depara": "A"}\n{"cnpj": "3", "nome_depara": "old"}',
        "names_11.json": '{\n"3": "C"\n}',
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    paths = {feeds.NAME_MAP: [str(tmp_path / name) for name in files]}
    mapping_df = folders.FolderDelivery(spark, paths).name_mapping()
    assert_rows_equal(mapping_df, [("1", "A"), ("2", "B"), ("3", "C")])


def test_name_mapping_round_trips_through_jsonl(spark, tmp_path):
    names = [("1", 'AÇAÍ "S/A"\n銀行'), (" 2", " "), ("3", None)]
    path = str(tmp_path / "names.jsonl")
    json_documents.write_mapping_jsonl(
        create_df(spark, "cnpj string, nome_depara string", names), path
    )
    assert_rows_equal(
        folders.FolderDelivery(spark, {feeds.NAME_MAP: path}).name_mapping(), names
    )


def test_folder_and_archive_deliveries_return_same_lines(spark, awkward_dir, tmp_path):
    archive = ArchivedDelivery(read_table(spark, awkward_dir, "source_files"))
    unpacked = folders.FolderDelivery(
        spark, made_up.unpack_archive(archive.files.collect(), tmp_path)
    )
    for feed in feeds.DELIMITED_FEEDS:
        ordered_rows = [
            delivery.lines(feed)
            .orderBy("file_id", "line_id")
            .select(feed.cells)
            .collect()
            for delivery in (archive, unpacked)
        ]
        assert ordered_rows[0] and ordered_rows[0] == ordered_rows[1]
    assert_rows_equal(unpacked.name_mapping(), archive.name_mapping())


def test_line_order_is_preserved_when_file_is_split_across_partitions(
    spark, settings, tmp_path
):
    (tmp_path / "banks.tsv").write_text(
        "header\n" + "".join(f"\t{n}\n" for n in range(3000))
    )
    with settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = folders.FolderDelivery(spark, {"banks": str(tmp_path)}).lines(
            feeds.BANKS
        )
        rows = (
            lines_df.withColumn("task", F.spark_partition_id())
            .orderBy("line_id")
            .collect()
        )
    assert len({row.task for row in rows}) > 10
    assert [int(row.cnpj) for row in rows] == list(range(3000))


def test_missing_files_raise_unless_allow_missing_is_set(spark, tmp_path):
    paths = {"banks": [f"{tmp_path}/a.tsv", f"{tmp_path}/*.csv"]}
    with pytest.raises(FileNotFoundError, match="a.tsv"):
        folders.FolderDelivery(spark, paths).lines(feeds.BANKS)
    delivery = folders.FolderDelivery(spark, paths, allow_missing=True)
    assert delivery.lines(feeds.BANKS).count() == 0
    assert delivery.lines(feeds.COMPLAINTS).select(*model.REPORT_COLUMNS).count() == 0
    assert delivery.name_mapping().count() == 0


def test_read_delimited_unions_undeclared_schemas_by_normalized_header(spark, tmp_path):
    folder = tmp_path / "relatórios do ano"
    folder.mkdir()
    (folder / "new_0_nao_ha_dados.csv").write_bytes(
        b"a notice, longer than any report\nhere"
    )
    (folder / "new_1.csv").write_bytes(b"\xcd;b \x96 c;\r\n\xe7;2;\r\n")
    (folder / "new_2.csv").write_bytes(b"\xcd;b \x96 c;\n3;4;\n")
    (folder / "old.csv").write_bytes(b"b - c;\xcd;d\n6;5;7\n")
    paths = [f"{folder}/new_*.csv", f"{folder}/old.csv"]
    df = folders.read_delimited(spark, paths, ";", "latin1", model.NO_DATA_MARKER)
    assert df.columns == ["Í", "b - c", "d"]
    assert_rows_equal(df, [("ç", "2", None), ("3", "4", None), ("5", "6", "7")])


@pytest.mark.usefixtures("no_broadcast")
def test_mixed_schema_folder_matches_archive_in_single_scan(spark, settings, tmp_path):
    folder = tmp_path / f"sem_{model.NO_DATA_MARKER}"
    files = {
        "rel[1].csv": b'A;B \x96 C;\r\n1;"x;\\"y";\r\n \r\nA;B \x96 C;\n#2; \xe7 ',
        "rel{2}.csv": b"B - C;other;A;A\n" + b"3;4;5;6\n" * 500,
        "only a header.csv": b"A\n",
        "empty.csv": b"",
    }
    folder.mkdir()
    for name, content in {
        **files,
        f"q3_{model.NO_DATA_MARKER}.csv": b"A\nnotice",
    }.items():
        (folder / name).write_bytes(content)
    column_headers = {"a": "A", "b": "B - C", "absent": "D"}
    archive = make_archive(spark, "complaints", *files.values())
    expected_df = archive.lines_by_header(feeds.COMPLAINTS, column_headers).drop(
        "file_id"
    )
    for paths in (str(folder), [str(folder / name) for name in files]):
        delivery = folders.FolderDelivery(spark, {"complaints": paths})
        with settings({"spark.sql.files.maxPartitionBytes": "1000"}):
            lines_df = delivery.lines_by_header(feeds.COMPLAINTS, column_headers)
            assert get_physical_plan(lines_df).count("FileScan csv") == 1
            assert_rows_equal(lines_df, expected_df)
        assert delivery.lines(feeds.COMPLAINTS).count() == 503
