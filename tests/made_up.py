"""Test data builders. All names and IDs are synthetic and any corruption is intentional."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom import model
from bankloom.sources import feeds
from bankloom.sources.tables import SCHEMAS, table_path

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
NBSP = "\N{NO-BREAK SPACE}"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

BLANK_VALUES = [None, "", " ", "-", f" -{NBSP}", "\t"]
IDS = [
    *"1 00000001 0 00000000 22 00000022 333 00000333 4444 12345678 87654321".split(),
    *[
        "9912345678",
        "12345678000199",
        "12.345.678",
        f" 22{NBSP}",
        "\t333",
        model.NOT_APPLICABLE,
    ],
]
NAMES = [
    *[
        "BANCO AÇAÍ S.A.",
        f"BANCO A{REPLACEMENT_CHAR}A{REPLACEMENT_CHAR} S.A.",
        f"BANCO AÇA{REPLACEMENT_CHAR} S.A.",
        "BANCO AÑAÍ S.A.",
    ],
    *[
        "Banco Açaí SA",
        "BANCO ACAIS S.A.",
        "BNACO AÇAÍ S.A.",
        f" BANCO AÇAÍ S.A.{NBSP}",
    ],
    *[
        "QUELMARÃ",
        "quelmarã",
        f"QUELMAR{REPLACEMENT_CHAR}",
        "ZORVANTE CÂMBIO; CRÉDITO",
        "Zorvante câmbio",
    ],
    *[
        'CAIXA "IPÊ" | SUL',
        "ULDRAMIR CREDITO",
        "A",
        "AB",
        "ABC",
        "AAAAAAAA",
        "AAAAAAAAAA",
        "...",
    ],
    *["COOPERATIVA " * 22, "X" * 255, model.NOT_REPORTED],
    *[
        "銀行",
        f"銀{REPLACEMENT_CHAR}",
        "\N{BANK} BANCO",
        f"{REPLACEMENT_CHAR} BANCO",
        "CRE\N{COMBINING ACUTE ACCENT}DITO",
    ],
]
WHOLE_NUMBERS = [
    "0",
    "1",
    "2",
    "3",
    "17",
    "1.234",
    "-4",
    f"{NBSP}5 ",
    "007",
    ".-.1.",
    "9" * 15,
]
DECIMALS = [
    "0,00",
    "1,5",
    "2,25",
    "2,25",
    "3",
    "4,75",
    "1.234,56",
    "-7,1",
    " 3,5\t",
    "9.999.999,9",
]
RATINGS = ["1.0", "2.5", "3.8", "4", f" 4.9{NBSP}", "-1.5", "5.0"]
MALFORMED_NUMBERS = [
    *["n/d", "1d", "NaN", "1e3", "1,2,3x", ". 5", "5 .", "+1"],
    *["9" * 16, "1,", ",5", "1.5", "1,200"],
]


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame for an input table, filling in missing IDs sequentially from 1."""
    return create_df(spark, SCHEMAS[table_name], with_sequential_ids(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory. Tables that are not provided are written empty."""
    for table_name in SCHEMAS:
        write_parquet_file(
            Path(table_path(str(folder), table_name)),
            table_name,
            tables.get(table_name, []),
        )
    return str(folder)


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows of an input table as a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(SCHEMAS[table_name], with_sequential_ids(table_name, rows)),
        path,
    )


def with_sequential_ids(table_name: str, rows: list[dict]) -> list[dict]:
    """Default each row's ID to its 1-based position if the table's first column is a bigint."""
    id_column, dtype = _parse_schema(SCHEMAS[table_name])[0]
    if dtype != "bigint":
        return rows
    return [{id_column: row_id} | row for row_id, row in enumerate(rows, start=1)]


def complaint(**overrides) -> dict:
    """Return a valid complaint row for an institution, with the given fields overridden."""
    defaults = {
        "source_file": "2024_tri_01.csv",
        "received_at": datetime(2024, 4, 9),
        "ano": "2024",
    }
    defaults |= {
        "trimestre": "1º",
        "tipo": model.INSTITUTION,
        "cnpj_if": "1",
        "qtd_total": "1",
    }
    return defaults | overrides


def make_archive_row(
    feed: feeds.Feed, rows: list[dict], file_name: str = "delivery.csv"
) -> dict:
    """Return an archive row for a file containing the rows serialized in the feed's format."""
    lines = [feed.cells, *([row.get(column) for column in feed.cells] for row in rows)]
    text = "".join(
        format_delimited_line(values, feed.separator) + "\n" for values in lines
    )
    return {
        "feed": feed.name,
        "file_name": file_name,
        "file_bytes": text.encode(feed.charset),
    }


def make_small_delivery() -> list[dict]:
    """Return archive rows for three banks, small enough to compute expected results by hand."""
    banks = [
        {"segmento": "S1", "cnpj": "1", "nome": "AÇAÍ - PRUDENCIAL"},
        {"cnpj": "2", "nome": f"BANCO IP{REPLACEMENT_CHAR}"},
        {"segmento": "S5", "cnpj": "0"},
    ]
    employers_by_segment = [
        {"employer_name": "Grupo Açaí", "nome": " AÇAÍ", "geral": "3.8"},
        {"employer_name": "Ipê", "nome": "BANCO IPÊ", "geral": "4.1"},
        {"employer_name": "Ipê Tractors", "nome": "BANCO IPÊ", "geral": "1.0"},
    ]
    employers_by_id = [
        {"cnpj": "02", "geral": "5.0"},
        {"cnpj": "2", "geral": "3.3", "reviews_count": "1.200"},
    ]
    complaints = [
        complaint(cnpj_if="1", qtd_total="1"),
        complaint(cnpj_if="00000001", qtd_total="2", indice=" "),
        complaint(tipo=model.GROUP, cnpj_if=" ", qtd_total="9", indice="2,5")
        | {"instituicao_financeira": "AÇAÍ (conglomerado)"},
        complaint(cnpj_if="2", qtd_total="10", indice="1.234,5"),
        complaint(cnpj_if="2", qtd_total="n/d"),
    ]
    name_map_bytes = json.dumps(
        {"00000001": "NOT NEEDED", "00000002": "BANCO IPÊ"}
    ).encode()
    return [
        make_archive_row(feeds.BANKS, banks),
        make_archive_row(feeds.EMPLOYERS_BY_SEGMENT, employers_by_segment),
        make_archive_row(feeds.EMPLOYERS_BY_ID, employers_by_id),
        make_archive_row(feeds.COMPLAINTS, complaints, "2024_tri_01.csv"),
        make_archive_row(feeds.COMPLAINTS, complaints, "2024_tri_02_nao_ha_dados.csv"),
        {
            "feed": feeds.NAME_MAP,
            "file_name": "names.json",
            "file_bytes": name_map_bytes,
        },
    ]


def unpack_archive(files, folder: Path) -> dict[str, str]:
    """Write archive rows as files that sort in input order, and return each feed's directory."""
    for index, file in enumerate(files):
        path = folder / file["feed"] / f"{index:04}_{file['file_name']}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
    return {file["feed"]: str(folder / file["feed"]) for file in files}


def with_failing_task(df: DataFrame) -> DataFrame:
    """Add a last task that raises the error `broken on purpose`."""
    first_field = df.schema[0]
    error_col = F.when(F.col("id") == 0, F.raise_error("broken on purpose")).cast(
        first_field.dataType
    )
    failing_df = df.sparkSession.range(1, numPartitions=1).select(
        error_col.alias(first_field.name)
    )
    return df.unionByName(failing_df, allowMissingColumns=True)


def format_delimited_line(values: list, separator: str) -> str:
    """Join values into a delimited line, quoting them where needed."""

    def quote_if_needed(value: str) -> str:
        needs_quotes = separator in value or '"' in value
        return '"' + value.replace('"', '\\"') + '"' if needs_quotes else value

    return separator.join(quote_if_needed(value or "") for value in values)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small tables from a few edge-case values so keys collide and every rule fires."""
    generator = _RandomDataGenerator(seed)
    registry = [
        generator.record() | {"record_id": record_id} for record_id in range(90)
    ]
    reviews = [generator.review() for _ in range(120)]
    return {
        "banks": [generator.bank() for _ in range(90)],
        "employers_by_segment": [generator.employer() for _ in range(90)],
        "employers_by_id": [generator.employer() for _ in range(40)],
        "employer_denylist": [
            {"employer_name": name} for name in ["Ipê", "Ipê", "", "Unheard Of"]
        ],
        "match_reviews": reviews + reviews[:20],
        "complaints": generator.with_repeats(
            [generator.complaint() for _ in range(900)]
        ),
        "registry": registry + registry[:9],
        "registry_pages": [{"response_json": generator.response()} for _ in range(30)],
        "source_files": generator.with_repeats(generator.files()),
    }


class _RandomDataGenerator(random.Random):
    def cell(
        self, values: list, noise_values: list = BLANK_VALUES, noise_rate: float = 0.15
    ):
        return self.choice(noise_values if self.random() < noise_rate else values)

    def number(self, values: list):
        return self.cell([self.cell(values)], MALFORMED_NUMBERS, 0.03)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 5)

    def bank_name(self):
        suffix = self.choice(["", "", " - PRUDENCIAL", " - PRUDENCIAL "])
        name = self.choice(NAMES)
        return self.cell([name + suffix, name + suffix, name[1:] + self.choice("ABXY")])

    def bank(self) -> dict:
        segment = self.cell(["S1", "S2", "S5", "s5"])
        return {"segmento": segment, "cnpj": self.any_id(), "nome": self.bank_name()}

    def any_id(self):
        return self.cell([*IDS, *(f"{self.randrange(60):08}" for _ in range(8))])

    def employer(self) -> dict:
        names = [
            "Ipê",
            "IPÊ",
            "Ipê ",
            "Açaí Bank",
            'Caixa "Sul"',
            f"Grupo {self.randrange(40)}",
        ]
        row = {column: self.cell(["text", "a|b"]) for column in model.EMPLOYER_COLUMNS}
        row |= {
            column: self.number(WHOLE_NUMBERS)
            for column in model.EMPLOYER_COUNT_COLUMNS
        }
        decimal_columns = [
            "employer_founded",
            *model.RATING_COLUMNS,
            *model.EMPLOYER_PERCENTAGE_COLUMNS,
        ]
        row |= {column: self.number(RATINGS) for column in decimal_columns}
        row |= {
            "employer_name": self.cell(names),
            "match_percent": self.number(["65", "100"]),
        }
        return row | self.bank()

    def complaint(self) -> dict:
        suffix = self.choice(
            ["", " (conglomerado)", f"{NBSP}(conglomerado) ", " (Conglomerado)"]
        )
        count_columns = [
            column
            for column in model.REPORT_COLUMNS
            if column.startswith(("qtd_", "clientes_"))
        ]
        return {column: self.number(WHOLE_NUMBERS) for column in count_columns} | {
            "source_file": self.choice(
                ["2023_tri_01.csv", "2024_tri_02.csv", "a b/c=%.csv", ""]
            ),
            "received_at": datetime(2022, 12, 31)
            + timedelta(hours=self.randrange(-9, 19000)),
            "ano": self.cell(
                ["2023", "2024"], [*BLANK_VALUES, "24", " 2024", "0000", "2.024"], 0.1
            ),
            "trimestre": self.cell(
                ["1º", "2º", "4º", "4"], [*BLANK_VALUES, "T3", "5º"], 0.1
            ),
            "categoria": self.cell(["Pequeno porte", "Médio porte"], [None, "-"]),
            "tipo": self.cell(
                [model.INSTITUTION, model.GROUP], [None, "conglomerado", ""]
            ),
            "cnpj_if": self.any_id(),
            "instituicao_financeira": self.cell(
                [self.cell(NAMES, [""], 0.03) + suffix]
            ),
            "indice": self.number(DECIMALS),
            "qtd_total": self.number(WHOLE_NUMBERS[:-1]),
        }

    def record(self) -> dict:
        return {
            "base_date": date(self.choice([2021, 2022, 2023, 2024]), 12, 31),
            "codigo_cnpj8": self.any_id(),
            "nome_entidade": self.cell(NAMES[:9]),
        }

    def review(self) -> dict:
        is_match = self.choice([True, True, False, None])
        return {
            "line_id": self.randrange(100),
            "reviewer": self.choice("ab"),
            "is_match": is_match,
        }

    def damaged_json(self, text: str) -> str:
        corrupted = [
            text[:-1],
            text[: len(text) // 2],
            text + " x",
            f"[{text}]",
            "",
            "null",
        ]
        return self.cell(
            [text, f" {text}\n"], [*corrupted, "<html>", text.replace('"', "'")], 0.35
        )

    def response(self) -> str | None:
        records = [
            {
                "codigoCNPJ8": self.any_id(),
                "extra": [1],
                "nomeEntidadeInteresse": self.bank_name(),
            }
            for _ in range(self.randrange(6))
        ]
        body = {"value": records + self.choice([[], [{}], [None], [5, "text", [1]]])}
        text = json.dumps(
            body, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        return self.cell(
            [self.damaged_json(text)], [None, '{"error": {}}', '{"value": {}}']
        )

    def mapping_file(self) -> bytes:
        pairs = [(self.choice([*IDS, ""]), self.cell(NAMES)) for _ in range(14)]
        entries = ",\n".join(
            f"{json.dumps(key)}: {json.dumps(name)}" for key, name in pairs
        )
        return self.damaged_json("{" + entries + "}").encode()

    def text_file(
        self, feed: feeds.Feed, header: list, columns: list, rows: list[dict]
    ) -> bytes:
        lines = [format_delimited_line(header, feed.separator)]
        for row in rows:
            values = [row.get(column) for column in columns]
            ragged_values = self.cell(
                [values], [values[:2], [*values, "x", "y"], [], [" "], [None, None]]
            )
            lines.append(format_delimited_line(ragged_values, feed.separator))
        text = "".join(line + self.choice(["\n", "\r\n"]) for line in lines)
        return self.choice([text, text.rstrip("\r\n")]).encode(feed.charset, "replace")

    def files(self) -> list[dict]:
        files = [(feeds.NAME_MAP, "names.json", self.mapping_file()) for _ in range(8)]
        for size in (0, 12, 25):
            for feed in (
                feeds.BANKS,
                feeds.EMPLOYERS_BY_SEGMENT,
                feeds.EMPLOYERS_BY_ID,
            ):
                rows = [self.employer() for _ in range(size)]
                content = self.text_file(feed, feed.cells, feed.cells, rows)
                files += [
                    (feed.name, "list.csv", content),
                    (feed.name, "list.csv", b""),
                ]
            for feed_name in ("complaints", "complaints", feeds.OLD_COMPLAINTS):
                columns = [*model.REPORT_COLUMNS, ""]
                if feed_name == feeds.OLD_COMPLAINTS:
                    columns = self.sample(
                        [*columns, "Ano", "Unnamed: 3", "_c7", "_c", " Tipo"], 15
                    )
                dash = self.choice(["\x96", "\x96", "-"])
                header = [
                    model.REPORT_HEADERS.get(column, column).replace("-", dash)
                    for column in columns
                ]
                rows = self.with_repeats([self.complaint() for _ in range(size * 2)])
                content = self.text_file(feeds.COMPLAINTS, header, columns, rows)
                files += [
                    (feed_name, name, content)
                    for name in ["q.csv", "q_nao_ha_dados.csv"]
                ]
        files.append(("complaints", "q.csv", b""))
        return [dict(zip(["feed", "file_name", "file_bytes"], file)) for file in files]


def _parse_schema(schema: str) -> list[tuple[str, str]]:
    return [tuple(column.replace("`", "").split()) for column in schema.split(",")]


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in _parse_schema(schema)]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
