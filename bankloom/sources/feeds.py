"""Definitions of the delimited feeds: file formats and field validation rules."""

from dataclasses import dataclass

from bankloom import model
from bankloom.functions.numbers import (
    BRAZILIAN_DECIMAL,
    BRAZILIAN_INTEGER,
    ENGLISH_DECIMAL,
)
from bankloom.operators.fields import Field, NumberField, TextField

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# Feeds that have no fixed schema: complaint reports from before 2021, and JSON name mappings.
OLD_COMPLAINTS = "complaints_old"
NAME_MAP = "name_map"

MAX_BANK_CELL_LENGTH = 255


@dataclass(frozen=True)
class Feed:
    """A delimited file format with a header row, whose cells map to fields by position.

    Attributes:
        skip_marker: Files whose name contains this text are skipped.
    """

    name: str
    separator: str
    charset: str
    fields: tuple[Field, ...]
    skip_marker: str | None = None

    @property
    def cells(self) -> list[str]:
        """The column names, in file order."""
        return [field.name for field in self.fields]


def _employer_field(cell: str) -> Field:
    if cell in (*model.EMPLOYER_COUNT_COLUMNS, "match_percent"):
        return NumberField(cell, BRAZILIAN_INTEGER)
    if cell in (
        "employer_founded",
        *model.RATING_COLUMNS,
        *model.EMPLOYER_PERCENTAGE_COLUMNS,
    ):
        return NumberField(cell, ENGLISH_DECIMAL)
    return TextField(cell)


BANKS = Feed(
    "banks",
    separator="\t",
    charset=UTF_8,
    fields=tuple(
        TextField(cell, max_length=MAX_BANK_CELL_LENGTH) for cell in model.BANK_COLUMNS
    ),
)

EMPLOYERS_BY_SEGMENT = Feed(
    "employers_by_segment",
    separator="|",
    charset=UTF_8,
    fields=tuple(map(_employer_field, model.EMPLOYER_BY_SEGMENT_COLUMNS)),
)

EMPLOYERS_BY_ID = Feed(
    "employers_by_id",
    separator="|",
    charset=UTF_8,
    fields=tuple(map(_employer_field, model.EMPLOYER_BY_ID_COLUMNS)),
)

# The fields of the union of the two employer feeds.
EMPLOYER_FIELDS = tuple(map(_employer_field, model.EMPLOYER_COLUMNS))

COMPLAINTS = Feed(
    "complaints",
    separator=";",
    charset=LATIN_1,
    fields=(
        NumberField("ano", BRAZILIAN_INTEGER),
        TextField("trimestre"),
        TextField("categoria"),
        TextField("tipo"),
        TextField("cnpj_if", stripped=True),
        TextField("instituicao_financeira"),
        NumberField("indice", BRAZILIAN_DECIMAL),
        NumberField("qtd_procedentes", BRAZILIAN_INTEGER),
        NumberField("qtd_outras", BRAZILIAN_INTEGER),
        NumberField("qtd_nao_reguladas", BRAZILIAN_INTEGER),
        NumberField("qtd_total", BRAZILIAN_INTEGER),
        NumberField("clientes_total", BRAZILIAN_INTEGER),
        NumberField("clientes_ccs", BRAZILIAN_DECIMAL),
        NumberField("clientes_scr", BRAZILIAN_DECIMAL),
    ),
    skip_marker=model.NO_DATA_MARKER,
)

DELIMITED_FEEDS = (BANKS, EMPLOYERS_BY_SEGMENT, EMPLOYERS_BY_ID, COMPLAINTS)
