"""Tests for column functions. All text is synthetic, and encoding errors are intentional."""

import itertools
import re
import sys
import unicodedata
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from bankloom.functions import names, numbers, reports, text
from bankloom.functions.ids import pad_key
from bankloom.functions.numbers import NumberFormat, is_number, parse_number
from tests.made_up import REPLACEMENT_CHAR, NBSP, create_df


@pytest.fixture
def apply(spark):
    def evaluate(expression, values):
        df = create_df(spark, "cell string", [(value,) for value in values])
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_whitespace_matches_unicode_definition():
    separators = {
        character
        for character in map(chr, range(sys.maxunicode))
        if unicodedata.category(character).startswith("Z")
    }
    assert set(text.WHITESPACE) == separators | set("\t\n\v\f\r\x85")


def test_strip_removes_only_leading_and_trailing_whitespace(apply):
    zero_width = "\N{ZERO WIDTH SPACE}"
    values = [
        f"\ta b{NBSP}",
        f"{text.WHITESPACE}à{text.WHITESPACE}",
        f"{zero_width}a",
        " ",
        None,
    ]
    assert apply(text.strip("cell"), values) == ["a b", "à", f"{zero_width}a", "", None]


def test_blank_and_null_handling(apply):
    values = [None, "", " ", NBSP, "-", " x "]
    assert apply(text.has_value("cell"), values) == [
        False,
        False,
        False,
        False,
        True,
        True,
    ]
    assert apply(text.fill_blank("cell", "?"), values) == ["?", "?", "?", "?", "-", "x"]
    assert apply(text.fill_null("cell", "?"), values) == ["?", *values[1:]]
    assert apply(text.null_tokens("cell", ["", "-"]), values) == [
        None,
        None,
        " ",
        NBSP,
        None,
        " x ",
    ]


def test_has_encoding_errors_is_false_for_null(apply):
    assert apply(
        text.has_encoding_errors("cell"), [f"A{REPLACEMENT_CHAR}", "AÇ", None]
    ) == [True, False, False]


def test_trigrams_overlap_and_are_distinct(apply):
    assert apply(text.trigrams("cell"), ["ABCD", "AAAAA", "AB"]) == [
        ["ABC", "BCD"],
        ["AAA"],
        [],
    ]


@pytest.mark.parametrize(
    ("overflow", "overlong"),
    [("keep", "123456789"), ("first", "12345678"), ("last", "23456789")],
)
def test_pad_key(apply, overflow, overlong):
    padded = apply(
        pad_key("cell", overflow=overflow), ["123456789", f" 123{NBSP}", "0", " ", None]
    )
    assert padded == [overlong, "00000123", "00000000", None, None]


def test_pad_key_rejects_unknown_overflow_mode(spark):
    with pytest.raises(ValueError, match="middle"):
        pad_key("cell", overflow="middle")


def test_name_keys(apply):
    assert apply(
        names.bank_name_key("cell"), ["A - PRUDENCIAL B ", "A - Prudencial"]
    ) == [
        "A B",
        "A - Prudencial",
    ]
    group_names = [f"A {NBSP}(conglomerado) ", "A(conglomerado) B", "A (Conglomerado)"]
    assert apply(names.group_name_key("cell"), group_names) == [
        "A",
        "A B",
        "A (Conglomerado)",
    ]
    assert apply(
        names.normalize_bank_name("cell"),
        [f"Açaí {REPLACEMENT_CHAR}S/A 2 - PRUDENCIAL"],
    ) == ["ACAISA2"]


def test_brazilian_decimals(apply):
    values = [
        "1.234,5",
        "-0,5",
        f"{NBSP}7 ",
        " ",
        "-",
        "abc",
        "1d",
        "NaN",
        "1,2,3",
        "1\n2",
        None,
    ]
    expected = [1234.5, -0.5, 7.0] + [None] * 8
    assert apply(parse_number("cell", numbers.BRAZILIAN_DECIMAL), values) == expected


def test_integers_are_limited_to_fifteen_digits(apply):
    values = ["9" * 15, "999." * 5, "9" * 16, "9.999" * 4]
    max_value = 10**15 - 1
    assert (
        apply(parse_number("cell", numbers.BRAZILIAN_INTEGER), values)
        == [max_value] * 2 + [None] * 2
    )


def test_parse_number_supports_decimal_type(apply):
    decimal_format = NumberFormat("decimal(10,2)", decimal=",", group=".")
    assert apply(parse_number("cell", decimal_format), ["1.234,56"]) == [
        Decimal("1234.56")
    ]


def test_strict_parsing_rejects_malformed_values_but_allows_blanks(apply):
    strict_expr = parse_number("cell", numbers.BRAZILIAN_DECIMAL, strict=True)
    assert apply(strict_expr, ["1,5", " ", None]) == [1.5, None, None]
    with pytest.raises(SparkRuntimeException, match="not a number: 1d"):
        apply(strict_expr, ["1d"])


@pytest.mark.parametrize(
    ("number_format", "shape"),
    [
        (numbers.BRAZILIAN_DECIMAL, r"-?\d+(,\d+)?"),
        (numbers.BRAZILIAN_INTEGER, r"-?\d+"),
        (numbers.BRAZILIAN_COUNT, r"\d+"),
        (numbers.ENGLISH_DECIMAL, r"-?\d+(\.\d+)?"),
        (numbers.PLAIN_DECIMAL, r"-?\d+(\.\d+)?"),
    ],
)
def test_parsing_matches_reference_for_all_short_strings(apply, number_format, shape):
    def reference_parse(value):
        digits = value.strip().replace(number_format.group or "", "")
        return float(digits.replace(",", ".")) if re.fullmatch(shape, digits) else None

    values = [
        "".join(c) for size in range(7) for c in itertools.product("7.,- ", repeat=size)
    ]
    expected = [reference_parse(value) for value in values]
    assert apply(parse_number("cell", number_format), values) == expected
    assert apply(is_number("cell", number_format), values) == [
        n is not None for n in expected
    ]


def test_periods_are_consecutive_across_years(spark):
    data = [
        ("2023", "4º"),
        ("2024", "1"),
        ("24", "1º"),
        ("2024\n", "1º"),
        ("2024", "T3"),
    ]
    df = create_df(
        spark, "ano string, trimestre string", data + [("2024", ""), (None, None)]
    )
    periods_df = df.select(reports.parse_report_period().alias("period"))
    rows = periods_df.select(
        F.col("period") - 2024 * 4, *reports.split_period()
    ).collect()
    assert rows == [(-1, 2023, 4), (0, 2024, 1)] + [(None, None, None)] * 5
