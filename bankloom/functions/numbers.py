"""Locale-aware parsing of numeric strings."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankloom.functions import ColumnOrName
from bankloom.functions.text import has_value, replace_text

# Integers with up to this many digits are exactly representable as both bigint and double.
MAX_INTEGER_DIGITS = 15


@dataclass(frozen=True)
class NumberFormat:
    """The number format used by a feed. Surrounding Unicode whitespace is always allowed.

    Attributes:
        dtype: The Spark type to cast to, such as `double` or `decimal(18,2)`.
        decimal: The decimal separator; None for integers.
        group: The thousands separator, ignored regardless of position; None if there is none.
        signed: Whether a leading minus sign is allowed.
    """

    dtype: str
    decimal: str | None = None
    group: str | None = None
    signed: bool = True

    def pattern(self, or_tokens: Sequence[str] = ()) -> str:
        """Return a regex that matches the entire value and captures the number or token.

        A single match strips and validates the value. A cast alone would also accept `NaN`, `1e3`
        or `1d`.
        """
        separators = f"{re.escape(self.group)}*+" if self.group else ""
        sign = f"{separators}-?{separators}" if self.signed else separators
        if self.decimal:
            digits = f"[0-9][0-9{re.escape(self.group or '')}]*+"
            number = f"{sign}{digits}(?:{re.escape(self.decimal)}{separators}{digits})?"
        else:
            # Fast path: plain digits are by far the most common case and much faster to match.
            quantifier = f"{{1,{MAX_INTEGER_DIGITS}}}+"
            number = f"[0-9]{quantifier}|{sign}(?:[0-9]{separators}){quantifier}"
        alternatives = "|".join([number, *map(re.escape, or_tokens)])
        return rf"(?U)\A\s*+({alternatives})\s*+\z"


BRAZILIAN_DECIMAL = NumberFormat("double", decimal=",", group=".")
BRAZILIAN_INTEGER = NumberFormat("bigint", group=".")
BRAZILIAN_COUNT = NumberFormat("bigint", group=".", signed=False)
ENGLISH_DECIMAL = NumberFormat("double", decimal=".", group=",")
PLAIN_DECIMAL = NumberFormat("double", decimal=".")


def is_number(text: ColumnOrName, number_format: NumberFormat) -> Column:
    """Check whether the stripped text is a number in the given format."""
    return F.rlike(text, F.lit(number_format.pattern()))


def match_number(
    text: ColumnOrName, number_format: NumberFormat, or_tokens: Sequence[str] = ()
) -> Column:
    """Return the stripped text if it is a number in this format or one of the tokens, else ''."""
    return F.regexp_extract(text, number_format.pattern(or_tokens), 1)


def cast_matched_number(
    matched: Column, number_format: NumberFormat, or_tokens: Sequence[str] = ()
) -> Column:
    """Cast the result of `match_number` to a number; tokens and non-matches become null."""
    digits = reduce(F.nullif, map(F.lit, dict.fromkeys(["", *or_tokens])), matched)
    if number_format.group:
        digits = replace_text(digits, number_format.group)
    if number_format.decimal not in (None, "."):
        digits = replace_text(digits, number_format.decimal, ".")
    return digits.try_cast(number_format.dtype)


def parse_number(
    text: ColumnOrName, number_format: NumberFormat, strict: bool = False
) -> Column:
    """Parse a number. Blank text returns null; invalid text returns null, or raises if `strict`."""
    number = cast_matched_number(match_number(text, number_format), number_format)
    if not strict:
        return number
    parse_error = F.raise_error(F.concat(F.lit("not a number: "), text))
    return F.coalesce(number, F.when(has_value(text), parse_error))
