"""Whitespace trimming, null handling and text normalization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankloom.functions import ColumnOrName, as_column

# Every code point with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# U+FFFD, which decoders substitute for undecodable bytes.
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

# Accented uppercase letters used in Portuguese, and their unaccented equivalents.
ACCENTED_LETTERS = "ÁÀÂÃÉÊÍÓÔÕÚÜÇ"
UNACCENTED_LETTERS = "AAAAEEIOOOUUC"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; SQL's `trim` only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or only whitespace. Null input returns null."""
    # Most values start with a visible ASCII character; checking that is much cheaper than stripping.
    return ~as_column(text).between("!", "~") & (strip(text) == "")


def has_value(text: ColumnOrName) -> Column:
    """Check whether the text is neither null nor blank."""
    return F.isnotnull(text) & ~is_blank(text)


def null_tokens(text: ColumnOrName, tokens: Sequence[str]) -> Column:
    """Replace values that equal any of the tokens with null."""
    text = as_column(text)
    return F.when(~text.isin(*tokens), text)


def strip_to_null(text: ColumnOrName) -> Column:
    """Strip the text, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def fill_null(text: ColumnOrName, placeholder: str) -> Column:
    """Replace null with the placeholder. Empty strings are left unchanged."""
    return F.coalesce(as_column(text), F.lit(placeholder))


def fill_blank(text: ColumnOrName, placeholder: str) -> Column:
    """Strip the text, returning the placeholder if the result is null or empty."""
    return fill_null(strip_to_null(text), placeholder)


def replace_text(text: ColumnOrName, old: str, new: str = "") -> Column:
    """Replace every literal occurrence of `old` with `new`."""
    return F.replace(text, F.lit(old), F.lit(new))


def remove_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Remove every match of a regex, using Unicode-aware character classes."""
    return F.regexp_replace(text, f"(?U){pattern}", "")


def has_encoding_errors(text: ColumnOrName) -> Column:
    """Check whether the text contains the Unicode replacement character; false for null."""
    text = as_column(text)
    return text.isNotNull() & text.contains(REPLACEMENT_CHARACTER)


def to_unaccented_upper(text: ColumnOrName) -> Column:
    """Uppercase the text and remove Portuguese accents."""
    return F.translate(F.upper(text), ACCENTED_LETTERS, UNACCENTED_LETTERS)


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize text to A-Z and 0-9, so matching ignores case, accents, spaces and punctuation."""
    return F.regexp_replace(to_unaccented_upper(text), "[^A-Z0-9]+", "")


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct three-character substrings; shorter text yields an empty array."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))")))
