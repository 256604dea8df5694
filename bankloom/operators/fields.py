"""Validate and cast string columns using declared field rules, and separate out invalid rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.functions import ColumnOrName
from bankloom.functions.numbers import NumberFormat, match_number, cast_matched_number
from bankloom.functions.text import is_blank, null_tokens, strip

# Strings that represent null in the source feeds.
NULL_TOKENS = ("", "-")

_VALIDATION_ERROR_SCHEMA = (
    "struct<column_name: string, raw_value: string, reason: string>"
)


@dataclass(frozen=True)
class TextField:
    """A text field. Values longer than `max_length` characters are rejected, never truncated."""

    name: str
    stripped: bool = False
    max_length: int | None = None
    null_tokens: tuple[str, ...] = NULL_TOKENS

    reason = "too_long"

    def matches(self) -> dict[str, Column]:
        """Return the expensive expressions shared by `check` and `value`, keyed by column name."""
        return {}

    def check(self) -> Column | None:
        """Return the predicate that a non-null value must satisfy, if any."""
        return (
            None
            if self.max_length is None
            else F.length(self._text()) <= self.max_length
        )

    def value(self) -> Column:
        """Return the text, or null for a null token."""
        return null_tokens(self._text(), self.null_tokens)

    def _text(self) -> ColumnOrName:
        return strip(self.name) if self.stripped else self.name


@dataclass(frozen=True)
class NumberField:
    """A numeric field. Values that are neither a number nor a null token are rejected."""

    name: str
    number_format: NumberFormat
    null_tokens: tuple[str, ...] = NULL_TOKENS

    reason = "not_a_number"

    def matches(self) -> dict[str, Column]:
        """Return the expensive expressions shared by `check` and `value`, keyed by column name."""
        return {
            self._match: match_number(self.name, self.number_format, self.null_tokens)
        }

    def check(self) -> Column:
        """Return the predicate that a non-null value must satisfy."""
        is_matched = F.col(self._match) != ""
        return (
            is_matched | is_blank(self.name) if "" in self.null_tokens else is_matched
        )

    def value(self) -> Column:
        """Return the number, or null for a null token."""
        return cast_matched_number(
            F.col(self._match), self.number_format, self.null_tokens
        )

    @property
    def _match(self) -> str:
        return f"_matched_{self.name}"


Field = TextField | NumberField


def validate_rows(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast every row, adding a `rejection` struct of raw values and `problems` to invalid ones.

    Materialize the result to get both `select_accepted` and `select_rejected` from one input scan.
    """
    rejection = F.struct(
        *raw_df.columns, _collect_validation_errors(fields).alias("problems")
    )
    return _add_number_matches(raw_df, fields).select(
        *_cast_columns(raw_df, fields),
        F.when(~_is_valid(fields), rejection).alias("rejection"),
    )


def select_accepted(validated_df: DataFrame) -> DataFrame:
    """Select the valid rows from `validate_rows` output, as `get_accepted_rows` returns them."""
    return validated_df.filter(F.isnull("rejection.problems")).drop("rejection")


def select_rejected(validated_df: DataFrame) -> DataFrame:
    """Select the invalid rows from `validate_rows` output, as `get_rejected_rows` returns them."""
    return validated_df.filter(F.isnotnull("rejection")).select("rejection.*")


def get_accepted_rows(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the rows whose fields are all valid, cast to their types. Other columns pass through."""
    return (
        _add_number_matches(raw_df, fields)
        .filter(_is_valid(fields))
        .select(*_cast_columns(raw_df, fields))
    )


def get_rejected_rows(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the invalid rows unchanged, with a `problems` array describing each invalid value."""
    invalid_df = _add_number_matches(raw_df, fields).filter(~_is_valid(fields))
    return invalid_df.select(
        *raw_df.columns, _collect_validation_errors(fields).alias("problems")
    )


def _add_number_matches(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    matches = [
        match.alias(name) for field in fields for name, match in field.matches().items()
    ]
    # The generator ensures each value is matched once. A filter on a plain projection would re-evaluate it.
    return (
        raw_df.select("*", F.inline(F.array(F.struct(*matches)))) if matches else raw_df
    )


def _cast_columns(raw_df: DataFrame, fields: Sequence[Field]) -> list[Column]:
    typed_columns = {field.name: field.value().alias(field.name) for field in fields}
    return [typed_columns.get(column, F.col(column)) for column in raw_df.columns]


def _collect_validation_errors(fields: Sequence[Field]) -> Column:
    def build_error(field: Field) -> Column:
        return F.struct(F.lit(field.name), field.name, F.lit(field.reason)).cast(
            _VALIDATION_ERROR_SCHEMA
        )

    # Filtering a single array would need a lambda, which disables codegen for the whole row.
    empty_array = F.array().cast(f"array<{_VALIDATION_ERROR_SCHEMA}>")
    error_arrays = [
        F.when(is_valid, empty_array).otherwise(F.array(build_error(field)))
        for field, is_valid in _build_validity_checks(fields).items()
    ]
    return F.concat(empty_array, *error_arrays)


def _build_validity_checks(fields: Sequence[Field]) -> dict[Field, Column]:
    checks = {field: field.check() for field in fields}
    return {
        field: F.isnull(field.name) | check
        for field, check in checks.items()
        if check is not None
    }


def _is_valid(fields: Sequence[Field]) -> Column:
    return reduce(and_, _build_validity_checks(fields).values(), F.lit(True))
