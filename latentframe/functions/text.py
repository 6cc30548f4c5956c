"""Strict parsing of delimited text. Whitespace is not trimmed, and invalid values become null."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    lit,
    make_valid_utf8,
    replace,
    rtrim,
    split,
    when,
)

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def has_fields(line: Column, separator: str) -> Column:
    """Check whether a line contains anything other than separators."""
    return line.rlike(f"[^{re.escape(separator)}]")


def split_fields(line: Column, separator: str, limit: int = -1) -> Column:
    """Split a line into fields, dropping trailing empty ones. Null or empty lines yield `[]`.

    If `limit` is set, the last field contains the unsplit remainder of the line.
    """
    fields = split(rtrim(line, lit(separator)), re.escape(separator), limit)
    return when(has_fields(line, separator), fields).otherwise(
        array().cast("array<string>")
    )


def unquote(text: Column) -> Column:
    """Remove all double quotes, including embedded ones."""
    return replace(text, lit('"'), lit(""))


def to_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer, returning null if invalid or out of range."""
    return when(matches_fully(text, INTEGER_PATTERN), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent, returning null if invalid."""
    value = text.try_cast("double")
    return when(
        matches_fully(text, NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
    )


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))
