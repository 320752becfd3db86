"""Strict string parsing and formatting. Plain Spark casts accept padding and suffixes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]+)?\z"

# Matches a quoted section, or any other sequence of non-comma characters.
_NON_DELIMITER_PATTERN = r'"[^"]*+"?|[^",]++'


def parse_integer(text: Column, kind: str = "int") -> Column:
    """Parse an optionally signed integer that fits ``kind``; anything else, even ``25.0``, is null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind))


def parse_decimal(text: Column) -> Column:
    """Parse a number in decimal or scientific notation; anything else, even ``NaN``, is null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return F.trim(line) == ""


def csv_field_count(line: Column) -> Column:
    """Count the fields in a CSV line, ignoring commas inside double quotes."""
    return F.length(F.regexp_replace(line, _NON_DELIMITER_PATTERN, "")) + 1


def money_text(amount: Column) -> Column:
    """Format an amount as ``$1234.50``, rounded half up to cents with no thousands separator."""
    return F.format_string("$%.2f", F.round(amount, 2))
