"""Strict parsing of source strings into typed columns.

A plain cast is too permissive (it accepts '2024' as a date and '1e3' as a price), and session settings determine
whether it raises or returns null. Each parser here accepts one documented format, ignores surrounding whitespace
and returns null for anything else, regardless of the session's ANSI mode and time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)

_WHITE_SPACE = " \t\r\n"
_PADDING_PATTERN = r"[ \t\r\n]*+"

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"


def _matches_pattern_sql(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'\A{_PADDING_PATTERN}{pattern}{_PADDING_PATTERN}\z'"


def _cast_if_matches(
    column: str, pattern: str, sql_type: str, expr: str | None = None
) -> Column:
    return F.expr(
        f"CASE WHEN {_matches_pattern_sql(column, pattern)} THEN try_cast({expr or column} AS {sql_type}) END"
    )


def is_number(column: str) -> Column:
    """Check whether the string is a number of any size: an optional sign, digits and an optional fractional part."""
    return F.expr(_matches_pattern_sql(column, _NUMBER_PATTERN))


def is_date_only(column: str) -> Column:
    """Check whether the string matches yyyy-MM-dd with no time component."""
    return F.expr(_matches_pattern_sql(column, _DATE_PATTERN))


def parse_integer(column: str, data_type: DataType) -> Column:
    """Parse ASCII digits with an optional sign. Return null if the value overflows `data_type`."""
    return _cast_if_matches(column, _INTEGER_PATTERN, data_type.simpleString())


def parse_decimal(column: str, data_type: DataType) -> Column:
    """Parse a decimal, rounding half away from zero to the scale of `data_type`. Return null on overflow."""
    return _cast_if_matches(column, _NUMBER_PATTERN, data_type.simpleString())


def parse_date(column: str) -> Column:
    """Parse a yyyy-MM-dd date, ignoring any suffix that starts with a space or T."""
    return _cast_if_matches(column, _DATE_PATTERN + r"(?s:[ T].*+)?", "date")


def parse_timestamp(column: str) -> Column:
    """Parse a UTC timestamp: yyyy-MM-dd, optionally followed by a space or T, HH:mm:ss and up to six fractional digits.

    Appending an explicit time zone nearly doubles the cost, so the expression lets the optimizer remove that step in a
    UTC session.
    """
    zoned_expr = f"btrim({column}, '{_WHITE_SPACE}') || if(contains({column}, ':'), 'Z', ' 00:00:00Z')"
    timestamp_expr = (
        f"if(current_timezone() IN ('UTC', 'Etc/UTC'), {column}, {zoned_expr})"
    )
    return _cast_if_matches(
        column, f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?", "timestamp_ltz", timestamp_expr
    )


def parse_boolean(column: str) -> Column:
    """Parse 1, 0, true or false (case-insensitive) as a boolean."""
    return _cast_if_matches(column, "(?i:[01]|true|false)", "boolean")


def parse(column: str, data_type: DataType) -> Column:
    """Parse a string column using the parser for `data_type`."""
    match data_type:
        case StringType():
            return F.expr(column)
        case IntegralType():
            return parse_integer(column, data_type)
        case DecimalType():
            return parse_decimal(column, data_type)
        case BooleanType():
            return parse_boolean(column)
        case DateType():
            return parse_date(column)
        case TimestampType():
            return parse_timestamp(column)
    raise TypeError(f"source text cannot be read as {data_type.simpleString()}")
