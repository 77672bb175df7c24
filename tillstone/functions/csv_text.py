"""Strict CSV parsing.

Spark's CSV reader repairs malformed quoting heuristically and does not report a record's line number. Ingestion needs
to detect each malformed line, locate it and keep it from affecting adjacent lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes. The quantifiers are possessive,
# so matching takes linear time and constant stack space regardless of line length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def csv_lines(text: Column | str) -> Column:
    """Split file content on LF or CRLF, stripping any byte-order mark and keeping empty lines."""
    return split(regexp_replace(text, r"\A\x{FEFF}", ""), r"\r?\n")


def csv_header(text: Column | str) -> Column:
    """Return the first non-empty line, as split by `csv_lines`, or an empty string if there is none."""
    return regexp_extract(text, r"(?s)\A\x{FEFF}?+(?:\r?\n)*+(.*?)(?:\r?\n|\z)", 1)


def csv_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
