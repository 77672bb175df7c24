"""Text cleaning. Trimming removes only spaces (U+0020), so tabs and non-breaking spaces are preserved."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, expr, lower, when


def trim_to_null(column: str) -> Column:
    """Trim the string, returning null if the result is empty."""
    return expr(f"nullif(trim({column}), '')")


def is_blank(column: str) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return trim_to_null(column).isNull()


def normalize_text(column: str) -> Column:
    """Trim and lowercase a name or label for comparison, returning null if it is blank."""
    return lower(trim_to_null(column))


def matching_labels(cases: Sequence[tuple[str, str]]) -> Column:
    """Given (SQL condition, label) pairs, return an array of the labels whose condition is true, in input order.

    The label array is not built in the common case where no condition matches. `array_compact` would be more readable,
    but Spark evaluates it in interpreted mode, which disables whole-stage codegen for the entire projection.
    """
    any_match_sql = " OR ".join(f"({condition})" for condition, _ in cases) or "false"
    labels = array(
        *(when(expr(condition), label).otherwise("") for condition, label in cases)
    )
    return when(
        expr(any_match_sql), array_remove(labels.cast("array<string>"), "")
    ).otherwise(array())


def normalize_identifier(name: str) -> str:
    """Lowercase a table or column name and drop non-alphanumeric characters, so 'CustomerID' matches 'customer_id'."""
    return "".join(filter(str.isalnum, name)).lower()


def quote_name(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
