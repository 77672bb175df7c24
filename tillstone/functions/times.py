"""Date arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SECONDS_PER_DAY = 86_400


def to_utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({column}) / {_SECONDS_PER_DAY})))"
    )
