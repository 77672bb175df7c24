from __future__ import annotations

from datetime import UTC, date, datetime

from tests.support import assert_same_rows, create_df
from tillstone.functions.times import to_utc_date


def test_to_utc_date_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps = [
        datetime(2025, 3, 1, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
        None,
    ]
    dates_df = create_df(
        session, "time timestamp", [(ts,) for ts in timestamps]
    ).select(to_utc_date("time"))
    assert_same_rows(dates_df, [(date(2025, 3, 1),), (date(1969, 12, 31),), (None,)])
