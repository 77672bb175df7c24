from __future__ import annotations

import time

import pytest

from tillstone.concurrency import map_concurrently, run_concurrently


def test_actions_inherit_caller_local_properties(spark):
    spark.sparkContext.setLocalProperty("owner", "nightly")
    try:
        owners = map_concurrently(
            spark, "ab", lambda _: spark.sparkContext.getLocalProperty("owner")
        )
    finally:
        spark.sparkContext.setLocalProperty("owner", None)
    assert owners == {"a": "nightly", "b": "nightly"}


def test_exception_is_raised_only_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
