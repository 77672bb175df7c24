from __future__ import annotations

import random

import pytest

from tests.support import assert_same_rows, create_df
from tillstone.operators.ordered import SortedSlices


@pytest.fixture(scope="module")
def rows(shuffling_spark):
    """Return a DataFrame with one group spanning several slices, one null-key group and many small groups."""
    rng = random.Random(0)
    groups = [20] * 150 + [None] * 70 + rng.choices(range(40), k=80)
    values = [
        (group, position, rng.randint(-5, 50))
        for position, group in enumerate(rng.sample(groups, len(groups)))
    ]
    return create_df(shuffling_spark, "team int, place int, amount bigint", values)


@pytest.mark.parametrize("groups", [["team"], []])
def test_sums_match_window_functions(rows, groups):
    partition_by = "PARTITION BY team" if groups else ""
    expected_df = rows.selectExpr(
        "*",
        f"sum(amount) OVER ({partition_by} ORDER BY place)",
        f"sum(amount) OVER ({partition_by})",
    )
    assert_same_rows(
        SortedSlices.of(rows, groups, ["place"]).with_sums("amount").rows, expected_df
    )


@pytest.mark.parametrize("condition", ["true", "place < 10 OR place > 290"])
def test_lag_and_lead_span_slice_boundaries_and_empty_slices(rows, condition):
    slices = SortedSlices.of(rows, ["team"], ["place"]).where(condition)
    window = "OVER (PARTITION BY team ORDER BY place)"
    expected_df = rows.where(condition).selectExpr(
        "*", f"lag(amount) {window}", f"lead(amount) {window}"
    )
    assert_same_rows(
        slices.with_previous("amount", "before").with_next("amount", "after").rows,
        expected_df,
    )


def test_empty_input_returns_no_rows(rows):
    assert (
        SortedSlices.of(rows.limit(0), ["team"], ["place"])
        .with_sums("amount")
        .rows.isEmpty()
    )
