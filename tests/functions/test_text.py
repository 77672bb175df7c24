from __future__ import annotations

from tests.support import assert_same_rows, create_df
from tillstone.functions.text import matching_labels


def test_matching_labels_preserves_order_and_skips_null_conditions(spark):
    numbers_df = create_df(spark, "n int", [(-2,), (1,), (4,), (None,)])
    labels = matching_labels([("n < 0", "it's negative"), ("n % 2 = 0", "even")])
    assert_same_rows(
        numbers_df.select("n", labels, matching_labels([])),
        [
            (-2, ["it's negative", "even"], []),
            (1, [], []),
            (4, ["even"], []),
            (None, [], []),
        ],
    )
