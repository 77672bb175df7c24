from __future__ import annotations

from collections import Counter

from tests.support import assert_same_rows, create_df, collect_rows
from tillstone.operators.sampling import sample_per_group

SCHEMA = "team int, value int"
ROWS = [
    *((1, value % 40) for value in range(100)),
    (None, None),
    (None, None),
    (None, 7),
]


def test_sample_depends_only_on_data_and_seed(spark, shuffling_spark):
    sample = collect_rows(
        sample_per_group(create_df(spark, SCHEMA, ROWS), ["team"], 10, seed=1)
    )
    assert_same_rows(
        sample_per_group(
            create_df(shuffling_spark, SCHEMA, ROWS[::-1]), ["team"], 10, seed=1
        ),
        sample,
    )
    assert set(
        collect_rows(
            sample_per_group(create_df(spark, SCHEMA, ROWS), ["team"], 10, seed=2)
        )
    ) != set(sample)


def test_samples_without_replacement_and_keeps_all_rows_of_small_groups(spark):
    sample = collect_rows(
        sample_per_group(create_df(spark, SCHEMA, ROWS), ["team"], 10, seed=0)
    )
    assert Counter(row[:2] for row in sample) <= Counter(ROWS)
    expected = [
        *((1, sample_no, 100) for sample_no in range(1, 11)),
        *((None, sample_no, 3) for sample_no in (1, 2, 3)),
    ]
    assert_same_rows(
        [(row.team, row.sample_no, row.group_rows) for row in sample], expected
    )


def test_duplicate_rows_are_sampled_without_bias(spark):
    """Half of each 20-row group are duplicates, so the duplicate count in a sample of 4 is hypergeometric."""
    num_teams = 2000
    df = spark.range(20 * num_teams).selectExpr(
        "id DIV 20 AS team", "greatest(id % 20 - 9, 0) AS value"
    )
    duplicate_counts = Counter(
        row.team
        for row in collect_rows(sample_per_group(df, ["team"], 4, seed=0))
        if row.value == 0
    )
    histogram = Counter(duplicate_counts[team] for team in range(num_teams))
    for num_duplicates, probability in enumerate([0.043, 0.248, 0.418, 0.248, 0.043]):
        assert abs(histogram[num_duplicates] / num_teams - probability) < 0.03
