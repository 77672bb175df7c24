"""Check graph, sampling and sketch queries, which have no SQL equivalent, against brute force over SQL results."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_rows, collect_sql_rows
from tillstone import schemas
from tillstone.plans.baskets.queries import product_copurchase_rank
from tillstone.plans.identity.matching import build_identity_clusters
from tillstone.plans.identity.queries import customer_identity_clusters
from tillstone.plans.quality.queries import quarantine_review_sample
from tillstone.plans.sketches import queries as sketches
from tillstone.plans.sketches.estimates import HOT_KEY_COLUMNS

SMALL_DATASETS = ["sf0.001", "odd", "empty"]

# Sketches are exact at low cardinality, so they are also tested on the largest dataset.
LARGE_DATASETS = ["sf0.1", "odd", "empty"]


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("extracts", SMALL_DATASETS)
def test_identity_clusters(spark, folders, extracts):
    customers = collect_sql_rows(
        folders[extracts],
        """SELECT
               customer_id,
               lower(email) AS email,
               [lower(trim(first_name, ' ')), lower(trim(last_name, ' ')), signup_date::VARCHAR] AS registration
           FROM silver_customers WHERE customer_id IS NOT NULL""",
    )
    email_counts = Counter(customer.email for customer in customers)
    edges = [
        (a.customer_id, b.customer_id)
        for a, b in combinations(customers, 2)
        if (a.email and a.email == b.email and email_counts[a.email] <= 20)
        or (all(a.registration) and a.registration == b.registration)
    ]
    clusters = brute_force.components(
        (customer.customer_id for customer in customers), edges
    )
    expected = [
        (customer_id, min(cluster), len(cluster))
        for customer_id, cluster in clusters.items()
    ]
    assert_same_rows(customer_identity_clusters(spark, folders[extracts]), expected)


def test_email_shared_by_more_than_twenty_customers_is_treated_as_placeholder(spark):
    # The email addresses are synthetic.
    emails = (
        ["family@example.com"] * 20 + ["none@example.com"] * 20 + ["NONE@example.com"]
    )
    customers = [
        (i, None, None, email, 1, None, None) for i, email in enumerate(emails)
    ]
    clusters_df = build_identity_clusters(
        create_df(spark, schemas.SILVER["customers"], customers)
    )
    assert_same_rows(
        clusters_df, [(i, 0, 20) if i < 20 else (i, i, 1) for i in range(41)]
    )


@pytest.mark.parametrize("extracts", LARGE_DATASETS)
def test_column_cardinality(spark, folders, extracts):
    estimates = collect_rows(
        sketches.approx_column_cardinality(spark, folders[extracts])
    )
    assert len({row[:2] for row in estimates}) == len(estimates) == 26
    for table, column, value_count, estimate in estimates:
        counts_sql = (
            f"SELECT count({column}), count(DISTINCT {column}) FROM bronze_{table}"
        )
        [(non_null_count, distinct_count)] = collect_sql_rows(
            folders[extracts], counts_sql
        )
        assert value_count == non_null_count
        assert is_close(estimate, distinct_count) if non_null_count else estimate == 0


@pytest.mark.parametrize("extracts", LARGE_DATASETS)
def test_hot_keys(spark, folders, extracts):
    hot_keys = collect_rows(sketches.approx_hot_keys(spark, folders[extracts]))
    for table, column in HOT_KEY_COLUMNS.items():
        counts_sql = f"SELECT {column}, count(*) FROM bronze_{table} WHERE {column} IS NOT NULL GROUP BY 1"
        counts = Counter(dict(collect_sql_rows(folders[extracts], counts_sql)))
        estimates = {
            row.key_id: row.count_estimate
            for row in hot_keys
            if row[:2] == (table, column)
        }
        total = counts.total()
        assert {key for key, count in counts.items() if count >= 0.01 * total} <= set(
            estimates
        )
        for key, estimate in estimates.items():
            assert counts[key] >= 0.005 * total >= abs(estimate - counts[key])
