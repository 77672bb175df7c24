"""Match Silver customer records by name and email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, lower

from tillstone.functions.text import normalize_text, trim_to_null
from tillstone.operators.graphs import connected_components
from tillstone.operators.joins import join_null_safe, join_on_id
from tillstone.operators.similarity import find_pairs_within_one_edit
from tillstone.sources.scratch import materialize

# An email shared by more customers than this is treated as a point-of-sale placeholder and ignored for matching.
MAX_CUSTOMERS_PER_EMAIL = 20


def near_duplicates(customers_df: DataFrame) -> DataFrame:
    """Find customer pairs with the same region and sign-up date whose trimmed, lowercased names are within one edit."""
    full_name = lower(
        concat(trim_to_null("first_name"), lit(" "), trim_to_null("last_name"))
    )
    blocking_keys = ["region_id", "signup_date"]
    names_df = customers_df.select(
        col("customer_id").alias("id"), full_name.alias("text"), *blocking_keys
    ).dropna()
    return find_pairs_within_one_edit(names_df, blocking_keys).toDF(
        "customer_a", "customer_b", "edit_distance"
    )


def build_identity_clusters(
    customers_df: DataFrame, max_customers_per_email: int = MAX_CUSTOMERS_PER_EMAIL
) -> DataFrame:
    """Return each customer with its cluster id (the smallest customer id in the cluster) and cluster size.

    Customers are linked if they share an email, or a first name, last name and sign-up date. Clusters are the
    connected components of the resulting graph.
    """
    nodes_df = materialize(
        customers_df.where("customer_id IS NOT NULL").select(
            col("customer_id").alias("node"),
            *(
                normalize_text(column).alias(column)
                for column in ("email", "first_name", "last_name")
            ),
            "signup_date",
        )
    )
    email_edges_df = _build_edges(nodes_df, ["email"]).where(
        f"sharers <= {max_customers_per_email}"
    )
    name_edges_df = _build_edges(nodes_df, ["first_name", "last_name", "signup_date"])
    components_df = connected_components(email_edges_df.unionByName(name_edges_df))
    cluster_sizes_df = components_df.groupBy(col("component").alias("cluster_id")).agg(
        expr("count(*) + 1 AS cluster_size")
    )
    assignments_df = join_on_id(nodes_df, components_df, "node", "left").selectExpr(
        "node AS customer_id", "coalesce(component, node) AS cluster_id"
    )
    return join_on_id(assignments_df, cluster_sizes_df, "cluster_id", "left").fillna(
        1, ["cluster_size"]
    )


def _build_edges(nodes_df: DataFrame, match_keys: list[str]) -> DataFrame:
    """Link nodes with equal `match_keys` to their smallest id, which connects them with O(n) edges instead of O(n^2)."""
    non_null_df = nodes_df.dropna(subset=match_keys)
    hubs_df = non_null_df.groupBy(*match_keys).agg(
        expr("min(node) AS other"), expr("count(*) AS sharers")
    )
    return join_null_safe(non_null_df, hubs_df.where("sharers > 1"), match_keys).select(
        "node", "other", "sharers"
    )
