"""Customer matching on a lake or a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.identity.matching import build_identity_clusters, near_duplicates
from tillstone.plans.layers import Layers


def customer_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pairs of customer ids that are likely duplicate registrations, allowing for one typo in the name."""
    return near_duplicates(Layers.open(spark, source_dir).silver("customers"))


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customer ids into people or households by transitive matches on email or name."""
    return build_identity_clusters(Layers.open(spark, source_dir).silver("customers"))
