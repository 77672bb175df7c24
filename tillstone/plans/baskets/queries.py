"""Market basket analysis on a lake or a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.baskets.affinity import (
    find_product_bundles,
    compute_product_centrality,
    find_product_pairs,
)
from tillstone.plans.layers import Layers


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders, with confidence and lift."""
    return find_product_pairs(Layers.open(spark, source_dir).gold("fact_sales"))


def frequent_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return bundles of three or four products that co-occur in at least five orders."""
    return find_product_bundles(Layers.open(spark, source_dir).gold("fact_sales"))


def product_copurchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return compute_product_centrality(Layers.open(spark, source_dir).gold("fact_sales"))
