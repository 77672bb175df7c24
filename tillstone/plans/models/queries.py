"""Train and evaluate models on an extracts folder or a lake. A lake persists the output in its `models` layer."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.layers import Layers, get_results_lake
from tillstone.plans.models.categories import suggest_categories
from tillstone.plans.models.forecast import forecast_orders
from tillstone.plans.models.repurchase import score_repurchase
from tillstone.plans.models.segments import segment_customers
from tillstone.plans.reports.customers import compute_rfm_measures
from tillstone.settings import run_date

# Holdout periods: training data ends this long before the extract date, and the remainder is used for evaluation.
PURCHASE_TEST_PERIOD = timedelta(days=90)
FORECAST_TEST_PERIOD = timedelta(days=28)

FIRST_TRADING_DAY = date(2024, 1, 1)


def product_category_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict a category from the product name for each uncategorized or held-out product."""
    return suggest_categories(
        get_results_lake(spark, source_dir),
        Layers.open(spark, source_dir).bronze("products"),
    )


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each customer with orders to one of five recency, frequency and monetary value (RFM) segments."""
    facts = Layers.open(spark, source_dir).gold("fact_sales")
    return segment_customers(
        get_results_lake(spark, source_dir),
        compute_rfm_measures(facts, run_date(spark)),
    )


def customer_repurchase_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering again within 90 days, evaluated on the latest 90 days."""
    facts = Layers.open(spark, source_dir).gold("fact_sales")
    return score_repurchase(
        get_results_lake(spark, source_dir),
        facts,
        run_date(spark) - PURCHASE_TEST_PERIOD,
        PURCHASE_TEST_PERIOD,
    )


def region_orders_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each region's daily orders four weeks ahead, evaluated on the latest four weeks."""
    lake = get_results_lake(spark, source_dir)
    facts = Layers.open(spark, source_dir).gold("fact_sales")
    return forecast_orders(
        lake, facts, FIRST_TRADING_DAY, run_date(spark) - FORECAST_TEST_PERIOD
    )
