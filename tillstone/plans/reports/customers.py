"""Customer reports: RFM (recency, frequency, monetary) scoring and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_diff, expr, lit, trunc, when

from tillstone.operators.joins import join_on_id
from tillstone.operators.ordered import SortedSlices
from tillstone.plans.gold.star import order_month
from tillstone.sources.scratch import materialize

# Maps each score column to its measure. Recency is negated so that higher is always better.
_SCORE_EXPRESSIONS = {
    "r_score": "-recency_days",
    "f_score": "total_orders",
    "m_score": "total_sales",
}


def compute_rfm_measures(facts: DataFrame, as_of: date) -> DataFrame:
    """Compute `recency_days`, `total_orders` and `total_sales` per customer, ignoring facts with no order date."""
    return (
        facts.where("order_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            date_diff(lit(as_of), F.max("order_date")).alias("recency_days"),
            expr("count(DISTINCT order_id) AS total_orders"),
            expr("sum(sales_amount) AS total_sales"),
        )
    )


def compute_rfm_scores(facts: DataFrame, as_of: date, levels: int = 5) -> DataFrame:
    """Score each RFM measure from 1 to `levels` by the exact share of customers with a strictly worse value.

    Ties get the same score. Distinct values are ranked with `SortedSlices` to find the lower threshold of each score.
    These few thresholds are collected to the driver and applied to all customers without a join.
    """
    customers = materialize(compute_rfm_measures(facts, as_of))
    pairs = ", ".join(
        f"'{score}', CAST({measure} AS decimal(31,2))"
        for score, measure in _SCORE_EXPRESSIONS.items()
    )
    unpivoted = customers.selectExpr(
        f"stack({len(_SCORE_EXPRESSIONS)}, {pairs}) AS (score, value)"
    )
    histogram = unpivoted.groupBy("score", "value").count()
    ranked = SortedSlices.of(histogram, ["score"], ["value"]).with_sums("count").rows
    level = expr(
        f"int(1 + {levels} * (running_count - count) DIV overall_count) AS level"
    )
    thresholds = (
        ranked.groupBy("score", level).agg(F.min("value").alias("start")).collect()
    )

    scores = dict.fromkeys(_SCORE_EXPRESSIONS, lit(1))
    for threshold in sorted(thresholds):
        meets_threshold = expr(_SCORE_EXPRESSIONS[threshold.score]) >= threshold.start
        scores[threshold.score] = when(meets_threshold, threshold.level).otherwise(
            scores[threshold.score]
        )
    return customers.withColumns(scores)


def compute_cohort_retention(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute active customers, retention rate and sales by sign-up month and months since sign-up."""
    members = customers.dropna(subset=["customer_id", "signup_date"])
    members = members.select(
        "customer_id", trunc("signup_date", "month").alias("cohort_month")
    ).distinct()
    cohort_sizes = members.groupBy("cohort_month").agg(expr("count(*) AS cohort_size"))
    monthly_sales = facts.groupBy(
        "customer_id", order_month().alias("order_month")
    ).agg(F.sum("sales_amount").alias("sales"))
    cohort_activity = (
        join_on_id(monthly_sales, members, "customer_id")
        .where("order_month >= cohort_month")
        .groupBy("cohort_month", "order_month")
        .agg(
            expr("count(*) AS active_customers"),
            expr("CAST(sum(sales) AS decimal(31,2)) AS total_sales"),
        )
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "12 * (year(order_month) - year(cohort_month)) + month(order_month) - month(cohort_month) AS months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "total_sales",
    )
