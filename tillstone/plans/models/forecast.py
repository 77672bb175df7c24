"""Forecast daily orders per region as overall level x weekday factor x seasonal factor x regional share.

Most regions have too few daily orders to estimate their own seasonality, so it is estimated from all regions pooled.
Only that series is collected to the driver, and it has one value per day of history regardless of fact table size.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, date_diff, expr, lit, posexplode

from tillstone.sources.lake import Lake
from tillstone.sources.scratch import materialize

DAYS_PER_WEEK = 7
DAYS_PER_QUARTER = 13 * DAYS_PER_WEEK
DAYS_PER_YEAR = 52 * DAYS_PER_WEEK

# Smoothing pseudo-count added to a ratio's numerator and denominator, shrinking it towards 1 when data is sparse.
PRIOR_ORDERS = 20


def forecast_orders(
    lake: Lake,
    facts: DataFrame,
    start_date: date,
    end_date: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Return `forecast_orders` and `actual_orders` per region for the `horizon_days` days after `end_date`.

    Only regions with orders from `start_date` to `end_date` are included. The `region_orders_forecast` report compares
    the forecast's absolute error with that of a baseline that predicts each region's historical mean.
    """
    history_days = (end_date - start_date).days + 1
    facts_in_range = facts.where(
        col("order_date").between(start_date, end_date + timedelta(horizon_days))
    )
    daily_orders = materialize(
        facts_in_range.groupBy(
            "region_id", date_diff("order_date", lit(start_date)).alias("day")
        ).agg(count_distinct("order_id").alias("orders"))
    )
    history = daily_orders.where(f"day < {history_days}")
    daily_totals = np.zeros(history_days)
    for day, order_count in history.groupBy("day").sum("orders").collect():
        daily_totals[day] = order_count

    orders_last_year = max(float(daily_totals[-DAYS_PER_YEAR:].sum()), 1)
    region_stats = history.groupBy("region_id").agg(
        (
            expr(f"sum(if(day >= {history_days - DAYS_PER_YEAR}, orders, 0))")
            / orders_last_year
        ).alias("share"),
        (F.sum("orders") / history_days).alias("history_mean"),
    )
    horizon_df = region_stats.select(
        "*",
        posexplode(lit(forecast_series(daily_totals, horizon_days))).alias(
            "step", "overall"
        ),
    )
    table = lake.table("models", "order_forecast")
    table.overwrite(
        horizon_df.withColumn("day", col("step") + history_days)
        .join(daily_orders, ["region_id", "day"], "left")
        .selectExpr(
            "region_id",
            f"date_add(DATE '{start_date}', day) AS order_date",
            "coalesce(orders, 0) AS actual_orders",
            "share * overall AS forecast_orders",
            "history_mean",
        )
    )
    forecast = table.read()
    errors = forecast.selectExpr(
        "sum(abs(forecast_orders - actual_orders)) AS forecast_error",
        "sum(abs(history_mean - actual_orders)) AS history_mean_error",
    )
    lake.report("region_orders_forecast", errors.first().asDict())
    return forecast.drop("history_mean")


def forecast_series(series: np.ndarray, horizon_days: int) -> list[float]:
    """Forecast daily counts as the last quarter's mean, adjusted for the weekday and the same week a year earlier."""
    level = series[-DAYS_PER_QUARTER:].mean()
    last_year_indices = np.arange(len(series))[-DAYS_PER_YEAR:]
    prior_year_quarter = series[-DAYS_PER_YEAR - DAYS_PER_QUARTER : -DAYS_PER_YEAR]
    forecasts = []
    for day in range(len(series), len(series) + horizon_days):
        same_weekday = series[
            last_year_indices[(day - last_year_indices) % DAYS_PER_WEEK == 0]
        ]
        forecast = level * _ratio(same_weekday, series[last_year_indices])
        if prior_year_quarter.any():
            forecast *= _ratio(
                series[max(day - DAYS_PER_YEAR - 3, 0) : day - DAYS_PER_YEAR + 4],
                prior_year_quarter,
            )
        forecasts.append(float(forecast))
    return forecasts


def _ratio(counts: np.ndarray, baseline_counts: np.ndarray) -> float:
    """Return the smoothed ratio of the mean of `counts` to the mean of `baseline_counts`."""
    return (counts.sum() + PRIOR_ORDERS) / (
        baseline_counts.mean() * len(counts) + PRIOR_ORDERS
    )
