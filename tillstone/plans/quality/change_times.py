"""Check how reliable source change timestamps are for deduplication and for treating a day's data as final."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, date_diff, expr

from tillstone.functions.text import matching_labels
from tillstone.functions.times import to_utc_date
from tillstone.operators.frames import union_with_label
from tillstone.operators.joins import join_on_id, semi_join_null_safe
from tillstone.operators.survivors import SurvivorRule, deduplicate, find_duplicate_keys
from tillstone.plans.silver.rules import EARLIEST_LINE, LATEST_CUSTOMER, LATEST_ORDER
from tillstone.sources.lake import TableSource

_SURVIVOR_RULES = {
    "customers": LATEST_CUSTOMER,
    "orders": LATEST_ORDER,
    "order_details": EARLIEST_LINE,
}


def find_survivor_ties(typed_tables: TableSource) -> DataFrame:
    """Return the ids with distinct versions tied on the surviving timestamp, and the columns in which they differ.

    Silver breaks these ties deterministically, but only the source system can confirm which version is correct.
    """
    return union_with_label(
        {
            table: _find_ties(typed_tables(table), rule)
            for table, rule in _SURVIVOR_RULES.items()
        }
    )


def compute_change_lags(orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Count Silver rows by table and by the lag in days from order date to modification date (UTC).

    `settled_share` is the cumulative share of rows up to each lag, which indicates the lookback window needed for a
    restatement or backfill. Rows with no modification timestamp, matching order or order date are excluded.
    """
    lines = join_on_id(
        order_details, orders.select("order_id", "order_date"), "order_id"
    )
    lag = date_diff(to_utc_date("modified_date"), "order_date").alias("lag_days")
    lags = union_with_label(
        {"orders": orders.select(lag), "order_details": lines.select(lag)}
    ).dropna()
    lag_counts = lags.groupBy("table_name", "lag_days").agg(
        expr("count(*) AS row_count")
    )
    # Each window partition has one row per distinct lag, so it stays small regardless of table size.
    table_window = Window.partitionBy("table_name")
    row_total = F.sum("row_count")
    return lag_counts.withColumn(
        "settled_share",
        row_total.over(table_window.orderBy("lag_days")) / row_total.over(table_window),
    )


def _find_ties(df: DataFrame, rule: SurvivorRule) -> DataFrame:
    group_keys = [rule.key, "modified_date"]
    diff_conditions = [
        (
            f"min({column}) != max({column}) OR count({column}) BETWEEN 1 AND count(*) - 1",
            column,
        )
        for column in df.columns
        if column not in group_keys
    ]
    versions = semi_join_null_safe(
        df, find_duplicate_keys(df, rule.key).select(rule.key)
    ).distinct()
    version_counts = versions.groupBy(*group_keys).agg(
        expr("count(*) AS tied_versions"),
        array_join(matching_labels(diff_conditions), ", ").alias("differing_columns"),
    )
    timestamp_only_rule = SurvivorRule(rule.key, rule.order[:1])
    ties = deduplicate(version_counts, timestamp_only_rule).where("tied_versions > 1")
    return ties.selectExpr(
        f"{rule.key} AS key_id", "modified_date", "tied_versions", "differing_columns"
    )
