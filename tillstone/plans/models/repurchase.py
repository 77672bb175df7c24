"""Repurchase prediction: logistic regression on each customer's order frequency and recency."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count_distinct,
    date_diff,
    exp,
    expr,
    lit,
    log1p,
)

from tillstone.concurrency import run_concurrently
from tillstone.sources.lake import Lake
from tillstone.sources.scratch import materialize, materialize_with_metrics

FEATURES = (
    "past_orders",
    "orders_last_year",
    "orders_last_quarter",
    "days_since_first",
    "days_since_last",
)


def score_repurchase(
    lake: Lake, facts: DataFrame, cutoff: date, horizon: timedelta = timedelta(days=90)
) -> DataFrame:
    """Predict the probability (`score`) that each customer who ordered by `cutoff` orders again within `horizon`.

    The model is trained on a snapshot taken one horizon earlier, so no data after the cutoff leaks into training.
    `bought_again` is the actual outcome, and the `customer_repurchase_scores` report evaluates the scores against it.
    """
    daily_orders = materialize(
        facts.groupBy("customer_id", "order_date").agg(
            count_distinct("order_id").alias("orders")
        )
    )
    score = _fit_model(build_feature_snapshot(daily_orders, cutoff - horizon, horizon))
    table = lake.table("models", "repurchase_scores")
    customer_features = build_feature_snapshot(daily_orders, cutoff, horizon)
    table.overwrite(
        customer_features.select(
            "customer_id", "past_orders", "bought_again", score.alias("score")
        )
    )
    scores = table.read()
    lake.report("customer_repurchase_scores", _evaluate_scores(scores))
    return scores


def build_feature_snapshot(
    daily_orders: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Return each customer's features as of `cutoff`, labelled with whether they ordered again within `horizon`."""
    orders_with_age = daily_orders.withColumn(
        "age", date_diff(lit(cutoff), "order_date")
    )
    customer_features = orders_with_age.groupBy("customer_id").agg(
        expr("sum(if(age >= 0, orders, 0)) AS past_orders"),
        expr("sum(if(age BETWEEN 0 AND 364, orders, 0)) AS orders_last_year"),
        expr("sum(if(age BETWEEN 0 AND 90, orders, 0)) AS orders_last_quarter"),
        expr("max(age) AS days_since_first"),
        expr("min(if(age >= 0, age, NULL)) AS days_since_last"),
        expr(f"any(-age BETWEEN 1 AND {horizon.days}) AS bought_again"),
    )
    return customer_features.where("past_orders > 0")


def _fit_model(examples: DataFrame) -> Column:
    """Fit the model and return its probability expression, or the smoothed base rate if either class is absent."""
    class_count_exprs = {
        "buyers": "count_if(bought_again)",
        "others": "count_if(NOT bought_again)",
    }
    examples, class_counts = materialize_with_metrics(examples, **class_count_exprs)
    if not all(class_counts.values()):
        return lit((class_counts["buyers"] + 1) / (sum(class_counts.values()) + 2))
    log_features = [log1p(feature) for feature in FEATURES]
    feature_vector = array_to_vector(array(*log_features)).alias("features")
    training_df = examples.select(feature_vector, expr("double(bought_again) AS label"))
    model = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=1e-4
    ).fit(training_df)
    # Round to six decimals to remove floating-point noise that depends on how the training data was partitioned.
    intercept, *weights = (
        round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(
        weight * value for weight, value in zip(weights, log_features)
    )
    return 1 / (1 + exp(-log_odds))


def _evaluate_scores(scores: DataFrame) -> dict[str, float | None]:
    predictions = scores.selectExpr("score", "double(bought_again) AS label")
    summary, auc = run_concurrently(
        scores.sparkSession,
        predictions.selectExpr(
            "count(*) AS customers",
            "avg(score) AS mean_score",
            "avg(label) AS share_bought",
        ).first,
        lambda: BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            predictions
        ),
    )
    has_both_classes = summary.share_bought not in (None, 0, 1)
    return {**summary.asDict(), "area_under_roc": auc if has_both_classes else None}
