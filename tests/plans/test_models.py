"""Model tests for holdout accuracy, data leakage, and handling of edge-case or empty input."""

from __future__ import annotations
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, create_df, collect_rows, collect_sql_rows
from tillstone import schemas
from tillstone.plans.models import queries as models
from tillstone.plans.models.categories import suggest_categories
from tillstone.plans.models.repurchase import score_repurchase
from tillstone.plans.models.segments import SegmentationModel, segment_customers

# Only the largest dataset has enough history to measure accuracy.
LARGE_DATASET = "sf0.1"
EXTRACTS = [LARGE_DATASET, "odd", "empty"]

CUTOFF = date(2025, 10, 2)
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2025, 12, 3)


@pytest.mark.parametrize("extracts", EXTRACTS)
def test_category_suggestions(spark, folders, extracts):
    labels_sql = """SELECT product_id, min(nullif(lower(trim(category, ' ')), ''))
                FROM bronze_products WHERE product_id IS NOT NULL GROUP BY 1"""
    labels = dict(collect_sql_rows(folders[extracts], labels_sql))
    train_labels = {
        product_id: category
        for product_id, category in labels.items()
        if category and product_id % 5
    }
    suggestions = collect_rows(models.product_category_fill(spark, folders[extracts]))
    assert_same_rows(
        [row[:2] for row in suggestions], labels.items() - train_labels.items()
    )
    assert all(
        row.predicted_category in train_labels.values() and 0 <= row.confidence <= 1
        for row in suggestions
    )
    if extracts == LARGE_DATASET:
        is_correct = [
            row.predicted_category == row.known_category
            for row in suggestions
            if row.known_category
        ]
        assert np.mean(is_correct) >= 0.7


def test_category_model_excludes_holdout_labels_and_is_case_insensitive(spark, lake):
    def predict_categories(*products: tuple) -> dict[int, tuple]:
        products_df = create_df(
            spark,
            schemas.BRONZE["products"],
            [(*product, None, None) for product in products],
        )
        return {
            row.product_id: row[2:]
            for row in collect_rows(suggest_categories(lake, products_df))
        }

    assert predict_categories((5, "Rake", "Tools")) == {5: (None, None)}
    train_rows = [(1, "Straße Rake", "Garden"), (2, "Kite", "Toys")]
    unlabelled_rows = [(6, "straße rake", None), (7, "kite", None), (8, None, "")]
    predictions = predict_categories(
        *train_rows, (5, "STRASSE RAKE", "Tools"), *unlabelled_rows
    )
    assert predictions[5] == predictions[6]
    assert [predictions[product_id][0] for product_id in (5, 7, 8)] == [
        "garden",
        "toys",
        "garden",
    ]
    assert lake.latest_report("product_category_fill") == {
        "examples": 2,
        "held_out": 1,
        "accuracy": 0,
    }


def test_saved_segmentation_model_reproduces_assignments(spark, lake):
    features_df = spark.range(60).selectExpr(
        "id AS recency_days", "1 AS total_orders", "id % 7 * 100 AS total_sales"
    )
    segments_df = segment_customers(lake, features_df)
    assert_same_rows(SegmentationModel.load(lake).assign(features_df), segments_df)


def test_repurchase_model_fits_small_dataset(spark, lake):
    active = [
        (customer, CUTOFF - timedelta(30 * months))
        for customer in (1, 2)
        for months in range(9 + customer)
    ]
    churned = [(customer, CUTOFF - timedelta(100 * customer)) for customer in (3, 4, 5)]
    facts_df = create_df(
        spark, "customer_id bigint, order_date date", active + churned
    ).withColumn("order_id", lit(1))
    scores = {
        row.customer_id: row.score
        for row in collect_rows(score_repurchase(lake, facts_df, CUTOFF))
    }
    assert min(scores[1], scores[2]) > 0.5 > max(scores[3], scores[4], scores[5])
