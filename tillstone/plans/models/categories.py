"""Suggest product categories with a naive Bayes classifier over the words in product names.

The model is a table of words and categories, trained by aggregation and applied with a join. It is never collected to
the driver, so neither the vocabulary nor the number of categories has to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillstone.functions.text import normalize_text
from tillstone.operators.joins import join_null_safe, join_on_id
from tillstone.sources.lake import Lake
from tillstone.sources.scratch import materialize_with_metrics

# Product ids divisible by this value are held out from training to measure accuracy.
HOLD_OUT_EVERY = 5

# Smoothing pseudo-count per word, distributed by category prior, so rare words carry little weight.
PRIOR_PRODUCTS = 10

# Lowercasing then uppercasing also folds sharp s (U+00DF) to SS. The trim stops the optimizer merging the two calls.
_TOKENIZE_SQL = r"array_distinct(regexp_extract_all(upper(trim(lower(coalesce(name, '')))), r'[\p{L}\p{N}]+', 0))"


def suggest_categories(lake: Lake, raw_products: DataFrame) -> DataFrame:
    """Predict a category and `confidence` for each uncategorized or held-out raw product.

    Suggestions are written to the `models` layer for manual review; Silver is not modified. Holdout accuracy is
    written to the `product_category_fill` report.
    """
    grouped_products = raw_products.where("product_id IS NOT NULL").groupBy(
        "product_id"
    )
    products, training_metrics = materialize_with_metrics(
        grouped_products.agg(
            F.min("product_name").alias("name"),
            F.min(normalize_text("category")).alias("known_category"),
        ).selectExpr(
            "*",
            f"known_category IS NOT NULL AND product_id % {HOLD_OUT_EVERY} != 0 AS is_example",
        ),
        examples="count_if(is_example)",
    )
    model_df = train_category_model(
        products.where("is_example"), training_metrics["examples"]
    )
    scoring_df = products.where("NOT is_example")
    table = lake.table("models", "category_suggestions")
    predictions = predict_categories(scoring_df, model_df)
    table.overwrite(
        join_on_id(
            scoring_df.select("product_id", "known_category"),
            predictions,
            "product_id",
            "left",
        )
    )
    suggestions = table.read()
    holdout_metrics = suggestions.selectExpr(
        "count(known_category) AS held_out",
        "avg(double(predicted_category = known_category)) AS accuracy",
    )
    lake.report(
        "product_category_fill",
        {**training_metrics, **holdout_metrics.first().asDict()},
    )
    return suggestions


def train_category_model(examples: DataFrame, example_count: int) -> DataFrame:
    """Return the category `prior` and log-odds weight (`evidence`) for each observed `word` and `category` pair.

    The most common category is also listed under the empty token, which is appended to every name during scoring, so
    every name has a fallback prediction.
    """
    labelled_df = examples.selectExpr("name", "known_category AS category")
    priors = labelled_df.groupBy("category").agg(
        expr(f"count(*) / {max(example_count, 1)} AS prior")
    )
    word_counts = (
        labelled_df.selectExpr("category", f"explode({_TOKENIZE_SQL}) AS word")
        .groupBy("word", "category")
        .count()
    )
    word_weights = join_null_safe(word_counts, priors, ["category"]).selectExpr(
        "word",
        "category",
        "prior",
        f"ln(1 + count / ({PRIOR_PRODUCTS} * prior)) AS evidence",
    )
    fallback_df = priors.selectExpr(
        "'' AS word",
        "min_by(category, (-prior, category)) AS category",
        "max(prior) AS prior",
        "0D AS evidence",
    )
    return word_weights.unionByName(fallback_df.where("category IS NOT NULL"))


def predict_categories(products: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return `predicted_category` and its probability, `confidence`, for each `product_id` based on its `name`.

    Sums use decimal arithmetic, so identical names get the same result regardless of summation order.
    """
    words = products.selectExpr(
        "product_id", f"explode(array_append({_TOKENIZE_SQL}, '')) AS word"
    )
    scores = (
        join_null_safe(words, model_df, ["word"])
        .groupBy("product_id", "category", "prior")
        .agg(expr("ln(prior) + sum(CAST(evidence AS decimal(18,9))) AS score"))
    )
    # Categories with no matching word keep their prior, so together they contribute the remaining prior mass.
    normalizer = """sum(CAST(exp(score - best) AS decimal(18,12)))
                    + greatest(1 - sum(CAST(prior AS decimal(18,12))), 0) * exp(-max(best))"""
    scores_with_max = scores.selectExpr(
        "*", "max(score) OVER (PARTITION BY product_id) AS best"
    )
    return scores_with_max.groupBy("product_id").agg(
        expr("min_by(category, (-score, category)) AS predicted_category"),
        expr(f"1 / ({normalizer}) AS confidence"),
    )
