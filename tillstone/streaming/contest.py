"""Incremental deduplication: keep one survivor per key as record versions arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstone.operators.joins import semi_join_null_safe
from tillstone.operators.survivors import (
    IS_SURVIVOR,
    SurvivorRule,
    find_hot_keys,
    mark_survivors,
)

WAS_SURVIVOR = "_was_standing"

# Predicates on the output of `resolve_survivors`.
IS_NEW_SURVIVOR = f"{IS_SURVIVOR} AND NOT {WAS_SURVIVOR}"
IS_SUPERSEDED = f"{WAS_SURVIVOR} AND NOT {IS_SURVIVOR}"


def find_rows_with_incoming_versions(
    existing_df: DataFrame, incoming_df: DataFrame, rule: SurvivorRule
) -> DataFrame:
    """Return the existing rows whose key appears in `incoming_df`."""
    return semi_join_null_safe(existing_df, incoming_df.select(rule.key).distinct())


def resolve_survivors(
    survivors_df: DataFrame,
    incoming_df: DataFrame,
    rule: SurvivorRule,
    cluster_by: str | None = None,
) -> DataFrame:
    """Return all incoming rows and the survivors they supersede, flagged with `IS_SURVIVOR` and `WAS_SURVIVOR`.

    An exact duplicate of an existing survivor does not supersede it. `survivors_df` only needs to contain the rows
    returned by `find_rows_with_incoming_versions`. `cluster_by` is passed through to `mark_survivors`.
    """
    existing_df = survivors_df.selectExpr("*", f"true AS {WAS_SURVIVOR}")
    candidates_df = existing_df.unionByName(
        incoming_df.selectExpr("*", f"false AS {WAS_SURVIVOR}")
    )
    prefer_existing_rule = rule.with_term(len(rule.order), f"{WAS_SURVIVOR} DESC")
    marked_df = mark_survivors(
        candidates_df,
        prefer_existing_rule,
        find_hot_keys(incoming_df, rule.key),
        cluster_by,
    )
    return marked_df.where(f"NOT ({IS_SURVIVOR} AND {WAS_SURVIVOR})")
