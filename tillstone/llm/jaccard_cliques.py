"""Find cliques of near-duplicate texts without pairwise comparisons.

The core of a group of sets consists of the n-grams found in a majority of them. If two sets are missing m1 and m2 of a
core's c n-grams and have e1 and e2 extra ones, their intersection has at least c - m1 - m2 n-grams and their union at
most c + e1 + e2. So all sets with m + t * e <= (1 - t) * c / 2 have a pairwise Jaccard similarity of at least t and
form a clique. This holds for any core, so the choice of groups affects performance but not the results.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from tillstone.llm.lookups import join_lookup
from tillstone.llm.shingles import HASH_MASK
from tillstone.operators.joins import join_on_id
from tillstone.sources.location import Location
from tillstone.sources.scratch import materialize


def clique_links(
    sets_df: DataFrame, groups_df: DataFrame, threshold: Fraction, work_dir: Location
) -> DataFrame:
    """Return each clique member's `doc_id`, the clique's minimum id (`reaches`) and its in-clique degree (`links`).

    `sets_df` has `doc_id`, `copies`, `size`, the `shared` n-grams, and the hash of one of those as `anchor`.
    `groups_df` has each `anchor` to compute a core for, and its number of `sets`. A set belongs to at most one clique.
    """
    members_df = materialize(
        _match_sets_to_cores(
            sets_df,
            materialize(_compute_group_cores(sets_df, groups_df), work_dir),
            threshold,
            work_dir,
        ),
        work_dir,
    )
    cliques_df = members_df.groupBy("core_id").agg(
        expr("min(doc_id) AS reaches"), expr("sum(copies) AS documents")
    )
    joined_df = join_lookup(
        members_df, cliques_df, "core_id", uses="documents", spread_by=["doc_id"]
    )
    return joined_df.selectExpr("doc_id", "reaches", "documents - copies AS links")


def _compute_group_cores(sets_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Compute each group's `core`, which is less than twice the average set size regardless of the number of sets."""
    return (
        join_on_id(sets_df, groups_df, "anchor")
        .selectExpr("anchor AS core_id", "sets", "explode(shared) AS gram")
        .groupBy("core_id", "sets", "gram")
        .count()
        .where("2 * count > sets")
        .groupBy("core_id", "sets")
        .agg(collect_list("gram").alias("core"))
    )


def _match_sets_to_cores(
    sets_df: DataFrame, cores_df: DataFrame, threshold: Fraction, work_dir: Location
) -> DataFrame:
    """Match each set to the largest group whose core contains its anchor, keeping sets within the distance bound.

    This also matches near-duplicates that are missing the group's own anchor.
    """
    core_by_anchor_df = (
        cores_df.selectExpr("core_id", "sets", "explode(core) AS gram")
        .groupBy(expr(f"gram & {HASH_MASK} AS anchor"))
        .agg(expr("max(struct(sets, core_id)).core_id AS core_id"))
    )
    numer, denom = threshold.as_integer_ratio()
    overlap = "size(array_intersect(shared, core))"
    distance = f"{denom}L * size(core) + {numer}L * size - {numer + denom}L * {overlap}"
    is_close = f"if({numer}L * size(core) > {denom}L * size, false, 2 * ({distance}) <= {denom - numer}L * size(core))"
    candidates_df = join_on_id(
        sets_df, materialize(core_by_anchor_df, work_dir), "anchor"
    )
    return (
        join_on_id(candidates_df, cores_df, "core_id")
        .where(is_close)
        .select("doc_id", "copies", "core_id")
    )
