"""An exact similarity self-join for strings within edit distance 1, avoiding all-pairs comparison within a block.

If two strings differ by one insertion, deletion or substitution, then masking the affected segment of the shorter
one leaves a prefix and a suffix that both share. Strings are joined on these prefix-suffix signatures, so the cost
scales with the number of matches, not quadratically with block size. Identical strings are processed once, as a group.

All joins are sort-merge joins. Otherwise Spark would estimate the size of the signatures from the much smaller
compressed source strings, and collect them all on the driver for a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstone.operators.joins import join_null_safe, join_on_id
from tillstone.sources.scratch import materialize

# Strings up to this length use one-character segments. Longer strings use longer segments to keep their cost linear.
MAX_SEGMENTS = 64

# Target shard size when pairing rows with identical text, so that a large group is spread across many tasks.
SHARD_ROWS = 500


def find_pairs_within_one_edit(
    df: DataFrame, blocking_keys: list[str], shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return `id_a` < `id_b` and `edit_distance` for all pairs with equal `blocking_keys` and text at most one edit apart.

    `df` must have a unique integer `id`, a non-empty `text` and the blocking key columns, all non-null.
    """
    df = materialize(df)
    groups_df = materialize(
        df.groupBy(*blocking_keys, "text").agg(
            expr("min(id) AS group_id"),
            expr("count(*) AS size"),
            expr(f"ceil(count(*) / {shard_rows}) AS shards"),
        )
    )
    exact_matches_df = groups_df.where("size > 1").selectExpr(
        "group_id AS group_a",
        "shards AS shards_a",
        "group_id AS group_b",
        "shards AS shards_b",
        "0 AS edit_distance",
    )
    pairs_df = exact_matches_df.unionByName(
        _find_similar_groups(groups_df, blocking_keys)
    )
    members_df = join_null_safe(df, groups_df.hint("merge"), [*blocking_keys, "text"])
    for side in "ab":
        pairs_df = pairs_df.selectExpr(
            "*", f"explode(sequence(0, shards_{side} - 1)) AS shard_{side}"
        )
    for side in "ab":
        side_df = members_df.selectExpr(
            f"id AS id_{side}",
            f"group_id AS group_{side}",
            f"pmod(xxhash64(id), shards) AS shard_{side}",
        )
        pairs_df = join_null_safe(
            pairs_df, side_df.hint("merge"), [f"group_{side}", f"shard_{side}"]
        )
    return pairs_df.where("edit_distance = 1 OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "edit_distance"
    )


def _find_similar_groups(groups_df: DataFrame, blocking_keys: list[str]) -> DataFrame:
    """Return distinct group pairs at edit distance 1 within each block. The large join carries only hashes and ids."""
    shorter_df = _build_signatures(groups_df, blocking_keys, "0").selectExpr(
        "signature", "group_id AS group_a"
    )
    same_or_longer_df = _build_signatures(groups_df, blocking_keys, "0, 1").selectExpr(
        "signature", "group_id AS group_b", "extra"
    )
    candidates_df = join_on_id(
        same_or_longer_df, shorter_df.hint("merge"), "signature"
    ).where("extra = 1 OR group_a < group_b")
    pairs_df = candidates_df.select("group_a", "group_b").distinct()
    for side in "ab":
        side_df = groups_df.selectExpr(
            f"group_id AS group_{side}",
            f"shards AS shards_{side}",
            f"struct({', '.join(blocking_keys)}) AS block_{side}",
            f"text AS text_{side}",
        )
        pairs_df = join_on_id(pairs_df, side_df.hint("merge"), f"group_{side}")
    verified_df = pairs_df.where(
        "block_a = block_b AND levenshtein(text_a, text_b, 1) = 1"
    )
    return verified_df.selectExpr(
        "group_a", "shards_a", "group_b", "shards_b", "1 AS edit_distance"
    )


def _build_signatures(
    groups_df: DataFrame, blocking_keys: list[str], length_diffs_sql: str
) -> DataFrame:
    """Build signatures that match a string to one `extra` characters shorter, for each `extra` in `length_diffs_sql`."""
    lengths_df = groups_df.selectExpr(
        "*", f"explode(array({length_diffs_sql})) AS extra"
    ).selectExpr(
        "*",
        "bigint(length(text) - extra) AS width",
        f"least(length(text) - extra, {MAX_SEGMENTS}) AS segments",
    )
    segments_df = lengths_df.where("width > 0").selectExpr(
        "*", "explode(sequence(0, segments - 1)) AS segment"
    )
    prefix_sql = "left(text, int(segment * width DIV segments))"
    suffix_sql = "substring(text, int((segment + 1) * width DIV segments) + extra + 1)"
    return segments_df.selectExpr(
        "group_id",
        "extra",
        f"xxhash64({', '.join([*blocking_keys, 'width', 'segment', prefix_sql, suffix_sql])}) AS signature",
    )
