"""Joins that stay eligible for Spark's skew join optimization.

Only `split_by_bloom_filter` forces a broadcast. Elsewhere Spark chooses a broadcast or shuffle join based on size.
Adaptive query execution (AQE) then splits a skewed partition into several tasks, but only if both sides come directly
from a shuffle and the next operator does not rely on the join's partitioning. Deduplicating on the join key just before
the join, or aggregating on it just after, silently disables this. These joins compare values derived from the keys, so
they never share a partitioning with adjacent operators and their skewed partitions can always be split.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Mapping
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when, xxhash64
from pyspark.sql.types import IntegralType

JoinKind = Literal["inner", "left", "semi", "anti"]

# Materializes a DataFrame and reads it back, so that Spark knows its size when planning a join.
Materializer = Callable[[DataFrame], DataFrame]

# The Bloom filter indexes ids modulo this prime, which caps its broadcast at 524,288 rows of two longs.
BLOOM_FILTER_BITS = 33_554_393


def join_on_id(
    rows: DataFrame, other: DataFrame, key: str, how: JoinKind = "inner"
) -> DataFrame:
    """Join on a shared integer key. Null keys never match, and the column order of `rows` is preserved.

    Both keys are XORed with a join-specific constant. This preserves equality, and Spark's fast paths for a single
    integer key still apply.
    """
    mask = zlib.crc32(" ".join([how, *other.columns]).encode())
    condition = expr(f"{key} ^ {mask}L = _other_id ^ {mask}L")
    joined = rows.join(other.withColumnRenamed(key, "_other_id"), condition, how)
    return joined if how in ("semi", "anti") else joined.drop("_other_id")


def join_on_id_bucket(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner join like `join_on_id`, shuffling by buckets of 16 consecutive ids. Use when `other` has few rows per id.

    Rows with adjacent ids tend to be similar, so shuffle data and output files are smaller, and downstream partial
    aggregation is more effective. The trade-off is that each row is compared with all `other` rows in its bucket.
    """
    # Spark would shuffle by the ids themselves if they were compared with `=`.
    condition = expr(f"({key} | 15L) = (_other_id | 15L) AND ({key} ^ _other_id) = 0")
    return rows.join(other.withColumnRenamed(key, "_other_id"), condition).drop(
        "_other_id"
    )


def join_null_safe(
    rows: DataFrame,
    other: DataFrame,
    keys: list[str],
    how: JoinKind = "inner",
    also: str = "true",
) -> DataFrame:
    """Join on shared columns of any type using null-safe equality. `also` is an additional SQL join condition."""
    renamed = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        [*(f"{key} <=> {other_key}" for key, other_key in renamed.items()), f"({also})"]
    )
    joined = rows.join(other.withColumnsRenamed(renamed), expr(condition), how)
    return joined if how in ("semi", "anti") else joined.drop(*renamed.values())


def semi_join_null_safe(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match `keys_df` on all of its columns, using null-safe equality.

    AQE can only split skewed partitions of `rows`, so deduplicate `keys_df` first if it may contain hot keys.
    """
    return join_null_safe(rows, keys_df, keys_df.columns, "semi")


def anti_join_null_safe(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys_df`; the complement of `semi_join_null_safe`."""
    return join_null_safe(rows, keys_df, keys_df.columns, "anti")


def bitmap_word_sql(key: str) -> str:
    """Return a SQL expression for an id's bitmap word, identified by the highest of its 64 consecutive ids."""
    return f"(bigint({key}) | 63L)"


def bitmap_mask_sql(key: str) -> str:
    """Return a SQL expression for an id's bitmask within its bitmap word."""
    return f"shiftleft(1L, int(bigint({key}) & 63L))"


def build_id_bitmap(rows: DataFrame, key: str, *group_columns: str) -> DataFrame:
    """Build an exact bitmap of the ids in an integer column, with one (`_word`, `_bits`) row per non-empty word.

    Sequential ids need as few as 1/64 of the rows, so Spark can broadcast far larger sets and avoid shuffling the probe
    side. Sparse ids still need one row each. If `group_columns` are given, each group gets its own bitmap.
    """
    words = rows.where(f"{key} IS NOT NULL").groupBy(
        expr(bitmap_word_sql(key)).alias("_word"), *group_columns
    )
    return words.agg(expr(f"bit_or({bitmap_mask_sql(key)}) AS _bits"))


def join_id_bitmap(
    rows: DataFrame, bitmap: DataFrame, key: str, how: JoinKind
) -> DataFrame:
    """Join with a bitmap from `build_id_bitmap`. `key` is a SQL expression for the row's id; nulls never match."""
    condition = f"{bitmap_word_sql(key)} = {bitmap_word_sql('_word')} AND (_bits & {bitmap_mask_sql(key)}) != 0"
    return rows.join(bitmap, expr(condition), how).drop("_word", "_bits")


def join_id_list(
    rows: DataFrame,
    ids_df: DataFrame,
    key: str,
    materialize: Materializer | None = None,
) -> DataFrame:
    """Return each row once per occurrence of its id in `ids_df`. With `materialize`, use a bitmap per id frequency."""
    if not materialize:
        return join_on_id(rows, ids_df.select(key), key)
    counts = ids_df.groupBy(key).agg(expr("int(count(*)) AS _copies"))
    matched = join_id_bitmap(
        rows, materialize(build_id_bitmap(counts, key, "_copies")), key, "inner"
    )
    return matched.withColumn(
        "_copies", expr("explode(array_repeat(0, _copies))")
    ).drop("_copies")


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into definite non-matches and possible matches against `keys_df`.

    Matching is null-safe. The false positive rate grows with the number of keys in `keys_df`.
    """
    key_hash = (
        f"nvl({key}, 0)"
        if isinstance(rows.schema[key].dataType, IntegralType)
        else f"xxhash64({key})"
    )
    bit_index = f"pmod({key_hash}, {BLOOM_FILTER_BITS})"
    bloom_filter = broadcast(materialize(build_id_bitmap(keys_df, bit_index)))
    return join_id_bitmap(rows, bloom_filter, bit_index, "anti"), join_id_bitmap(
        rows, bloom_filter, bit_index, "semi"
    )


def anti_join_id_bitmaps(
    rows: DataFrame, bitmaps: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the rows that match none of the `bitmaps`, each keyed by the SQL expression for the id to look up."""
    for key, bitmap in bitmaps.items():
        rows = join_id_bitmap(rows, bitmap, key, "anti")
    return rows


def flag_parent_exists(
    rows: DataFrame,
    parent: DataFrame,
    key: str,
    flag: str,
    salt_by: str | None = None,
    materialize: Materializer | None = None,
) -> DataFrame:
    """Add a `flag` column: true if the row's id exists in `parent`, otherwise null. Duplicate parent ids add no rows.

    Null ids never match, but would all be shuffled to one task, so they are salted with a hash of `salt_by`.
    """
    bitmap = build_id_bitmap(parent, key)
    parent_lookup = (materialize(bitmap) if materialize else bitmap).withColumn(
        flag, lit(True)
    )
    probe = {
        "_probe": coalesce(key, xxhash64(salt_by or key)),
        "_has_id": col(key).isNotNull(),
    }
    # Restore the id from the probe column after the join to avoid shuffling both columns.
    flagged = join_id_bitmap(rows.withColumns(probe), parent_lookup, "_probe", "left")
    restored = {key: col("_probe").cast(rows.schema[key].dataType), flag: col(flag)}
    return flagged.withColumns(
        {name: when(col("_has_id"), value) for name, value in restored.items()}
    ).drop(*probe)
