"""Exact Jaccard similarity self-join of documents on word n-grams, using prefix filtering.

With n-grams sorted by ascending frequency, two sets with similarity t must overlap in their prefixes: the first
n - ceil(t * n) + 1 n-grams of each. The steps are:

1. Deduplicate documents with identical sets into equivalence classes, each represented by its smallest id.
2. Prune sets whose prefix contains only singleton n-grams (those found in no other set). This removes most sets.
3. Count the n-grams of the remaining sets and sort them by ascending frequency.
4. Partition those sets into blocks of bounded size, and join on prefix n-grams to find each set's candidate blocks.
5. Compare each pair of blocks (a tile) by applying the length, positional and suffix filters and verifying the
   remaining candidates. Each document pair belongs to one tile only. Tiles return one row per document rather than per
   pair, so a very large group of near-duplicates is distributed across many tasks and produces little output.

Clusters of near-duplicates (the `crowd` column) are detected first, and comparisons within a cluster are then skipped.
For components, a cluster is any group of already connected sets. For link counts, it is a clique verified by
`jaccard_cliques`; only near-duplicates that fail that check are compared pairwise.

N-grams are compared by 56-bit hashes. Two texts of 100,000 words have a one in seven million chance of a collision.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillstone.functions.text import quote_name
from tillstone.llm.batches import (
    to_list_array,
    map_values,
    lengths_to_offsets,
    to_utf8_bytes,
)
from tillstone.llm.jaccard_cliques import clique_links
from tillstone.llm.jaccard_tiles import LINK_SCHEMA, link_tile
from tillstone.llm.lookups import materialize_lookup, join_lookup
from tillstone.llm.shingles import HASH_BITS, HASH_MASK, shingle_sets
from tillstone.operators.graphs import connected_components
from tillstone.operators.joins import join_null_safe, join_on_id
from tillstone.sources.location import Location
from tillstone.sources.scratch import materialize, create_scratch_folder

# Minimum number of connected sets within a block to treat as a cluster. Affects performance only, not results.
_LARGE_GROUP_SIZE = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `words`-word shingles have a Jaccard similarity of at least `threshold`.

    Shingles are defined by `shingle_sets`; null, empty or blank text has none and never matches. Rows with the same
    `doc_id` count as one document, using the text with the smallest hash. Rows with a null id are not compared.
    A block holds about `block_documents` documents or `block_shingles` shingles; this affects memory use, not results.
    """

    words: int = 5
    threshold: float = 0.8
    text_column: str = "text"
    block_documents: int = 512
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "needs at least one word per shingle, and a threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id` (the smallest id in its component).

        Rows with a null id are returned with a null component.
        """
        return self._linked_members(docs, self._connecting_links).select(
            "doc_id", "n_shingles", "component_id"
        )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return the output of `components` plus `n_links`, the number of documents each one is linked to."""
        members = self._linked_members(docs, self._all_links)
        return members.selectExpr(
            "doc_id",
            "n_shingles",
            "component_id",
            "nvl(links, 0) + copies - 1 AS n_links",
        )

    def keep_one_per_component(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per component, choosing the smallest id. Keeps all columns and rows with a null id."""
        members = self._linked_members(docs, self._connecting_links).where(
            "doc_id != component_id OR n_rows > 1"
        )
        duplicates = materialize_lookup(
            members.selectExpr("doc_id", "text_hash", "doc_id = component_id AS stays")
        )
        unique_docs = docs.join(
            duplicates, docs["doc_id"] == duplicates["doc_id"], "anti"
        )
        repeated_ids = duplicates.where("stays")
        if repeated_ids.isEmpty():
            return unique_docs
        is_canonical = (docs["doc_id"] == repeated_ids["doc_id"]) & (
            self._text_hash(docs) == repeated_ids["text_hash"]
        )
        row_struct = struct(*map(quote_name, docs.columns))
        min_hash_row = min_by(row_struct, xxhash64(to_json(row_struct))).alias("row")
        return unique_docs.union(
            docs.join(repeated_ids, is_canonical, "semi")
            .groupBy("doc_id")
            .agg(min_hash_row)
            .select("row.*")
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def _prefix_length(self) -> str:
        return f"(size * {self._ratio.denominator - self._ratio.numerator} div {self._ratio.denominator} + 1)"

    def _text_hash(self, docs: DataFrame) -> Column:
        return xxhash64(coalesce(docs[quote_name(self.text_column)], lit("")))

    def _linked_members(
        self, docs: DataFrame, find_links: Callable[[DataFrame, Location], DataFrame]
    ) -> DataFrame:
        texts = docs.select(
            col("doc_id").cast("long"),
            self._text_hash(docs),
            to_utf8_bytes(self.text_column),
        )
        texts = texts.toDF("doc_id", "text_hash", "text")
        with create_scratch_folder(docs.sparkSession, "shingles") as scratch_dir:
            members = materialize(self._classes_of_equal_sets(texts, scratch_dir))
            sets = materialize(
                self._rare_first_sets(texts, self._contenders(texts, members)),
                scratch_dir,
            )
            links = materialize(find_links(sets, scratch_dir))

        classes = (
            links.selectExpr(
                "doc_id AS class_id", "links", "doc_id AS component", "1L AS uses"
            )
            .union(_find_components(links).selectExpr("node", "0", "component", "1"))
            .union(
                members.where("doc_id = class_id AND copies > 1").selectExpr(
                    "class_id", "0", "doc_id", "copies"
                )
            )
            .groupBy("class_id")
            .agg(
                expr("sum(links) AS links"),
                expr("min(component) AS component"),
                expr("max(uses) AS uses"),
            )
        )
        joined = join_lookup(
            members, classes, "class_id", uses="uses", spread_by=["doc_id"]
        )
        return joined.withColumn("component_id", coalesce("component", "class_id"))

    def _all_links(self, sets: DataFrame, scratch_dir: Location) -> DataFrame:
        """Count every link once. In groups larger than a block, detect cliques and skip comparisons within them."""
        large_groups = materialize(
            self._groups(sets).where("blocks > 1").drop("blocks"), scratch_dir
        )
        if large_groups.isEmpty():
            return self._compare(
                self._visits(
                    _mark_ungrouped(materialize(self._in_blocks(sets), scratch_dir))
                ),
                sets,
            )
        verified_links = materialize(
            clique_links(sets, large_groups, self._ratio, scratch_dir), scratch_dir
        )
        cliques = verified_links.selectExpr(
            "doc_id", "reaches AS crowd", "false AS is_leader"
        )
        return verified_links.union(
            self._compare(
                self._visits(materialize(self._in_blocks(sets, cliques), scratch_dir)),
                sets,
            )
        )

    def _connecting_links(self, sets: DataFrame, scratch_dir: Location) -> DataFrame:
        """Return a subset of links that preserves the connected components, skipping only already connected pairs.

        Pairs within each full block are compared first. The smallest id in each resulting cluster is its leader. The
        much smaller set of leaders is joined recursively to merge clusters, and then the remaining pairs are compared.
        """
        prefixes = materialize(self._in_blocks(sets), scratch_dir)
        intra_block = prefixes.where("is_full").selectExpr(
            "doc_id", "block", "block AS first_block", "block AS second_block"
        )
        links = materialize(
            self._compare(_mark_ungrouped(intra_block), sets), scratch_dir
        )
        leaders = (
            links.groupBy("reaches")
            .count()
            .where(f"count >= {_LARGE_GROUP_SIZE}")
            .select("reaches")
        )
        if leaders.isEmpty():
            prefixes = _mark_ungrouped(prefixes)
        else:
            leader_sets = materialize(
                join_on_id(sets, leaders.toDF("doc_id"), "doc_id", "semi"), scratch_dir
            )
            leader_links = materialize(
                self._connecting_links(leader_sets, scratch_dir), scratch_dir
            )
            leader_components = join_on_id(
                leaders,
                _find_components(leader_links).toDF("reaches", "crowd"),
                "reaches",
                "left",
            )
            clusters = join_on_id(links, leader_components, "reaches").selectExpr(
                "doc_id",
                "nvl(crowd, reaches) AS crowd",
                "doc_id = reaches AS is_leader",
            )
            prefixes = join_on_id(
                prefixes, materialize(clusters, scratch_dir), "doc_id", "left"
            )
            links = links.union(leader_links)
        return links.union(
            self._compare(
                self._visits(prefixes).where(
                    "first_block != second_block OR NOT is_full"
                ),
                sets,
            )
        )

    def _compare(self, tile_assignments: DataFrame, sets: DataFrame) -> DataFrame:
        threshold = self._ratio
        tiles = join_on_id(
            tile_assignments, sets.drop("anchor", "n_shared"), "doc_id"
        ).groupBy("first_block", "second_block")
        return tiles.applyInArrow(lambda tile: link_tile(tile, threshold), LINK_SCHEMA)

    def _classes_of_equal_sets(
        self, texts: DataFrame, scratch_dir: Location
    ) -> DataFrame:
        """Return each document's `text_hash`, `n_shingles`, `n_rows`, `class_id` and class size (`copies`)."""
        shingle_size = self.words

        def fingerprint_sets(values: pa.Array) -> list:
            shingles, offsets = shingle_sets(values, shingle_size)
            digests = [
                xxh3_128_digest(shingles[start:stop])
                for start, stop in pairwise(offsets)
            ]
            return [np.diff(offsets), pa.array(digests, pa.binary())]

        schema = "n_shingles long, digest binary"
        fingerprints = materialize(
            map_values(
                texts, col("text"), fingerprint_sets, schema, ["doc_id", "text_hash"]
            ),
            scratch_dir,
        )
        documents = (
            fingerprints.where("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(
                expr("min(struct(text_hash, n_shingles, digest)) AS chosen"),
                expr("count(*) AS n_rows"),
            )
            .select("doc_id", "chosen.*", "n_rows")
        )
        duplicate_groups = (
            documents.groupBy("digest")
            .agg(expr("min(doc_id) AS class_id"), expr("count(*) AS copies"))
            .where("copies > 1")
        )
        # Empty sets do not form a class, but are still counted because their digest can be the hottest join key.
        has_duplicates = expr("copies > 1 AND n_shingles > 0")
        return (
            join_lookup(
                documents,
                duplicate_groups,
                "digest",
                uses="copies",
                spread_by=["doc_id"],
            )
            .unionByName(fingerprints.where("doc_id IS NULL"), allowMissingColumns=True)
            .withColumn(
                "class_id",
                when(has_duplicates, col("class_id")).otherwise(col("doc_id")),
            )
            .withColumn("copies", when(has_duplicates, col("copies")).otherwise(1))
            .drop("digest")
        )

    def _contenders(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Return the class representatives, pruning those whose prefix is known to contain only singleton n-grams.

        Singletons are counted across all sets, sampling a hash range twice as wide as the prefix fraction. Sampling can
        only undercount, so no link is lost, and a typical document is pruned at a fraction of the shuffle cost.
        """
        duplicate_ids = materialize_lookup(
            members.where("doc_id != class_id").select("doc_id")
        )
        ngrams = self._grams(
            texts.join(duplicate_ids, "doc_id", "anti"), min(2 * (1 - self._ratio), 1)
        )
        singleton_counts = (
            ngrams.groupBy("gram")
            .agg(expr("min(doc_id) AS doc_id"), expr("count(*) AS uses"))
            .where("uses = 1")
            .groupBy("doc_id")
            .agg(expr("count(*) AS own"))
        )
        sets = members.where("doc_id = class_id AND n_shingles > 0").withColumnRenamed(
            "n_shingles", "size"
        )
        candidates = join_on_id(sets, singleton_counts, "doc_id", "left").where(
            f"n_rows > 1 OR nvl(own, 0) < {self._prefix_length}"
        )
        return candidates.select("doc_id", "text_hash", "size", "copies")

    def _rare_first_sets(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return each set's `shared` n-grams, rarest first, and how many are in its `prefix`; drop sets with none there.

        N-grams are sorted by log frequency, then by hash. Singleton n-grams are omitted but would sort first.
        The blocking key `anchor` is the minimum hash after the prefix, which near-duplicates usually share.
        """
        candidates = materialize_lookup(candidates)
        ngrams = self._grams(texts.join(candidates, ["doc_id", "text_hash"], "semi"), 1)
        frequency_buckets = (
            ngrams.groupBy("gram")
            .count()
            .where("count > 1")
            .selectExpr("gram", "bigint(3 * log2(count)) AS class")
        )
        sort_key = expr(f"shiftleft(class, {HASH_BITS}) | gram")
        shared_ngrams = (
            join_on_id(ngrams, frequency_buckets, "gram")
            .groupBy("doc_id")
            .agg(sort_array(collect_set(sort_key)).alias("shared"))
        )
        return (
            shared_ngrams.join(candidates.drop("text_hash"), "doc_id")
            .withColumn("n_shared", size("shared"))
            .withColumn("prefix", expr(f"int({self._prefix_length} - size + n_shared)"))
            .where("prefix > 0")
            .selectExpr(
                "*",
                f"array_min(transform(slice(shared, prefix, n_shared), x -> x & {HASH_MASK})) AS anchor",
            )
        )

    def _grams(self, texts: DataFrame, sample_fraction: Fraction | int) -> DataFrame:
        """Explode each text into its distinct `gram` hashes in the lowest `sample_fraction` of the hash range."""
        shingle_size = self.words
        hash_limit = int(sample_fraction * 2**HASH_BITS)

        def sample_hashes(values: pa.Array) -> list[pa.Array]:
            shingles, offsets = shingle_sets(values, shingle_size)
            return [
                to_list_array(
                    shingles[shingles < hash_limit],
                    lengths_to_offsets(shingles < hash_limit)[offsets],
                )
            ]

        ngram_arrays = map_values(
            texts.where("doc_id IS NOT NULL"),
            col("text"),
            sample_hashes,
            "grams array<long>",
            ["doc_id"],
        )
        return ngram_arrays.select("doc_id", explode("grams").alias("gram"))

    def _visits(self, prefixes: DataFrame) -> DataFrame:
        """Assign each set, with its `block`, to every tile (`first_block`, `second_block`) where it may have a match.

        The length and positional filters are applied early, using the best-case bounds of each block.
        Members of a cluster (`crowd`) first look up which other clusters contain an n-gram, so they skip their own.
        """
        doc_columns = ["doc_id", "block", "is_full", "crowd", "is_leader"]
        postings = prefixes.selectExpr(
            "*", "posexplode(prefix_grams) AS (position, gram)"
        ).selectExpr(*doc_columns, "gram", "size", "n_shared - position AS remaining")
        inverted_index = postings.groupBy(
            "gram", col("crowd").alias("other_crowd"), col("block").alias("other_block")
        ).agg(
            expr("count(*) AS holders"),
            expr("min(size) AS least_size"),
            expr("max(size) AS most_size"),
            expr("max(remaining) AS most_remaining"),
        )
        ngram_clusters = inverted_index.select("gram", "other_crowd").distinct()
        cross_cluster = join_on_id(
            postings.where("crowd IS NOT NULL"), ngram_clusters, "gram"
        ).where("NOT crowd <=> other_crowd")
        numerator, denominator = self._ratio.as_integer_ratio()
        return (
            join_on_id(postings.where("crowd IS NULL"), inverted_index, "gram")
            .unionByName(
                join_null_safe(cross_cluster, inverted_index, ngram_clusters.columns)
            )
            .where("block != other_block OR holders > 1 OR NOT crowd <=> other_crowd")
            .where(
                f"{numerator} * size <= {denominator} * most_size AND {numerator} * least_size <= {denominator} * size"
            )
            .where(
                f"{numerator + denominator}L * least(remaining, most_remaining) >= {numerator} * (size + least_size)"
            )
            .withColumn("first_block", least("block", "other_block"))
            .withColumn("second_block", greatest("block", "other_block"))
            .select(*doc_columns, "first_block", "second_block")
            .distinct()
        )

    def _in_blocks(
        self, sets: DataFrame, clusters: DataFrame | None = None
    ) -> DataFrame:
        """Return each set's `prefix_grams`, `block` and `is_full` (whether the block may contain a cluster).

        Sets are grouped by anchor, and large groups are salted. Known `clusters` get dedicated blocks.
        """
        prefixes = _select_prefixes(sets)
        if clusters is not None:
            prefixes = join_on_id(prefixes, clusters, "doc_id", "left")
            prefixes = prefixes.withColumn(
                "anchor", expr("nvl2(crowd, xxhash64(crowd), anchor)")
            )
        large_groups = self._groups(prefixes).where(
            f"blocks > 1 OR sets >= {_LARGE_GROUP_SIZE}"
        )
        block_id = expr("xxhash64(anchor, pmod(xxhash64(doc_id), nvl(blocks, 1)))")
        joined = join_lookup(
            prefixes, large_groups, "anchor", uses="sets", spread_by=["doc_id"]
        )
        return joined.withColumns(
            {"block": block_id, "is_full": col("blocks").isNotNull()}
        ).drop(*large_groups.columns)

    def _groups(self, sets: DataFrame) -> DataFrame:
        """Count the `sets` for each `anchor` and the number of `blocks` they require."""
        block_fraction = f"least(1D, greatest(n_shared / {self.block_shingles}, 1 / {self.block_documents}))"
        return sets.groupBy("anchor").agg(
            expr(f"ceil(sum({block_fraction})) AS blocks"), expr("count(*) AS sets")
        )


def _select_prefixes(sets: DataFrame) -> DataFrame:
    return sets.selectExpr(
        "doc_id",
        "size",
        "n_shared",
        "slice(shared, 1, prefix) AS prefix_grams",
        "anchor",
    )


def _mark_ungrouped(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "bigint(NULL) AS crowd", "false AS is_leader")


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("doc_id AS node", "reaches AS other"))
