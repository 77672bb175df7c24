"""Exact top-k search by inner product, with distributed histogram selection.

Queries are written to the shared folder in blocks. Each task holds a stripe of candidates and streams the query blocks
against it, so candidates are not shuffled between passes and the score matrix is never stored. Each pass aggregates a
score histogram per query across all stripes, and narrows the query's range to the bin containing its kth score. Once
the bin width is 1, a final pass returns the candidates above that score, plus as many ties as needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tillstone.functions.text import quote_name
from tillstone.llm.batches import Batches, enumerate_items, map_batches
from tillstone.llm.files import open_input
from tillstone.operators.joins import join_on_id
from tillstone.operators.survivors import top_n_per_group
from tillstone.sources.location import Location
from tillstone.sources.scratch import materialize, create_scratch_folder

_SCORES_PER_STEP = 1 << 20
_STRIPE_BYTES = 16 << 20
_SENTINEL_SCORE = -(1 << 62)

# Maps a batch of queries, their score matrix and the candidate ids to result rows.
Selection = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def quantize(
    df: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return `vec_id` and `vector`, with each component x quantized to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    vectors = df.select(
        col(quote_name(id_column)).cast("long"), col(quote_name(vector_column))
    )
    return (
        vectors.toDF("vec_id", "vector")
        .where(
            "vec_id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('infinity'))"
        )
        .withColumn(
            "vector", expr(f"transform(vector, x -> floor({scale} * double(x)))")
        )
    )


@dataclass(frozen=True)
class TopK:
    """Search for the top `k` candidates per query. Other settings trade passes for memory without affecting results."""

    k: int
    bin_bits: int = 10
    block_queries: int = 4096
    stripe_candidates: int = 65536

    def search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return `query_id`, 1-based `rank`, `vec_id` and `score`. Both inputs use the output schema of `quantize`.

        Ties are broken by smallest id. A query never matches its own id, and returns all other candidates if there are
        fewer than k. Queries are deduplicated by id, keeping the smallest vector; duplicate candidates are ranked
        separately. Shorter vectors are zero-padded. Raises ValueError if a score could exceed 2^60.
        """
        spark = queries.sparkSession
        with create_scratch_folder(spark, "vectors") as scratch:
            unique_queries = queries.groupBy(col("vec_id").alias("query_id")).agg(
                F.min("vector").alias("vector")
            )
            repartitioned = candidates.select("vec_id", "vector").repartition(
                spark.sparkContext.defaultParallelism
            )
            matches = self._select(
                materialize(unique_queries, scratch),
                materialize(repartitioned, scratch),
                scratch,
            )
            ranked = top_n_per_group(
                matches, ["query_id"], ("score DESC", "vec_id"), self.k, "rank"
            )
            return materialize(ranked.select("query_id", "rank", "vec_id", "score"))

    def _select(
        self, queries: DataFrame, candidates: DataFrame, scratch: Location
    ) -> DataFrame:
        """Return all candidates above each query's kth score, plus enough ties from each stripe to fill the top k."""
        (n_queries, query_norm), (_, candidate_norm) = _compute_vector_stats(
            queries
        ), _compute_vector_stats(candidates)
        bits = int(query_norm * candidate_norm * 1.001 + 1).bit_length() + 1
        if bits > 61:
            raise ValueError("the vectors are too large for 64-bit scores")

        def run_pass(ranges: DataFrame, select: Selection, schema: str) -> DataFrame:
            folder = scratch / f"ranges-of-{bits}-bits"
            ranges.repartition(n_queries // self.block_queries + 1).write.parquet(
                folder.uri
            )
            blocks = [
                f"{folder.full_uri}/{name}"
                for name in folder.names()
                if name.endswith(".parquet")
            ]
            return map_batches(
                candidates,
                partial(_score_stripes, blocks, select, self.stripe_candidates),
                schema,
            )

        # Each query's score range is [low, low + 2^bits), and `wanted` is the rank of its kth score within that range.
        ranges = queries.selectExpr(
            "*", f"{-(2 ** (bits - 1))}L AS low", f"{self.k}L AS wanted"
        )
        while bits:
            shift = max(bits - self.bin_bits, 0)
            counts = run_pass(
                ranges,
                partial(_top_bins, bits, shift),
                "query_id long, wanted long, low long, n long",
            )
            ranges, bits = (
                join_on_id(queries, _find_kth_score_bins(counts), "query_id"),
                shift,
            )
        return run_pass(
            ranges, _select_top_candidates, "query_id long, vec_id long, score long"
        )


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, float]:
    """Return the vector count and the maximum L2 norm."""
    norm = "sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))"
    return vectors.selectExpr("count(*)", f"nvl(max({norm}), 0D)").first()


def _find_kth_score_bins(counts: DataFrame) -> DataFrame:
    """Merge the per-stripe histograms and return each query's lowest bin that contains a top-k score."""
    descending_window = Window.partitionBy("query_id").orderBy(desc("low"))
    return (
        counts.groupBy("query_id", "wanted", "low")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "wanted", col("wanted") - F.sum("n").over(descending_window) + col("n")
        )
        .where("wanted > 0")
        .groupBy("query_id")
        .agg(F.min("low").alias("low"), F.min("wanted").alias("wanted"))
    )


def _score_stripes(
    blocks: list[str], select: Selection, stripe_candidates: int, batches: Batches
) -> Batches:
    for stripe in _iter_stripes(batches, stripe_candidates):
        stripe = stripe.sort_by("vec_id")
        ids = stripe["vec_id"].to_numpy()
        vectors = _to_matrix(stripe)
        for block in blocks:
            with open_input(block) as file:
                queries = pq.ParquetFile(file).read(use_threads=False)
            if len(queries):
                yield from pa.concat_tables(
                    _score_block(queries, ids, vectors, select)
                ).combine_chunks().to_batches()


def _iter_stripes(batches: Batches, max_rows: int) -> Iterator[pa.Table]:
    """Buffer a task's candidates into tables of about `max_rows` rows or `_STRIPE_BYTES`, whichever comes first."""
    chunks, chunk_size = [], min(max_rows, 1024)
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        chunks.append(chunk)
        if (
            sum(map(len, chunks)) >= max_rows
            or sum(c.nbytes for c in chunks) >= _STRIPE_BYTES
        ):
            yield pa.Table.from_batches(chunks)
            chunks = []
    if chunks:
        yield pa.Table.from_batches(chunks)


def _score_block(
    queries: pa.Table, ids: np.ndarray, right: np.ndarray, select: Selection
) -> Iterator[pa.Table]:
    left = _to_matrix(queries)
    n_dims = min(left.shape[1], right.shape[1])
    # Floating-point matrix multiplication is much faster, and exact as long as no sum can exceed 2^53.
    fits_float64 = (
        n_dims * int(abs(left).max(initial=0)) * int(abs(right).max(initial=0)) < 2**53
    )
    left, right = (
        matrix[:, :n_dims].astype(np.float64 if fits_float64 else np.int64)
        for matrix in (left, right)
    )
    batch_size = _SCORES_PER_STEP // max(len(ids), 1024) + 1
    for start in range(0, len(left), batch_size):
        query_batch = queries.slice(start, batch_size)
        scores = (left[start : start + batch_size] @ right.T).astype(np.int64)
        scores[query_batch["query_id"].to_numpy()[:, None] == ids] = _SENTINEL_SCORE
        yield select(query_batch, scores, ids)


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[enumerate_items(lengths)] = vectors.flatten().to_numpy()
    return matrix


def _top_bins(
    bits: int, shift: int, queries: pa.Table, scores: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Build a histogram over each query's score range, pruning bins that cannot contain a top-k score."""
    low = queries["low"].to_numpy()
    ranks = queries["wanted"].to_numpy()
    n_bins = 1 << bits - shift
    # Add underflow and overflow bins for out-of-range scores.
    bins = (
        ((scores - low[:, None]) >> shift).clip(-1, n_bins)
        + 1
        + (n_bins + 2) * np.arange(len(low))[:, None]
    )
    counts = np.bincount(bins.ravel(), minlength=len(low) * (n_bins + 2)).reshape(
        -1, n_bins + 2
    )[:, 1:-1]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bin_idx = np.nonzero((counts > 0) & (counts_above < ranks[:, None]))
    columns = [
        queries["query_id"].take(rows),
        ranks[rows],
        low[rows] + (bin_idx << shift),
        counts[rows, bin_idx],
    ]
    return pa.table(columns, ["query_id", "wanted", "low", "n"])


def _select_top_candidates(
    queries: pa.Table, scores: np.ndarray, ids: np.ndarray
) -> pa.Table:
    kth_score = queries["low"].to_numpy()[:, None]
    max_ties = queries["wanted"].to_numpy()[:, None]
    is_tie = scores == kth_score
    rows, cols = np.nonzero(
        (scores > kth_score) | is_tie & (is_tie.cumsum(axis=1) <= max_ties)
    )
    return pa.table(
        {
            "query_id": queries["query_id"].take(rows),
            "vec_id": ids[cols],
            "score": scores[rows, cols],
        }
    )
