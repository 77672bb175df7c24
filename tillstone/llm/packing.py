"""Pack tokenized documents into training sequences with low padding, splitting only those longer than a sequence."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
)

from tillstone.llm.batches import (
    Batches,
    enumerate_items,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    unflatten,
    to_utf8_bytes,
)
from tillstone.llm.cutting_stock import plan_bins
from tillstone.llm.expressions import unique_column_name
from tillstone.llm.tokenizing import TOKEN_DTYPE, batch_tokenizer
from tillstone.operators.frames import literal_table
from tillstone.operators.ordered import SortedSlices
from tillstone.sources.scratch import materialize


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the ids into chunks of `capacity` tokens plus a remainder.

    Each chunk has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and `token_ids`
    (little-endian uint32). A null or empty text yields only `end_id`. Every row is treated as a separate document,
    even if its id is null or duplicated.
    """
    column_names = ["doc_id", "start", "length", "doc_tokens", "token_ids"]

    def chunk_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            ids, offsets = batch_tokenizer(tokenizer_path).encode(batch["text"], end_id)
            doc_lengths = np.diff(offsets)
            doc_idx, chunk_idx = enumerate_items(-(-doc_lengths // capacity))
            lengths = np.minimum(doc_lengths[doc_idx] - chunk_idx * capacity, capacity)
            chunks = unflatten(ids, lengths_to_offsets(lengths))
            yield pa.record_batch(
                [
                    batch["doc_id"].take(doc_idx),
                    chunk_idx * capacity,
                    lengths,
                    doc_lengths[doc_idx],
                    chunks,
                ],
                column_names,
            )

    texts = docs.select(
        col("doc_id").cast("long"), to_utf8_bytes(text_column).alias("text")
    )
    return map_batches(
        texts,
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, token_ids binary",
    )


def pack(chunks: DataFrame, capacity: int, size_classes: int = 512) -> DataFrame:
    """Assign each chunk from `chunk_documents` a zero-based `sequence_id` and a contiguous, zero-based `offset` in it.

    Lengths are rounded up to one of `size_classes` sizes, and the bin-packing planner sees only their histogram. More
    classes reduce padding but take longer to plan. Chunks of each size are then ranked by `doc_id` and `start` and
    assigned to that size's slots in order. Ranking is distributed across tasks even when the sizes are skewed.

    Existing `sequence_id` and `offset` columns are overwritten; all others are preserved. Empty input returns no rows.
    """
    bucket_width = next(
        width
        for width in range(-(-capacity // size_classes), capacity + 1)
        if capacity % width == 0
    )
    chunk_id_column = unique_column_name(chunks)
    materialized = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            chunk_id_column, monotonically_increasing_id()
        )
    )
    bucketed = materialized.selectExpr(
        chunk_id_column,
        "doc_id",
        "start",
        "length",
        f"(length + {bucket_width - 1}) div {bucket_width} AS size",
    )
    histogram = np.array(
        sorted(bucketed.groupBy("size").count().collect()), np.int64
    ).reshape(-1, 2)
    sizes, demand = histogram.T
    if not ((sizes >= 1) & (sizes <= capacity // bucket_width)).all():
        raise ValueError(f"pieces must be 1 to {capacity} tokens long")

    slots = literal_table(
        chunks.sparkSession,
        _slot_ranges(sizes, plan_bins(sizes, demand, capacity // bucket_width)),
        "size long, first_rank long, last_rank long, per_sequence long, first_sequence long",
    )
    ranked = SortedSlices.of(
        bucketed.withColumn("rank", lit(1)),
        ["size"],
        ["doc_id", "start", "length", chunk_id_column],
    )
    # Safe to broadcast: the plan has at most three patterns per size class, regardless of the number of chunks.
    assigned = (
        ranked.with_sums("rank")
        .rows.join(broadcast(slots), "size")
        .where("running_rank BETWEEN first_rank AND last_rank")
        .withColumn(
            "sequence_id",
            expr("first_sequence + (running_rank - first_rank) div per_sequence"),
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("size"), "running_rank"
    )
    offset = F.sum("length").over(sequence_window) - col("length")
    placements = assigned.select(chunk_id_column, "sequence_id", offset.alias("offset"))
    return materialized.join(placements, chunk_id_column).drop(chunk_id_column)


def assemble_sequences(packed: DataFrame, capacity: int, padding_id: int) -> DataFrame:
    """Return one row per sequence, with `token_ids` padded to `capacity` and its chunks' `doc_ids` and `lengths`."""
    chunks = array_sort(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        concatenated,
        capacity * TOKEN_DTYPE.itemsize,
        lit(np.array(padding_id, TOKEN_DTYPE).tobytes()),
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .withColumn("token_ids", padded)
        .selectExpr(
            "sequence_id",
            "token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _slot_ranges(
    sizes: np.ndarray, plan: list[tuple[np.ndarray, int]]
) -> list[tuple[int, ...]]:
    """Return (size, first rank, last rank, chunks per sequence, first sequence id) for each size in each pattern."""
    ranges = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern, count in plan:
        for size, per_sequence in zip(
            sizes[pattern > 0].tolist(), pattern[pattern > 0].tolist()
        ):
            ranges.append(
                (
                    size,
                    assigned_counts[size] + 1,
                    assigned_counts[size] + per_sequence * count,
                    per_sequence,
                    first_sequence,
                )
            )
            assigned_counts[size] += per_sequence * count
        first_sequence += count
    return ranges
