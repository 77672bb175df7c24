"""Classify document quality with a byte-level neural network."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from tillstone.llm.batches import (
    enumerate_items,
    map_values,
    lengths_to_offsets,
    unflatten,
    to_utf8_bytes,
)
from tillstone.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts, train
from tillstone.llm.expressions import unique_column_name
from tillstone.operators.joins import join_on_id


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    text_column: str = "text",
    max_examples: int = 8000,
    chunks_per_example: int = 12,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train a binary classifier to predict `labels.quality` (0 or 1) from document text, joined on `doc_id`.

    Samples up to `max_examples` documents by id hash, and up to `chunks_per_example` evenly spaced chunks from each.
    With the defaults, the sample is at most 25 MB. The model does not depend on row order or partitioning.

    Null, unmatched and conflicting labels are ignored. If no labels remain, every score is 0.5.
    """
    consistent_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where("label IN (0, 1)")
    )
    sample_order = (xxhash64(lit(seed), "doc_id"), "doc_id")
    sampled_labels = (
        join_on_id(
            consistent_labels, docs.select("doc_id").distinct(), "doc_id", "semi"
        )
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    texts = docs.select("doc_id", to_utf8_bytes(text_column).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )

    def sample_chunks(values: pa.Array) -> list[pa.Array]:
        chunks, counts = chunk_texts(values)
        sample_counts = np.minimum(counts, chunks_per_example)
        text_idx, sample_idx = enumerate_items(sample_counts)
        chunk_idx = lengths_to_offsets(counts)[text_idx] + (
            2 * sample_idx + 1
        ) * counts[text_idx] // (2 * sample_counts[text_idx])
        return [
            unflatten(
                chunks[chunk_idx].ravel(),
                lengths_to_offsets(sample_counts) * CHUNK_BYTES,
            )
        ]

    chunked = map_values(
        texts, col("text"), sample_chunks, "chunks binary", ["doc_id", "label"]
    )
    sample = sorted(
        chunked.groupBy("doc_id", "label")
        .agg(F.min("chunks").alias("chunks"))
        .collect()
    )
    examples = [
        np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_BYTES) for row in sample
    ]
    return train(examples, np.array([row.label for row in sample]), steps, seed)


def score_quality(
    docs: DataFrame,
    network: ByteNetwork,
    text_column: str = "text",
    score_column: str = "score",
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `keep_columns` plus `score_column`, the probability that the full text is high quality.

    Produces one row per input row without a shuffle. Null and empty texts are both scored as a chunk of padding.
    """

    def predict(texts: pa.Array) -> list[np.ndarray]:
        return [network.probabilities(*chunk_texts(texts))]

    return map_values(
        docs,
        to_utf8_bytes(text_column),
        predict,
        f"{score_column} double",
        keep_columns,
    )


def filter_by_quality(
    docs: DataFrame, network: ByteNetwork, min_score: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows with a quality score of at least `min_score`, preserving all columns."""
    score_column = unique_column_name(docs)
    return (
        score_quality(docs, network, text_column, score_column, docs.columns)
        .where(col(score_column) >= min_score)
        .drop(score_column)
    )
