"""Compute sets of hashed word n-grams (shingles) for a batch of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillstone.llm.batches import enumerate_items, mix64, lengths_to_offsets

# The top byte of each long is reserved for the frequency class used to sort the hashes.
HASH_BITS = 56
HASH_MASK = 2**HASH_BITS - 1


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes as one flat array, with per-text offsets.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than `shingle_size` words
    yields one shingle, and a text with no words yields none.
    """
    hashes, word_counts = _word_hashes(texts)
    text_idx, _ = enumerate_items(word_counts)
    # Zero-pad each text so shingles never cross text boundaries.
    padded_hashes = np.zeros(len(hashes) + shingle_size * (len(texts) + 1), np.uint64)
    padded_hashes[np.arange(len(hashes)) + shingle_size * text_idx] = hashes
    window_hashes = np.zeros(len(padded_hashes) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        window_hashes = mix64(
            window_hashes + padded_hashes[shift : shift + len(window_hashes)]
        )

    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    text_idx, position = enumerate_items(shingle_counts)
    shingles = (
        window_hashes[
            lengths_to_offsets(word_counts + shingle_size)[text_idx] + position
        ]
        >> 64 - HASH_BITS
    ).view(np.int64)
    for start, stop in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = (position == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first_occurrence], lengths_to_offsets(
        np.bincount(text_idx[is_first_occurrence], minlength=len(texts))
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    encoded = parts.flatten().view(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_counts = np.bincount(
        parts.value_parent_indices().to_numpy()[is_word], minlength=len(texts)
    )
    return hashes[encoded.indices.to_numpy()[is_word]], word_counts
