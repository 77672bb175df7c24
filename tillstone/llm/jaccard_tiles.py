"""Candidate filtering and verification for one pair of blocks in the Jaccard join (Xiao et al., 2008)."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstone.llm.batches import enumerate_items, lengths_to_offsets

LINK_SCHEMA = "doc_id long, reaches long, links long"

_COLUMNS_PER_PRODUCT = 4096
_WORDS_PER_STEP = 1 << 20


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked document's smallest reachable id within the tile and the total `copies` of its matches.

    Input rows have `doc_id`, `copies`, `size` (set size), `shared` (non-singleton n-grams, rarest first) and `prefix`
    (how many of those are in the prefix). `block`, `crowd` and `is_leader` determine which pairs are compared.
    """
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    x, y = _SortedSets(tile).similar_pairs(_candidate_pair_mask(tile), threshold)
    link_counts = np.bincount(x, copies[y], len(ids)) + np.bincount(
        y, copies[x], len(ids)
    )
    result = pa.table(
        {
            "doc_id": ids,
            "reaches": ids[_min_reachable_ids(len(ids), x, y)],
            "links": link_counts.astype(int),
        }
    )
    return result.filter(link_counts > 0)


def _candidate_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of this tile's pairs, excluding same-cluster and leader-leader pairs, which are already handled."""
    blocks = tile["block"].to_numpy()
    is_leader = tile["is_leader"].fill_null(False).to_numpy()
    cluster_ids = pc.coalesce(tile["crowd"], tile["doc_id"]).to_numpy()
    in_tile = (tile["first_block"][0] == tile["second_block"][0]) | (
        blocks[:, None] != blocks
    )
    return np.triu(
        in_tile
        & (cluster_ids[:, None] != cluster_ids)
        & ~(is_leader[:, None] & is_leader),
        1,
    )


class _SortedSets:
    """A tile's sets as one sorted array of (document, n-gram) entries, with n-grams indexed by ascending frequency."""

    def __init__(self, tile: pa.Table) -> None:
        shared_ngrams = tile["shared"].combine_chunks()
        lengths = shared_ngrams.value_lengths().to_numpy()
        self.sizes = tile["size"].to_numpy()
        self.offsets = lengths_to_offsets(lengths)
        _, self.grams, self.uses = np.unique(
            shared_ngrams.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        self.docs, positions = enumerate_items(lengths)
        self.entries = self.docs * len(self.uses) + self.grams
        self.in_prefix = positions < tile["prefix"].to_numpy()[self.docs]
        self.last_of_prefix = self.grams[
            self.offsets[:-1] + tile["prefix"].to_numpy() - 1
        ]

    def similar_pairs(
        self, candidate_mask: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        numerator, denominator = threshold.as_integer_ratio()
        overlaps = self._join_on_prefixes()
        x, y = np.nonzero((overlaps > 0) & candidate_mask)
        min_overlap = -(
            -numerator * (self.sizes[x] + self.sizes[y]) // (numerator + denominator)
        )
        pairs = np.stack([x, y, min_overlap, overlaps[x, y].astype(int)])
        for overlap_bound in (
            self._length_bound,
            self._positional_bound,
            self._suffix_bound,
            self._exact_overlap,
        ):
            x, y, min_overlap, prefix_overlap = pairs
            pairs = pairs[:, overlap_bound(x, y, prefix_overlap) >= min_overlap]
        return pairs[0], pairs[1]

    def _join_on_prefixes(self) -> np.ndarray:
        """Count the prefix n-grams shared by each pair of documents."""
        docs = self.docs[self.in_prefix]
        ngrams = np.unique(self.grams[self.in_prefix], return_inverse=True)[1]
        overlaps = np.zeros((len(self.sizes),) * 2, np.float32)
        for start in range(0, ngrams.max() + 1, _COLUMNS_PER_PRODUCT):
            in_batch = (ngrams >= start) & (ngrams < start + _COLUMNS_PER_PRODUCT)
            incidence = np.zeros(
                (len(self.sizes), ngrams[in_batch].max() - start + 1), np.float32
            )
            incidence[docs[in_batch], ngrams[in_batch] - start] = 1
            overlaps += incidence @ incidence.T
        return overlaps

    def _length_bound(self, x: np.ndarray, y: np.ndarray, _: np.ndarray) -> np.ndarray:
        return np.minimum(self.sizes[x], self.sizes[y])

    def _positional_bound(
        self, x: np.ndarray, y: np.ndarray, prefix_overlap: np.ndarray
    ) -> np.ndarray:
        """Bound the overlap by the exact count up to the earlier prefix end, plus the length of the shorter suffix."""
        (x_start, x_end), (y_start, y_end) = self._suffixes(x, y)
        return prefix_overlap + np.minimum(x_end - x_start, y_end - y_start)

    def _suffix_bound(
        self, x: np.ndarray, y: np.ndarray, prefix_overlap: np.ndarray
    ) -> np.ndarray:
        """Bound the overlap by splitting both suffixes at the first one's quartiles; only aligned segments can match."""
        (x_start, x_end), (y_start, y_end) = self._suffixes(x, y)
        x_splits = [
            x_start + (x_end - x_start) * quartile // 4 for quartile in (1, 2, 3)
        ]
        y_splits = [
            self._place_of(y, self.grams.take(split, mode="clip")).clip(y_start, y_end)
            for split in x_splits
        ]
        segment_bounds = np.minimum(
            np.diff([x_start, *x_splits, x_end], axis=0),
            np.diff([y_start, *y_splits, y_end], axis=0),
        )
        return prefix_overlap + segment_bounds.sum(axis=0)

    def _exact_overlap(self, x: np.ndarray, y: np.ndarray, _: np.ndarray) -> np.ndarray:
        """Compute exact overlaps by intersecting bitsets of the n-grams that occur more than once in the tile."""
        is_repeated = self.uses[self.grams] > 1
        bit_indices = np.cumsum(self.uses > 1).astype(np.uint64)[
            self.grams[is_repeated]
        ]
        bitsets = np.zeros(
            (len(self.sizes), int(bit_indices.max(initial=0)) // 64 + 1), np.uint64
        )
        np.add.at(
            bitsets,
            (self.docs[is_repeated], (bit_indices // 64).astype(int)),
            1 << bit_indices % 64,
        )
        overlaps = np.zeros(len(x), int)
        batch_size = _WORDS_PER_STEP // bitsets.shape[1] + 1
        for batch in (
            slice(start, start + batch_size) for start in range(0, len(x), batch_size)
        ):
            overlaps[batch] = np.bitwise_count(
                bitsets[x[batch]] & bitsets[y[batch]]
            ).sum(axis=1)
        return overlaps

    def _suffixes(
        self, x: np.ndarray, y: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        first_suffix_ngram = (
            np.minimum(self.last_of_prefix[x], self.last_of_prefix[y]) + 1
        )
        return [
            (self._place_of(docs, first_suffix_ngram), self.offsets[docs + 1])
            for docs in (x, y)
        ]

    def _place_of(self, docs: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.entries, docs * len(self.uses) + ngrams)


def _min_reachable_ids(n_nodes: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    labels = np.arange(n_nodes)
    while (labels[x] != labels[y]).any():
        np.minimum.at(labels, x, labels[y])
        np.minimum.at(labels, y, labels[x])
        labels = labels[labels]
    return labels
