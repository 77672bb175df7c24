"""Order MinHash (Marcais et al., 2019): text fingerprints that are locality-sensitive for edit distance.

Standard MinHash treats a text as a set, so it ignores repeated and reordered passages. Here each occurrence of a k-mer
is numbered, which makes repeats distinct elements. Each fingerprint slot ranks all elements by its own random
permutation, selects the first few, and hashes them in text order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, length, lit, sequence, substring

from tillstone.llm.batches import map_values, mix64, to_utf8_bytes
from tillstone.llm.expressions import let

_DIGITS_PER_SLOT = 4
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """A sketch of `slots` hashes, each computed from `tuple_size` k-mers of `kmer_bytes` bytes."""

    kmer_bytes: int = 8
    tuple_size: int = 2
    slots: int = 64

    def __post_init__(self) -> None:
        if (
            not 1 <= self.tuple_size < self.kmer_bytes <= 8
            or self.slots.bit_count() != 1
        ):
            raise ValueError(
                "needs 1 <= tuple_size < kmer_bytes <= 8, and a power of two as slots"
            )

    def of(self, text: bytes) -> str:
        elements, positions = self._numbered_kmers(text)
        min_indices = self._first_in_each_slot(elements)
        ordered_indices = np.take_along_axis(
            min_indices, positions[min_indices].argsort(axis=1), axis=1
        )
        hashes = np.zeros(self.slots, np.uint64)
        for column in elements[ordered_indices].T:
            hashes = mix64(hashes + column)
        return hashes.astype(">u2").tobytes().hex()

    def _numbered_kmers(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and position of each (k-mer, occurrence number) pair. The text is padded at both ends."""
        num_kmers = len(text) + self.kmer_bytes - 1
        padded = b"\xff" * (self.kmer_bytes - 1) + text + b"\xff" * 7
        kmers = np.ndarray(num_kmers, "<u8", padded, strides=(1,)) << 8 * (
            8 - self.kmer_bytes
        )
        indices = np.arange(num_kmers, dtype=np.uint64)
        packed_keys = mix64(kmers) << 32 | indices
        packed_keys.sort()
        kmers = packed_keys & ~_LOW_32_BITS_MASK
        run_starts = indices.copy()
        run_starts[1:] *= kmers[1:] != kmers[:-1]
        return (
            mix64(kmers | indices - np.maximum.accumulate(run_starts)),
            packed_keys & _LOW_32_BITS_MASK,
        )

    def _first_in_each_slot(self, elements: np.ndarray) -> np.ndarray:
        """Return the indices of the minimal elements, one row per slot.

        Each element probes all slots in its own order, one per time step, and a slot ranks elements by arrival time
        (based on Ertl, 2017). Only the earliest arrivals are computed, which avoids a hash per element and slot.
        """
        time_cutoff = self.slots * (2 * self.tuple_size + 6) / len(elements)
        while True:
            candidates = np.flatnonzero(
                elements <= min(int(time_cutoff * 2**64), 2**64 - 1)
            )
            candidates = candidates[elements[candidates].argsort()]
            seeds = elements[candidates].astype(np.uint32)
            steps = np.arange(min(int(time_cutoff) + 1, self.slots), dtype=np.uint32)[
                :, None
            ]
            probed_slots = (
                ((seeds + steps * (seeds >> 16 | 1)) & (self.slots - 1))
                .astype(np.uint16)
                .ravel()
            )
            probe_counts = np.bincount(probed_slots, minlength=self.slots)
            if probe_counts.min() >= self.tuple_size:
                first_probes = (probe_counts.cumsum() - probe_counts)[
                    :, None
                ] + np.arange(self.tuple_size)
                return candidates[
                    probed_slots.argsort(kind="stable")[first_probes] % len(candidates)
                ]
            time_cutoff *= 2


def fingerprint(
    docs: DataFrame,
    text_column: str = "text",
    name: str = "fingerprint",
    keep: Sequence[str] = ("doc_id",),
    sketch: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return the `keep` columns and the hexadecimal fingerprint of the full text as column `name`.

    Returns one row per input row, without a shuffle. Equal texts have equal fingerprints; null is treated as empty.
    """

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([sketch.of(text) for text in texts.to_pylist()], pa.string())]

    return map_values(
        docs, to_utf8_bytes(text_column), compute_fingerprints, f"{name} string", keep
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots: 1 for equal texts, near 0 for unrelated ones, null for null input."""

    def compute_match_ratio(pair: Column) -> Column:
        def slot_matches(start: Column) -> Column:
            return substring(pair[0], start, _DIGITS_PER_SLOT) == substring(
                pair[1], start, _DIGITS_PER_SLOT
            )

        slot_starts = sequence(lit(1), length(pair[0]), lit(_DIGITS_PER_SLOT))
        match_count = aggregate(
            slot_starts,
            lit(0),
            lambda acc, start: acc + slot_matches(start).cast("int"),
        )
        return match_count * _DIGITS_PER_SLOT / length(pair[0])

    return let(array(left.cast("binary"), right.cast("binary")), compute_match_ratio)
