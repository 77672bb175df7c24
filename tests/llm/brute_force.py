"""Brute-force reference implementations of the corpus operators, and helpers to validate their output."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations


def find_linked_documents(
    texts: dict[int, str | None], length: int, threshold: str
) -> list[tuple[int, int, int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(tokens[i : i + length])
            for i in range(max(len(tokens) - length + 1, bool(tokens)))
        }
    min_similarity, link_counts, component_ids = (
        Fraction(threshold),
        Counter(),
        {doc_id: doc_id for doc_id in shingles},
    )
    for x, y in combinations(shingles, 2):
        overlap = len(shingles[x] & shingles[y])
        if overlap and overlap >= min_similarity * (
            len(shingles[x]) + len(shingles[y]) - overlap
        ):
            link_counts.update([x, y])
            min_id, max_id = sorted((component_ids[x], component_ids[y]))
            if min_id != max_id:
                component_ids = {
                    doc_id: min_id if cid == max_id else cid
                    for doc_id, cid in component_ids.items()
                }
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], link_counts[doc_id])
        for doc_id in shingles
    )


def top_k_candidates(queries, candidates, k):
    results = []
    for query_id, query in dict(sorted(queries, reverse=True)).items():
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in candidates
            if n != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence in offset order, asserting that they are contiguous and fit within `capacity`."""
    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        by_sequence[piece.sequence_id].append(piece)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for sequence_pieces in by_sequence.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert (
            offsets == [piece.offset for piece in sequence_pieces]
            and total_length <= capacity
        )
    return by_sequence
