from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
    create_documents_df,
    words,
)
from tillstone.llm.fingerprints import OrderMinHash, fingerprint, fingerprint_similarity

HIGH_PRECISION_MINHASH = OrderMinHash(slots=4096)


def estimated_similarity(left: str, right: str) -> float:
    slots = [
        np.frombuffer(
            bytes.fromhex(HIGH_PRECISION_MINHASH.of(text.encode())), np.uint16
        )
        for text in (left, right)
    ]
    return (slots[0] == slots[1]).mean()


def exact_similarity(left: str, right: str) -> float:
    """Return the probability that two random 8-mers from the texts' union appear in both texts in the same order.

    Repeated 8-mers are distinguished by their occurrence number.
    """

    def get_kmer_positions(text):
        padded = "\0" * 7 + text + "\0" * 7
        occurrences = Counter()
        positions = {}
        for start in range(len(text) + 7):
            occurrences[kmer := padded[start : start + 8]] += 1
            positions[kmer, occurrences[kmer]] = start
        return positions

    left_positions = get_kmer_positions(left)
    right_positions = get_kmer_positions(right)
    order = np.array(
        [
            right_positions[element]
            for element in left_positions
            if element in right_positions
        ]
    )
    union_size = len(left_positions | right_positions)
    return np.triu(order[:, None] < order).sum() / (union_size * (union_size - 1) / 2)


@pytest.mark.parametrize(
    "other",
    [
        generate_text(1, 100) + generate_text(2, 100),
        generate_text(2, 100) + generate_text(1, 100),
        generate_text(1, 100) + generate_text(3, 100),
        (generate_text(1, 100) + generate_text(2, 100)) * 2,
        generate_text(4, 200),
    ],
    ids=["same", "halves swapped", "half replaced", "repeated", "unrelated"],
)
def test_estimated_similarity_approximates_exact_similarity(other):
    text = generate_text(1, 100) + generate_text(2, 100)
    assert estimated_similarity(text, other) == pytest.approx(
        exact_similarity(text, other), abs=0.03
    )


def test_similarity_decreases_with_more_edits_to_long_text():
    original = words(1, 20_000)
    edited = [
        " ".join(w if i % interval else "edit" for i, w in enumerate(original))
        for interval in (200, 30, 8, 3)
    ]
    scores = [estimated_similarity(" ".join(original), text) for text in edited]
    assert scores == sorted(set(scores), reverse=True)


def test_edge_case_fingerprints_are_equal_only_for_equal_texts(spark):
    docs = add_conflicting_columns(
        create_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (4, "a")]
        ),
        "fingerprint",
    )
    rows = fingerprint(docs, keep=docs.columns).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    distinct_texts = {text or "" for text in EDGE_CASE_TEXTS}
    assert len({(row.text or "", row.fingerprint) for row in rows}) == len(
        distinct_texts
    )
    assert len({row.fingerprint for row in rows}) == len(distinct_texts)
    assert fingerprint(docs.limit(0)).collect() == []


def test_similarity_is_fraction_of_matching_slots(spark):
    pairs = [
        *(("aaaabbbb", other) for other in ("aaaabbbb", "aaaabbbc", "bbbbaaaa", None)),
        (None, "aaaa"),
    ]
    rows = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(fingerprint_similarity(col("a"), col("b")))
        .collect()
    )
    assert [similarity for (similarity,) in rows] == [1, 0.5, 0, None, None]
