from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    create_documents_df,
    words,
)
from tillstone.llm.byte_network import FILTER_WIDTH, ByteNetwork, chunk_texts
from tillstone.llm.quality import fit_quality_model, filter_by_quality, score_quality

LABEL_SCHEMA = "doc_id long, quality int"


def generate_document_text(doc_id: int) -> str:
    """Generate synthetic prose for even IDs and one of two kinds of low-quality text for odd IDs."""
    tokens = words(doc_id, 30 + doc_id % 200)
    return [
        " ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens),
        " | ".join(tokens),
    ][doc_id % 4]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [generate_document_text(doc_id) for doc_id in range(300)])


@pytest.fixture(scope="module")
def network(spark, docs):
    return fit_quality_model(
        docs,
        spark.createDataFrame([(n, 1 - n % 2) for n in range(200)], LABEL_SCHEMA),
        steps=80,
    )


def test_classifies_held_out_documents(docs, network):
    filtered_df = filter_by_quality(docs.where("doc_id >= 200"), network, 0.7)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(200, 300, 2)
    )


def test_start_and_end_of_long_text_are_weighted_equally(spark, network):
    good = generate_text(1, 3000)
    junk = generate_document_text(1) * 300
    rows = sorted(
        score_quality(
            documents(spark, [good, good + junk, junk + good]), network
        ).collect()
    )
    assert rows[0].score > 0.7 > rows[1].score
    assert rows[1].score == pytest.approx(rows[2].score, abs=0.02)


@pytest.mark.parametrize("length", [5, 255, 256, 257, 508, 509, 3000])
def test_chunks_cover_every_filter_window(length):
    text = np.random.default_rng(length).bytes(length)
    chunks, counts = chunk_texts(pa.array([b"before", text, b"after"]))
    text_chunks = [chunk.tobytes() for chunk in chunks[1:-1]]
    assert counts.tolist() == [1, len(text_chunks), 1]
    assert all(
        any(text[i : i + FILTER_WIDTH] in chunk for chunk in text_chunks)
        for i in range(length - FILTER_WIDTH + 1)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in ByteNetwork.untrained(rng))
    )
    batch = chunk_texts(
        pa.array([generate_document_text(0), generate_document_text(101)])
    )
    labels = np.array([1, 0])

    def compute_loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(abs(1 - labels - perturbed.probabilities(*batch))).mean()

    for name, grad in network.gradients(*batch, labels)._asdict().items():
        delta = rng.normal(0, 1e-7, grad.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((grad * delta).sum(), rel=1e-3)


def test_scores_edge_case_rows_and_preserves_columns(spark, network):
    df = add_conflicting_columns(
        create_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (4, "a")]
        ),
        "score",
    )
    scores = [row.score for row in score_quality(df, network).collect()]
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == pytest.approx(scores[1])
    assert filter_by_quality(df, network, 0).collect() == df.collect()
    assert filter_by_quality(df.limit(0), network, 0).collect() == []


def test_model_is_unaffected_by_invalid_labels_and_partitioning(spark, docs):
    valid_labels = [(n, 1 - n % 2) for n in range(40)]
    invalid_labels = [
        (None, 1),
        (50, None),
        (51, 0),
        (51, 1),
        (9999, 0),
        valid_labels[0],
    ]
    expected = fit_quality_model(
        docs,
        spark.createDataFrame(valid_labels, LABEL_SCHEMA),
        max_examples=20,
        steps=3,
    )
    repartitioned_df = add_conflicting_columns(
        docs.union(docs).repartition(3), "label", "chunks"
    )
    actual = fit_quality_model(
        repartitioned_df,
        spark.createDataFrame(invalid_labels + valid_labels, LABEL_SCHEMA),
        max_examples=20,
        steps=3,
    )
    assert all(
        (expected_weights == actual_weights).all()
        for expected_weights, actual_weights in zip(expected, actual)
    )


def test_scores_are_one_half_without_labels(spark, docs):
    network = fit_quality_model(docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert {row.score for row in score_quality(docs, network).collect()} == {0.5}
