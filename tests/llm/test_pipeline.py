from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from tillstone.llm.queries import PSEUDONYM_SECRET_CONF
from tillstone.llm.tokenizing import TOKEN_DTYPE, resolve_tokenizer_path
from tillstone.sources.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# The email address is synthetic. Documents with ids of 60 and above are low quality.
EMAIL_ADDRESS = "jo.doe@example.com"
TEXTS = {
    **{doc_id: generate_text(doc_id, 150) for doc_id in range(50)},
    50: generate_text(0, 150),
    51: generate_text(1, 148),
    52: f"{generate_text(52, 150)} {EMAIL_ADDRESS}",
    **{
        doc_id: generate_text(doc_id, 150).upper().replace(" ", "!! ")
        for doc_id in range(60, 90)
    },
}


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set(PSEUDONYM_SECRET_CONF, "made up for the test")
    return session


@pytest.fixture(scope="module")
def folder(session, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, text, "en", None, len(text)) for doc_id, text in TEXTS.items()]
    session.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = session.createDataFrame(
        [(doc_id, int(doc_id < 60)) for doc_id in TEXTS], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_pipeline_filters_deduplicates_pseudonymizes_and_packs(session, folder):
    pieces = corpus_pipeline.run(session, folder).collect()
    token_ids = {
        piece.doc_id: np.frombuffer(piece.token_ids, TOKEN_DTYPE).tolist()
        for piece in pieces
    }
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    assert sorted(piece.doc_id for piece in pieces) == [*range(50), 52]
    assert [
        doc_id
        for doc_id in token_ids
        if token_ids[doc_id] != [*tokenizer.encode(TEXTS[doc_id]).ids, 2]
    ] == [52]


@pytest.mark.parametrize("is_empty", [False, True])
def test_stages_handle_edge_cases_and_preserve_schema_until_packing(
    session, folder, is_empty
):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS[:-1], 100)
    ]
    rows += [rows[5], (None, "no id", None, None, None)]
    docs = add_conflicting_columns(
        session.createDataFrame([] if is_empty else rows, DOCUMENT_SCHEMA),
        "score",
        "pii_kinds",
    )
    *intermediate_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in intermediate_stages:
        output_df = materialize(stage(session, docs.coalesce(2), folder))
        assert output_df.dtypes == docs.dtypes
    doc_counts = Counter(
        piece.doc_id
        for piece in pack_stage(session, output_df, folder).collect()
        if piece.start == 0
    )
    assert doc_counts == Counter(row.doc_id for row in docs.collect())
