from __future__ import annotations

import base64
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    add_conflicting_columns,
    create_documents_df,
)
from tillstone.llm.byte_bpe import SPLIT_PATTERN, decode, encode
from tillstone.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="module")
def ranks():
    return resolve_tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def other_library(ranks):
    lines = map(bytes.split, Path(ranks).read_bytes().splitlines())
    rank_by_token = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=rank_by_token, special_tokens={}
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, other_library):
    characters = [
        chr(code_point) for code_point in (*range(0x3100), *range(0xE000, 0x20000, 7))
    ]
    texts = [*EDGE_CASE_TEXTS, " ".join(f"a{c}'s {c}{c}1" for c in characters)]
    rows = decode(
        encode(documents(spark, texts), ranks), ranks, keep=["doc_id", "token_ids"]
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == other_library.encode_ordinary(text)
        assert (row.decoded_bytes, row.decoded_text) == (text.encode(), text)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_offsets_match_hugging_face_tokenizer(spark, vocabulary):
    texts = ["Plain words,  spaced.", "", "naïve 日本語 👩\u200d👧 end"]
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    for row in encode(
        documents(spark, texts), resolve_tokenizer_path(vocabulary)
    ).collect():
        expected = reference_tokenizer.encode(texts[row.doc_id])
        assert (row.token_ids, list(zip(row.token_starts, row.token_ends))) == (
            expected.ids,
            expected.offsets,
        )


def test_decode_preserves_bytes_of_truncated_utf8_character(
    spark, ranks, other_library
):
    token_ids = other_library.encode_ordinary("a語")
    input_rows = [(0, token_ids[:-1]), (1, None), (2, [token_ids[0], None, -5, 10**6])]
    rows = sorted(
        decode(
            spark.createDataFrame(input_rows, "doc_id long, token_ids array<int>"),
            ranks,
        ).collect()
    )
    assert rows[0].decoded_bytes == other_library.decode_bytes(token_ids[:-1])
    assert [row.decoded_text for row in rows] == ["a\ufffd", "", "a\ufffd\ufffd\ufffd"]


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(
    spark, ranks
):
    docs = add_conflicting_columns(
        create_documents_df(spark, [(None, "a"), (1, "a"), (1, "a")]), "token_ids", "c0"
    )
    rows = encode(docs, ranks, keep=docs.columns).collect()
    assert [(row.doc_id, row.token_ids, row.c0, row["odd.name"]) for row in rows] == [
        (doc_id, [64], "mine", "mine") for doc_id in (None, 1, 1)
    ]
    assert decode(encode(docs.limit(0), ranks), ranks).collect() == []
