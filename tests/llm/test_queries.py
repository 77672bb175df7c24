"""Test the queries on the sample corpus against Python and SQL reference implementations."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.brute_force import (
    top_k_candidates,
    validate_and_group_sequences,
    find_linked_documents,
)
from tests.support import assert_same_rows, run_sql
from tillstone.llm import queries
from tillstone.llm.tokenizing import TOKEN_DTYPE, resolve_tokenizer_path


@pytest.fixture(scope="module")
def sample(folders):
    return folders["sf0.01"]


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table.column(0).to_pylist(), table[column].to_pylist())))


@pytest.fixture(scope="module")
def texts(sample):
    return read_column_by_id(sample, "documents", "text")


def reference_token_ids(
    tokenizer_name: str, texts: dict[int, str], *end_ids: int
) -> dict[int, list[int]]:
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch_fast(list(texts.values()))
    return {
        doc_id: [*encoding.ids, *end_ids] for doc_id, encoding in zip(texts, encodings)
    }


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, TOKEN_DTYPE))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_predicts_quality_of_held_out_documents(spark, sample, texts):
    rows = queries.quality_scores(spark, sample).collect()
    labels = read_column_by_id(sample, "labels", "quality")
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in texts
    }
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.97


def test_bpe_round_trip_digests(spark, sample, texts):
    assert sorted(queries.bpe_round_trip(spark, sample).collect()) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in reference_token_ids("byte_bpe_50k.json", texts).items()
    ]


def test_warc_round_trip(spark, sample):
    assert sorted(queries.warc_round_trip(spark, sample).collect()) == [
        (
            page_id,
            len(html.encode()),
            base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
            "response",
            None,
        )
        for page_id, html in read_column_by_id(sample, "pages", "html").items()
    ]


def test_packing_preserves_all_tokens_with_under_two_percent_padding(
    spark, sample, texts
):
    pieces = queries.packed_pieces(spark, sample).collect()
    ids_by_doc = reference_token_ids("word_bpe_49k.json", texts, 2)
    assert sorted(piece[:5] for piece in pieces) == [
        (
            doc_id,
            start,
            len(ids[start : start + 4096]),
            checksum(ids[start : start + 4096]),
            len(ids),
        )
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 4096)
    ]
    assert sum(map(len, ids_by_doc.values())) > 0.98 * 4096 * len(
        validate_and_group_sequences(pieces, 4096)
    )


def test_token_file_round_trip(spark, sample, texts):
    ids = reference_token_ids("word_bpe_49k.json", texts, 1).values()
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert sorted(queries.token_file_round_trip(spark, sample).collect()) == list(
        expected
    )


def test_license_scan_has_no_false_positives_or_negatives(spark, sample, texts):
    keywords = {
        "Apache": "apache",
        "CC-BY-NC": "by-nc",
        "GPL": "gnu",
        "MIT": "mit license",
        "proprietary": "rights",
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.license_scan(spark, sample).collect()
    } == {
        doc_id: [
            family
            for family, keyword in keywords.items()
            if f" {keyword}" in text.lower()
        ]
        for doc_id, text in texts.items()
    }


def test_pseudonymization_replaces_pii_and_preserves_other_text(spark, sample, texts):
    credentials_pattern = r"(?<=password=)\w+|AKIA\w{16}|[0-9a-fA-F]{40}"
    pii_pattern = re.compile(
        credentials_pattern + r"|\S+@\S+|\d{16}|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}"
    )
    with pytest.warns(UserWarning, match="anyone can undo"):
        rows = queries.pseudonymized_documents(spark, sample).collect()
    assert len(rows) == len(texts)
    for doc_id, text, pii_types in rows:
        pii_values = pii_pattern.findall(texts[doc_id])
        assert len(pii_types) == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert pii_pattern.sub("", text) == pii_pattern.sub("", texts[doc_id])


def test_jaccard_components(spark, folders):
    expected = find_linked_documents(
        read_column_by_id(folders["sf0.001"], "documents", "text"), 4, "0.85"
    )
    assert (
        sorted(queries.jaccard_components(spark, folders["sf0.001"]).collect())
        == expected
    )


def test_nearest_vectors(spark, sample):
    embeddings = read_column_by_id(sample, "embeddings", "embedding")
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in embeddings.items()
    ]
    result_df = queries.nearest_vectors(spark, sample)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(result_df.collect()) == top_k_candidates(
        [row for row in vectors if row[0] % 50 == 0], vectors, 5
    )


@pytest.mark.parametrize("query", [queries.jaccard_components, queries.nearest_vectors])
def test_query_matches_reference_sql(spark, sample, query):
    actual = query(spark, sample).toArrow()
    expected = run_sql(sample, f"SELECT * FROM {query.__name__}")
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
