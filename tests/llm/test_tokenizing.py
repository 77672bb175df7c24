from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tillstone.llm.tokenizing import BatchTokenizer, resolve_tokenizer_path

TEXT_FRAGMENTS = [*"ab Z\n\t\r.,!'|<>1é×Σİß日\u0301\u00a0\u2003\x85\x1f\x00"]
TEXT_FRAGMENTS += ["'s", "'ll", "  ", "<|endoftext|>", "longish" * 4]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    reference = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return reference, BatchTokenizer(reference)


def assert_same_ids(tokenizer_pair, texts):
    reference, batch_tokenizer = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch_fast(texts, add_special_tokens=False)
    ]
    column = pa.array(texts, pa.string())
    ids, offsets = batch_tokenizer.encode(column)
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected
    assert (
        batch_tokenizer.count(column)
        == np.bincount(ids, minlength=batch_tokenizer.vocabulary_size)
    ).all()


def test_edge_case_texts_match_reference_with_cold_and_warm_cache(both):
    for _ in range(2):
        assert_same_ids(
            both,
            [text or "" for text in EDGE_CASE_TEXTS[:-1]] + [generate_text(1, 3000)],
        )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
    )
)
def test_word_splitting_preserves_token_ids(both, texts):
    assert_same_ids(both, texts)


def test_token_ids_match_reference_for_european_characters(both):
    assert_same_ids(
        both, [f"{c}{c} a{c}, {c}a{c} \n{c}" for c in map(chr, range(0x520))]
    )


@pytest.mark.parametrize("largest_id", [254, 255, 65_534, 65_535, 200_000])
def test_max_token_id_is_cached_without_truncation(largest_id):
    reference = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": largest_id}, [("a", "b")]))
    reference.pre_tokenizer = pre_tokenizers.Whitespace()
    batch_tokenizer = BatchTokenizer(reference)
    for _ in range(2):
        assert batch_tokenizer.encode(pa.array(["ab ba"]))[0].tolist() == [
            largest_id,
            1,
            0,
        ]


def test_appends_end_id_to_every_text(both):
    ids, offsets = both[1].encode(pa.array(["", "a", ""]), end_id=7)
    assert offsets.tolist() == [0, 1, 3, 4]
    assert ids[offsets[1:] - 1].tolist() == [7, 7, 7]
