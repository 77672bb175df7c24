"""Byte-level BPE: encode text to token ids with offsets, and decode ids back to text."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tillstone.functions.text import quote_name
from tillstone.llm.batches import (
    to_list_array,
    flatten,
    kept_while_used,
    map_values,
    lengths_to_offsets,
    unflatten,
    to_utf8_bytes,
)
from tillstone.llm.files import read_bytes
from tillstone.llm.tokenizing import BatchTokenizer

# Pre-tokenization pattern used with rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "token_ids array<int>, token_starts array<int>, token_ends array<int>"
_DECODED_SCHEMA = "decoded_bytes binary"


def encode(
    docs: DataFrame,
    vocabulary_path: str,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each full text, returning the `keep` columns, `token_ids`, `token_starts` and `token_ends`.

    The vocabulary is a `.tiktoken` rank file or the JSON of a byte-level tokenizer, at a path that executors can read.
    Spans are zero-based, end-exclusive code point offsets; tokens that share a character each span all of it. Special
    token strings are encoded as plain text. Returns one row per input row, with empty arrays for null or empty text.
    """
    return map_values(
        docs,
        to_utf8_bytes(text_column),
        partial(_encode_batch, vocabulary_path),
        _ENCODED_SCHEMA,
        keep,
    )


def decode(
    df: DataFrame,
    vocabulary_path: str,
    ids_column: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode arrays of token ids, returning the `keep` columns, `decoded_bytes` and `decoded_text`.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. If an array starts
    or ends mid-character, the bytes stay exact and the text contains U+FFFD. A null or unknown id decodes to U+FFFD,
    and a null array to an empty string.
    """
    token_ids = coalesce(col(quote_name(ids_column)), array())
    decoded_df = map_values(
        df, token_ids, partial(_decode_batch, vocabulary_path), _DECODED_SCHEMA, keep
    )
    return decoded_df.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def round_trip(
    docs: DataFrame,
    vocabulary_path: str,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `encode` columns plus `decoded_bytes` in one pass. Separate steps would need two Python workers."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids, *spans = _encode_batch(vocabulary_path, texts)
        return [ids, *spans, *_decode_batch(vocabulary_path, ids)]

    return map_values(
        docs,
        to_utf8_bytes(text_column),
        encode_and_decode,
        f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
        keep,
    )


def _encode_batch(vocabulary_path: str, texts: pa.Array) -> list[pa.Array]:
    ids, offsets = _load_encoder(vocabulary_path).encode(texts)
    tokens = _load_token_table(vocabulary_path)
    char_offsets = lengths_to_offsets(tokens.characters_begun[ids])
    text_starts = np.repeat(char_offsets[offsets[:-1]], np.diff(offsets))
    starts = char_offsets[:-1] - text_starts - tokens.starts_mid_character[ids]
    ends = char_offsets[1:] - text_starts
    return [
        to_list_array(items.astype(np.int32), offsets) for items in (ids, starts, ends)
    ]


def _decode_batch(vocabulary_path: str, lists: pa.ListArray) -> list[pa.Array]:
    token_bytes = _load_token_table(vocabulary_path).contents
    ids = lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(token_bytes) - 1
    decoded_bytes, offsets = flatten(
        token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    return [
        unflatten(
            decoded_bytes, offsets[lengths_to_offsets(lists.value_lengths().to_numpy())]
        )
    ]


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    invisible = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        byte: chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    }


def load_tokenizer(path: str) -> Tokenizer:
    """Load a Hugging Face tokenizer from a JSON or rank file. Rank files order merges by the merged token's rank."""
    if path.endswith(".json"):
        tokenizer = Tokenizer.from_buffer(read_bytes(path))
        tokenizer.encode_special_tokens = True
        return tokenizer
    byte_encoder = bytes_to_unicode()
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_encoder): int(rank)
        for token, _, rank in (
            line.rpartition(b" ") for line in read_bytes(path).splitlines() if line
        )
    }
    candidate_pairs = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right)
        for left, right in candidate_pairs
        if left in ranks and right in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


class _TokenTable(NamedTuple):
    """Token metadata indexed by id. An extra final entry is the fallback for unknown ids."""

    contents: pa.Array
    characters_begun: np.ndarray
    starts_mid_character: np.ndarray


@kept_while_used
def _load_token_table(path: str) -> _TokenTable:
    byte_decoder = {
        ord(character): byte for byte, character in bytes_to_unicode().items()
    }
    vocab = {
        i: token.translate(byte_decoder).encode("latin-1")
        for token, i in load_tokenizer(path).get_vocab().items()
    }
    token_bytes = [vocab.get(i, "\ufffd".encode()) for i in range(max(vocab) + 2)]
    continuation_bytes = bytes(range(0x80, 0xC0))
    return _TokenTable(
        pa.array(token_bytes, pa.large_binary()),
        np.array(
            [len(token.translate(None, continuation_bytes)) for token in token_bytes],
            np.int32,
        ),
        np.array([token != token.lstrip(continuation_bytes) for token in token_bytes]),
    )


@kept_while_used
def _load_encoder(path: str) -> BatchTokenizer:
    return BatchTokenizer(load_tokenizer(path))
