"""Tokenize Arrow batches with the `tokenizers` library, encoding each distinct word only once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import cache, reduce
from string import punctuation

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from tillstone.llm.batches import (
    flatten,
    kept_while_used,
    mix64,
    lengths_to_offsets,
    unflatten,
)
from tillstone.llm.files import read_bytes

# The binary format of serialized token ids.
TOKEN_DTYPE = np.dtype("<u4")

# Letters up to the end of the Cyrillic block that remain letters after normalization or lowercasing.
_LETTERS = "".join(
    letter for letter in map(chr, range(0x500)) if letter.lower().isalpha()
)

# Bit flags for the conditions under which a byte starts a word.
_AFTER_NO_SPACE, _AFTER_LETTER = 1, 2


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


class BatchTokenizer:
    """Tokenizes word by word, producing the same ids as encoding each full text without adding special tokens.

    Texts are split where whitespace follows non-whitespace and where punctuation follows a letter. The tokenizer must
    not merge across these boundaries or add a prefix space. Most byte-level and word-level BPE tokenizers qualify.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = _build_char_translation_table(tokenizer)
        letters = "".join(map(chr, self._spelling)).strip()
        self._is_plain = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._cut_before = np.zeros(256, np.uint8)
        self._cut_before[list(b" \t\r\n")] = _AFTER_NO_SPACE
        self._cut_before[
            [ord(char) for char in punctuation if char not in added_token_chars + "'"]
        ] = _AFTER_LETTER
        self._ids_of = _WordCache(self._tokenize, self.vocabulary_size).ids_of

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts as a flat array of token ids and per-text offsets, appending `end_id` to each if given."""
        words, first_word_idx = self._split(texts)
        ids, word_offsets = flatten(
            self._ids_of(words.dictionary).take(words.indices), TOKEN_DTYPE
        )
        offsets = word_offsets[first_word_idx]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the occurrences of each token id in the texts."""
        words, _ = self._split(texts)
        ids, offsets = flatten(self._ids_of(words.dictionary), TOKEN_DTYPE)
        weights = np.repeat(np.bincount(words.indices.to_numpy()), np.diff(offsets))
        return np.bincount(ids, weights, self.vocabulary_size).astype(np.int64)

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded words and the per-text word offsets, ending with the total word count."""
        content, offsets = flatten(texts)
        required_flags = np.frombuffer(
            content[2:].tobytes().translate(self._cut_before), np.uint8
        )
        candidates = np.flatnonzero(required_flags > 0)
        context_flags = _build_byte_pair_conditions()[
            content[candidates].astype(np.uint16) << 8 | content[candidates + 1]
        ]
        is_word_start = np.zeros(len(content) + 1, bool)
        is_word_start[candidates + 2] = required_flags[candidates] & context_flags
        is_word_start[offsets] = True
        boundaries = np.flatnonzero(is_word_start)
        return unflatten(content, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def _tokenize(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._is_plain(text):
            return array(
                "I",
                [
                    token.id
                    for token in self._model.tokenize(text.translate(self._spelling))
                ],
            ).tobytes()
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


class _WordCache:
    """A direct-mapped cache of token ids for short words. A hash collision evicts the existing entry.

    Uses 72 MB if the vocabulary has fewer than 65,536 ids, and 108 MB otherwise.
    """

    _SLOTS, _KEY_BYTES, _IDS = 1_500_000, 24, 12

    def __init__(
        self, tokenize: Callable[[bytes], bytes], vocabulary_size: int
    ) -> None:
        self._tokenize = tokenize
        self._no_id = vocabulary_size
        id_dtype = np.min_scalar_type(self._no_id)
        self._entries = np.zeros(
            self._SLOTS,
            [("key", np.uint64, self._KEY_BYTES // 8), ("ids", id_dtype, self._IDS)],
        )

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, tokenizing on a cache miss."""
        keys, word_lengths = _to_fixed_width(words, np.uint8, self._KEY_BYTES, 0)
        keys[:, -1] = np.minimum(word_lengths, self._KEY_BYTES) + 1
        keys = keys.view(np.uint64)
        slots = (
            reduce(lambda acc, part: mix64(acc + part), keys.T, 0) % self._SLOTS
        ).astype(np.intp)
        entries = self._entries.take(slots)
        misses = np.flatnonzero((entries["key"] != keys).any(axis=1))
        computed_ids = pa.array(
            map(self._tokenize, words.take(misses).to_numpy(zero_copy_only=False)),
            pa.binary(),
        )

        entries["key"] = keys
        entries["ids"][misses], id_counts = _to_fixed_width(
            computed_ids, TOKEN_DTYPE, self._IDS, self._no_id
        )
        cacheable = misses[
            (word_lengths[misses] < self._KEY_BYTES) & (id_counts <= self._IDS)
        ]
        self._entries[slots[cacheable]] = entries[cacheable]

        is_id = entries["ids"] != self._no_id
        cached_ids = unflatten(
            entries["ids"][is_id].astype(TOKEN_DTYPE),
            lengths_to_offsets(is_id.sum(axis=1)),
        )
        source_idx = np.arange(len(words))
        source_idx[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids, computed_ids]).take(source_idx)


def _to_fixed_width(
    values: pa.Array, dtype: np.typing.DTypeLike, width: int, fill_value: int
) -> tuple[np.ndarray, ...]:
    """Pad or truncate byte strings to rows of `width` items, and return the rows and their original item counts."""
    items, offsets = flatten(values, dtype)
    rows = sliding_window_view(np.pad(items, (0, width)), width)[offsets[:-1]]
    rows[np.arange(width) >= np.diff(offsets)[:, None]] = fill_value
    return rows, np.diff(offsets)


@kept_while_used
def batch_tokenizer(path: str) -> BatchTokenizer:
    """Load a tokenizer from a JSON file. Each Python worker reuses it, along with its word cache, across tasks."""
    return BatchTokenizer(Tokenizer.from_buffer(read_bytes(path)))


def _build_char_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and each letter to its form after normalization and pre-tokenization.

    With this table, a run of letters can be passed directly to the model, at a quarter of the cost.
    """

    def pre_tokenize(text: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return " ".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    if any(
        token.content.strip().isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return {}
    space_marker = pre_tokenize(" a").removesuffix("a")
    matches = {
        letter: re.fullmatch(
            rf"{re.escape(space_marker)}a(\S+)a", pre_tokenize(f" a{letter}a")
        )
        for letter in _LETTERS
    }
    return {ord(" "): space_marker} | {
        ord(letter): match[1] for letter, match in matches.items() if match
    }


@cache
def _build_byte_pair_conditions() -> np.ndarray:
    """Map each byte pair to the condition flags guaranteed after it. U+3000 is the highest whitespace code point."""
    table = np.full((256, 256), _AFTER_NO_SPACE, np.uint8)
    spaces = filter(str.isspace, map(chr, range(0x3001)))
    for character in (*_LETTERS, *spaces):
        *leading_bytes, last_byte = character.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = (
            character.isalpha() * (_AFTER_NO_SPACE | _AFTER_LETTER)
        )
    return table.ravel()
