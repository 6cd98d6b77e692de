"""Vectorized tokenization of a batch of texts into a flat array of word hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    to_bytes_and_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    span_hashes,
    window_hashes,
)

_SPACE = ord(" ")


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)

# Matches a character from a script written without spaces, or a non-ASCII symbol or separator.
_UNICODE_SPLIT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pN\pM]"
)


class Words:
    """The word tokens of an array of non-null texts, with A-Z lowercased.

    Word j is `data[starts[j]:ends[j]]`. Text i has the words `bounds[i]:bounds[i + 1]` and begins
    at byte `offsets[i]` of `data`, which is `original` after translation.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes = WHITESPACE_TRANSLATION
    ):
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        self.original, self.offsets = to_bytes_and_offsets(padded)
        self.data = self.original.translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the text index of every word."""
        return offsets_to_segment_ids(self.bounds)

    def owner_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the text index of each of the given words."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of `width` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of the n-gram of `width` words at each of `window_starts`."""
        return window_hashes(self.hashes(), width)[self.window_starts(width)]


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts in any script, normalizing case and Unicode form and dropping punctuation.

    In scripts written without spaces, each character is treated as a word.
    """
    normalized = [unicodedata.normalize("NFKC", text) for text in texts.to_pylist()]
    lowercased = pc.utf8_lower(pa.array(normalized, pa.string()))
    return Words(
        pc.replace_substring_regex(lowercased, _UNICODE_SPLIT_PATTERN, r" \1 "),
        PUNCTUATION_TRANSLATION,
    )
