"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starloom.llm.arrays import to_bytes_and_offsets
from starloom.llm.batches import arrow_schema, id_column, slice_batches, text_column

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")

# Config of tokenizers that discard whitespace and end each word at its last letter.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SLICE_BYTES = 4 << 20
_WORD_CACHE_SIZE = 700_000
_ENCODE_BATCH_SIZE = 200


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into pieces of at most `max_tokens`.

    Returns one row per piece: `doc_id`, the zero-based `piece` index, its `start` token offset in
    the document, its `length`, and its `ids` as little-endian unsigned 32-bit integers. Null or
    empty text produces only `eos_id`. All rows are processed, even with a null or duplicate id.
    `tokenizer_file` is a JSON file for the `tokenizers` library and is read only on the driver.
    """
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    eos_bytes = _ids_to_bytes([eos_id])
    max_piece_bytes = max_tokens * _TOKEN_ID_DTYPE.itemsize
    schema = arrow_schema(_PIECES_SCHEMA)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            pieces = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids += eos_bytes
                for index, offset in enumerate(range(0, len(ids), max_piece_bytes)):
                    piece_ids = ids[offset : offset + max_piece_bytes]
                    length = len(piece_ids) // _TOKEN_ID_DTYPE.itemsize
                    pieces.append(
                        (doc_id, index, index * max_tokens, length, piece_ids)
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=schema)

    return docs.select(id_column(), text_column()).mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )


class Encoder:
    """Tokenizer wrapper that returns the same token ids as bytes, without adding special tokens.

    If the tokenizer config guarantees that words are encoded independently, each distinct word
    is encoded once and cached, which is several times faster than encoding the full text.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = _encodes_words_independently(config)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        if self._by_word:
            vocab = config["model"]["vocab"]
            suffix = config["model"]["end_of_word_suffix"]
            self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
            self._ends_word[
                [idx for token, idx in vocab.items() if token.endswith(suffix)]
            ] = True

    def encode(self, texts: pa.Array) -> list[bytes]:
        data, offsets = to_bytes_and_offsets(texts)
        if not self._by_word:
            return _encode_in_batches(self._each, texts)
        encoded = self._word_by_word(_split_after_letters(data, offsets))
        for token in (token for token in self._added if token.encode() in data):
            for row in np.flatnonzero(pc.match_substring(texts, token)):
                (encoded[row],) = self._each([texts[row].as_py()])
        return encoded

    def _word_by_word(self, words: pa.ListArray) -> list[bytes]:
        # Frequent words tend to appear first, so keep the earliest entries in the cache.
        num_cached = min(len(self._words), _WORD_CACHE_SIZE)
        dict_array = pa.concat_arrays(
            [self._words[:num_cached], words.flatten()]
        ).dictionary_encode()
        self._words = dict_array.dictionary
        self._ids = pa.concat_arrays(
            [self._ids[:num_cached], self._learn(self._words[num_cached:])]
        )
        ids = pa.ListArray.from_arrays(
            words.offsets, self._ids.take(dict_array.indices[num_cached:])
        )
        return pc.binary_join(ids, b"").to_pylist()

    def _learn(self, words: pa.Array) -> pa.Array:
        is_alpha = np.asarray(pc.utf8_is_alpha(words))
        ids = np.empty(len(words), object)
        ids[is_alpha] = np.array(
            _encode_in_batches(self._together, words.filter(is_alpha)), object
        )
        ids[~is_alpha] = np.array(
            _encode_in_batches(self._each, words.filter(~is_alpha)), object
        )
        return pa.array(ids, pa.binary())

    def _each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [_ids_to_bytes(encoding.ids) for encoding in encodings]

    def _together(self, words: list[str]) -> list[bytes]:
        """Encode alphabetic words in one call and split the result at end-of-word tokens."""
        (ids,) = self._each([" ".join(words)])
        ends = np.flatnonzero(self._ends_word[np.frombuffer(ids, _TOKEN_ID_DTYPE)]) + 1
        if len(ends) != len(words):
            return self._each(words)
        return [
            ids[a:b]
            for a, b in pairwise([0, *(ends * _TOKEN_ID_DTYPE.itemsize).tolist()])
        ]


def _encodes_words_independently(config: dict) -> bool:
    return bool(
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and config["model"].get("end_of_word_suffix")
        and not (
            config["truncation"] or config["padding"] or config["model"].get("dropout")
        )
        and not any(token["normalized"] for token in config["added_tokens"])
    )


def _split_after_letters(data: bytes, offsets: np.ndarray) -> pa.ListArray:
    """Split texts on whitespace and wherever an ASCII symbol or digit follows an ASCII letter.

    Also lowercases A-Z, unless the next character could be a combining mark (U+0300 or above).
    """
    codes = np.frombuffer(data, np.uint8).copy()
    is_letter = (codes | 0x20) - ord("a") < 26
    codes[:-1] |= (is_letter[:-1] & (codes[1:] < 0xCC)).view(np.uint8) << 5
    is_symbol_or_digit = (codes > 0x20) & (codes < 0x7F) & ~is_letter
    splits = np.flatnonzero(is_letter[:-1] & is_symbol_or_digit[1:]) + 1
    spaced = np.insert(codes, splits, 0x20)
    new_offsets = offsets + np.searchsorted(splits, offsets)
    buffers = map(pa.py_buffer, (new_offsets.astype(np.int32), spaced))
    return pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(len(new_offsets) - 1, *buffers)
    )


def _encode_in_batches(
    encode: Callable[[list[str]], list[bytes]], texts: pa.Array
) -> list[bytes]:
    batches = batched(texts.to_pylist(), _ENCODE_BATCH_SIZE)
    return [ids for batch in batches for ids in encode(list(batch))]


def _ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, _TOKEN_ID_DTYPE).tobytes()
