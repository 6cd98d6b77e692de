"""Language identification using hyperdimensional computing.

Each letter maps to a random vector of +1 and -1. An n-gram is encoded by binding its letter vectors,
each rotated by its position. A text is the bundle (sum) of its distinct n-grams, and a language is
the bundle of its texts (Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016).
The model stores one vector per language, regardless of corpus or alphabet size.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import sizes_to_offsets, mix64, sorted_unique
from starloom.llm.batches import arrow_schema, map_texts, slice_batches, text_column

UNDETERMINED = "und"

# Each trigram is packed into one integer as three 21-bit code points.
_ORDER, _POINT_BITS = 3, 21
_SPACE = ord(" ")
_BUNDLES_SCHEMA = "lang string, bundle array<long>"
_VECTOR_BATCH_SIZE = 255


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in ascending order, each with a unit-norm prototype vector."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the predicted `lang` and its cosine similarity `score` in [0, 1].

        Returns `und` with a score of 0 if the text is null or has no letters, or if the model has
        no languages. Ties resolve to the first language in sort order.
        """
        return map_texts(self._nearest, "struct<lang: string, score: double>", text)

    def _nearest(self, texts: pa.Array) -> list[tuple[str, float]]:
        ngrams_by_text = _extract_trigrams(texts)
        vocabulary = sorted_unique(np.concatenate(ngrams_by_text))
        vectors = _bind(vocabulary, self.prototypes.shape[1])
        predictions = []
        for ngrams in ngrams_by_text:
            if not len(ngrams) or not self.languages:
                predictions.append((UNDETERMINED, 0.0))
                continue
            bundle = _bundle(vectors[np.searchsorted(vocabulary, ngrams)]).astype(float)
            scores = self.prototypes @ bundle / max(np.linalg.norm(bundle), 1)
            predictions.append(
                (self.languages[scores.argmax()], min(max(scores.max(), 0), 1))
            )
        return predictions


def train_language_profiles(
    examples: DataFrame, dimensions: int = 4096, max_languages: int = 2000
) -> LanguageProfiles:
    """Train one profile per `lang` by summing the vectors of its `text` examples.

    Rows with a null language or no letters are ignored, and rows are not deduplicated. The sums
    use integer arithmetic, so the model is independent of partitioning. `dimensions` must be a
    multiple of 64. Raises ValueError if there are more than `max_languages` languages.
    """
    schema = arrow_schema(_BUNDLES_SCHEMA)

    def bundle_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for rows in slice_batches([batch.sort_by("lang")]):
                languages, ngrams_by_text = np.array(
                    rows["lang"].to_pylist()
                ), _extract_trigrams(rows["text"])
                for lang in set(languages.tolist()):
                    ngrams = [
                        ngrams_by_text[row] for row in np.flatnonzero(languages == lang)
                    ]
                    sums[lang] = sums.get(lang, 0) + _bundle_ngrams(
                        np.concatenate(ngrams), dimensions
                    )
            yield pa.record_batch([list(sums), list(sums.values())], schema=schema)

    labelled = examples.filter(F.col("lang").isNotNull()).select("lang", text_column())
    partial_sums = labelled.mapInArrow(bundle_by_language, _BUNDLES_SCHEMA).select(
        "lang", F.posexplode("bundle")
    )
    totals = partial_sums.groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    bundle_expr = F.array_sort(F.collect_list(F.struct("pos", "total")))["total"]
    table = (
        totals.groupBy("lang")
        .agg(bundle_expr.alias("bundle"))
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(table) > max_languages:
        raise ValueError(f"The examples have more than {max_languages} languages")

    table = table.sort_by("lang")
    bundles = (
        table["bundle"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    norms = np.linalg.norm(bundles, axis=1)
    is_nonzero = norms > 0
    languages = table["lang"].filter(pa.array(is_nonzero, pa.bool_())).to_pylist()
    return LanguageProfiles(languages, bundles[is_nonzero] / norms[is_nonzero, None])


def _extract_trigrams(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's distinct lowercase trigrams, collapsing non-letter runs to one space."""
    padded_texts = [f" {text.lower()} " for text in texts.to_pylist()]
    bounds = sizes_to_offsets([len(text) for text in padded_texts])
    code_points = np.frombuffer(
        "".join(padded_texts).encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    char_counts = np.bincount(code_points)
    category_lookup = np.zeros(len(char_counts), np.uint8)
    for code_point in np.flatnonzero(char_counts).tolist():
        category_lookup[code_point] = ord(unicodedata.category(chr(code_point))[0])
    categories = category_lookup[code_points]
    has_letter = np.logical_or.reduceat(categories == ord("L"), bounds[:-1])
    # Treat combining marks as letters, since many scripts use them for vowels.
    is_letter = (categories == ord("L")) | (categories == ord("M"))

    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[bounds[:-1]] = True
    letters = np.where(is_letter, code_points, _SPACE)[keep_mask]
    bounds = sizes_to_offsets(np.add.reduceat(keep_mask, bounds[:-1]))
    ngrams = (
        (letters[:-2] << 2 * _POINT_BITS) | (letters[1:-1] << _POINT_BITS) | letters[2:]
    )
    ends = np.where(has_letter, bounds[1:] - (_ORDER - 1), bounds[:-1])
    return [sorted_unique(ngrams[start:end]) for start, end in zip(bounds, ends)]


def _bind(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each n-gram as a bit-packed vector. A set bit means -1, so XOR is multiplication."""
    width = dimensions // 64
    vectors = np.zeros((len(ngrams), width), np.uint64)
    for pos in range(_ORDER):
        code_points = (ngrams >> pos * _POINT_BITS) & ((1 << _POINT_BITS) - 1)
        letters, inverse = np.unique(code_points, return_inverse=True)
        letter_vectors = mix64(mix64(letters[:, None] * width + np.arange(width)))
        vectors ^= np.roll(letter_vectors, pos, axis=1)[inverse]
    return vectors.view(np.uint8)


def _bundle(vectors: np.ndarray) -> np.ndarray:
    """Sum bit-packed vectors.

    Uses eight one-byte counters per uint64, in batches of up to 255 vectors to avoid overflow.
    """
    negative_counts = np.zeros(8 * vectors.shape[1], np.int64)
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        bits = np.unpackbits(vectors[start : start + _VECTOR_BATCH_SIZE], axis=1)
        negative_counts += bits.view(np.uint64).sum(axis=0).view(np.uint8)
    return len(vectors) - 2 * negative_counts


def _bundle_ngrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Sum n-gram vectors weighted by frequency, computing one partial sum per bit of the counts."""
    ngrams, counts = np.unique(ngrams, return_counts=True)
    vectors = _bind(ngrams, dimensions)
    total = np.zeros(dimensions, np.int64)
    for bit in range(int(counts.max(initial=0)).bit_length()):
        total += _bundle(vectors[(counts >> bit) & 1 == 1]) << bit
    return total
