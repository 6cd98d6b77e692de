"""Detect benchmark contamination in documents, including approximate and partial matches.

An item of m words may differ by up to k word edits. If it is split into k + 1 pieces, at least one
is unchanged (the pigeonhole principle), so exact piece lookups find every occurrence. Candidates
are then verified with Myers' bit-parallel edit distance ("A fast bit-vector algorithm for
approximate string matching", 1999). Every fixed-length word n-gram ("part") of a longer item is
matched the same way. Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import HashIndex, concat_ranges, window_hashes
from starloom.llm.batches import unique_column_name, id_column, map_texts, text_column
from starloom.llm.words import Words, split_normalized_words
from starloom.scratch import materialize

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, edits: int, item_words: int, last_word: long>>"
)
_BYTES_PER_ITEM = 32


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items. Case, punctuation and whitespace are always ignored.

    `error_rate` is the fraction of an item's words that may be substituted, inserted or deleted.
    Items with fewer than `min_words` words, including null items, are skipped because they would
    match by chance. To bound task memory, the benchmark is processed in blocks of about
    `block_bytes`, with one scan of the documents per block.

    An item also matches if any `part_words` consecutive words of it match at the same `error_rate`.
    """

    error_rate: float = 0.2
    min_words: int = 5
    block_bytes: int = 8 << 20
    part_words: int = 13

    def __post_init__(self):
        if not 0 <= self.error_rate < 1 or self.min_words < 1:
            raise ValueError(
                "error_rate must be from 0 to below 1, and min_words at least 1"
            )
        if self.part_words < 1:
            raise ValueError("part_words must be at least 1")

    def budget(self, num_words: int) -> int:
        """Return the maximum edit distance for an item or part of `num_words` words."""
        return int(round(num_words * self.error_rate, 9))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document row and benchmark item (`item_id`, `text`) found in it.

    Output columns are `doc_id`, `item_id`, `edits` (the minimum edit distance), `item_words` and
    `last_word` (the zero-based word index where the first best match ends). Null and empty texts
    never match. Null or duplicate IDs are passed through. If either input is empty, so is the result.

    For partial matches, the whole item is aligned around the parts and missing words count as edits.
    """
    match_dfs = [
        materialize(
            docs.select(id_column(), F.inline(map_texts(index.search, _MATCHES_SCHEMA)))
        )
        for index in _iter_block_indexes(benchmark, config)
    ]
    return reduce(DataFrame.union, match_dfs)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    matches: str = "matches",
) -> DataFrame:
    """Annotate every row of `docs` with an array of its `find_contamination` matches.

    Adds or replaces the column named by `matches`. Rows are matched independently, regardless of ID.
    """
    for block_id, index in enumerate(_iter_block_indexes(benchmark, config)):
        matches_expr = map_texts(index.search, _MATCHES_SCHEMA)
        if block_id:
            docs = materialize(docs)
            matches_expr = F.concat(matches, matches_expr)
        docs = docs.withColumn(matches, matches_expr)
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs` with no `find_contamination` matches, preserving all columns."""
    matches_col = unique_column_name(docs, "_matches")
    marked_docs = mark_contamination(docs, benchmark, config, matches_col)
    return marked_docs.filter(F.size(matches_col) == 0).drop(matches_col)


def _iter_block_indexes(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[PieceIndex]:
    items = benchmark.select(F.col("item_id").cast("long"), text_column()).distinct()
    (total_bytes,) = items.agg(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()
    num_blocks = math.ceil((total_bytes or 1) / config.block_bytes)
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        yield PieceIndex(block.collect(), config)


class PieceIndex:
    """Inverted index of the pieces in one block of items, keyed by word count and hash."""

    def __init__(self, items: Sequence[tuple[int, str]], config: MatchConfig):
        words = split_normalized_words(
            pa.array([text for _, text in items], pa.string())
        )
        self._ids = [item_id for item_id, _ in items]
        self._hashes = words.hashes()
        self._bounds = words.bounds
        self._sizes = words.counts.tolist()
        self._budgets = [config.budget(size) for size in self._sizes]

        pieces = defaultdict(list)
        for item, (size, max_edits) in enumerate(zip(self._sizes, self._budgets)):
            if size >= config.min_words:
                for start, end in pairwise(
                    size * n // (max_edits + 1) for n in range(max_edits + 2)
                ):
                    pieces[end - start].append((item, start))
        self._pieces = {
            width: self._indexed(width, np.array(entries))
            for width, entries in pieces.items()
        }

        # Part pieces have a fixed width and start at every word, so overlapping parts share them.
        self._part_words = config.part_words
        self._part_budget = config.budget(config.part_words)
        width = self._part_words // (self._part_budget + 1)
        self._part_offsets = range(0, width * (self._part_budget + 1), width)
        long_items = np.flatnonzero(
            words.counts >= max(self._part_words + 1, config.min_words)
        )
        counts = words.counts[long_items] - width + 1
        postings = np.column_stack(
            (
                np.repeat(long_items, counts),
                concat_ranges(np.zeros_like(counts), counts),
            )
        )
        self._part_pieces = {width: self._indexed(width, postings)}

    def _indexed(
        self, width: int, postings: np.ndarray
    ) -> tuple[HashIndex, np.ndarray, np.ndarray]:
        """Build a hash index over (item, start) postings.

        Returns the index, the sorted piece hashes, and the postings in the same order.
        """
        keys = window_hashes(self._hashes, width)[
            self._bounds[postings[:, 0]] + postings[:, 1]
        ]
        order = np.argsort(keys)
        return HashIndex(keys), keys[order], postings[order].astype(np.int32)

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's matches as (item_id, edits, item_words, last_word) tuples."""
        words = split_normalized_words(texts)
        hashes = words.hashes()
        hashes_by_row = np.split(hashes, words.bounds[1:-1])
        # Candidate start positions implied by piece hits, keyed by (row, item).
        alignments = defaultdict(set)
        partial_matches = set()
        for row, pos, item, start in _find_exact_hits(self._pieces, words, hashes):
            alignments[row, item].add(pos - start)
        for row, pos, item, start in _find_exact_hits(self._part_pieces, words, hashes):
            if (row, item) in partial_matches or self._has_part(
                hashes_by_row[row], pos, item, start
            ):
                partial_matches.add((row, item))
                alignments[row, item].add(pos - start)

        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (row, item), candidates in sorted(alignments.items()):
            max_edits = (
                self._sizes[item]
                if (row, item) in partial_matches
                else self._budgets[item]
            )
            edits, last_word = self._closest(
                item, hashes_by_row[row], candidates, max_edits
            )
            if edits <= max_edits:
                matches[row].append(
                    (self._ids[item], edits, self._sizes[item], last_word)
                )
        return matches

    def _has_part(
        self, text: np.ndarray, text_pos: int, item: int, piece_start: int
    ) -> bool:
        """Check whether the piece at `piece_start`, found at `text_pos`, extends to a part match."""
        pattern = self._hashes[self._bounds[item] : self._bounds[item + 1]]
        size = self._part_words
        max_edits = self._part_budget
        for offset in self._part_offsets:
            start = piece_start - offset
            alignment = text_pos - offset
            if 0 <= start <= len(pattern) - size:
                window = text[
                    max(alignment - max_edits, 0) : alignment + size + max_edits
                ]
                edits, _ = myers_search(
                    pattern[start : start + size].tolist(), window.tolist()
                )
                if edits <= max_edits:
                    return True
        return False

    def _closest(
        self, item: int, text: np.ndarray, alignments: set[int], max_edits: int
    ) -> tuple[int, int]:
        """Return (edits, last_word) for the best match near the candidate alignments.

        Overlapping search windows are merged so that no word is scanned twice.
        """
        pattern = self._hashes[self._bounds[item] : self._bounds[item + 1]].tolist()
        windows: list[list[int]] = []
        for alignment in sorted(alignments):
            start, end = (
                max(alignment - max_edits, 0),
                alignment + len(pattern) + max_edits,
            )
            if windows and start <= windows[-1][1]:
                windows[-1][1] = end
            else:
                windows.append([start, end])
        results = (
            (*myers_search(pattern, text[lo:hi].tolist()), lo) for lo, hi in windows
        )
        return min((edits, start + last_word) for edits, last_word, start in results)


def _find_exact_hits(
    pieces: dict, words: Words, hashes: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    """Yield every exact piece match as (text row, offset in text, item index, offset in item)."""
    for width, (index, keys, postings) in pieces.items():
        ngram_hashes = window_hashes(hashes, width)
        hits, _ = index.find(ngram_hashes)
        rows = words.owner_at(hits)
        left, right = (
            keys.searchsorted(ngram_hashes[hits], side) for side in ("left", "right")
        )
        hit_records = np.column_stack((rows, hits - words.bounds[rows], left, right))
        for row, pos, lo, hi in hit_records.tolist():
            for item, start in postings[lo:hi].tolist():
                yield row, pos, item, start


def myers_search(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end index of the first best substring match of `pattern`."""
    symbol_masks: dict = defaultdict(int)
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_plus = full_mask
    vert_minus = 0
    distance = len(pattern)
    best = (distance, -1)
    for end, symbol in enumerate(text):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_plus) + vert_plus) ^ vert_plus)
            | match_mask
            | vert_minus
        )
        horiz_plus = vert_minus | (full_mask & ~(diag_zero | vert_plus))
        horiz_minus = vert_plus & diag_zero
        distance += bool(horiz_plus & high_bit) - bool(horiz_minus & high_bit)
        if distance < best[0]:
            best = (distance, end)
        vert_plus = full_mask & ((horiz_minus << 1) | ~(diag_zero | (horiz_plus << 1)))
        vert_minus = full_mask & diag_zero & (horiz_plus << 1)
    return best
