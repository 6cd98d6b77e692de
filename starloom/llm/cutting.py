"""Remove word spans from texts and record their original offsets."""

from __future__ import annotations

import numpy as np

from starloom.llm.arrays import sizes_to_offsets
from starloom.llm.words import Words

RemovalResult = tuple[str | None, list[tuple[int, int]]]


def remove_word_spans(
    words: Words, positions: np.ndarray, sizes: np.ndarray
) -> list[RemovalResult]:
    """Remove possibly overlapping word spans and return each cleaned text with its removed spans.

    Returned spans are code point offsets into the original. Unchanged texts are returned as None.
    """
    # Pad each text by one position so that spans from adjacent texts do not merge.
    bounds = sizes_to_offsets(words.counts + 1)
    starts = positions + words.owner_at(positions)
    opened, closed = (
        np.bincount(pos, minlength=bounds[-1]) for pos in (starts, starts + sizes)
    )
    spans = np.flatnonzero(
        np.diff(np.cumsum(opened - closed) > 0, prepend=False)
    ).reshape(-1, 2)

    results: list[RemovalResult] = [(None, [])] * len(words.counts)
    span_offsets = np.searchsorted(spans[:, 0], bounds)
    for i in np.flatnonzero(np.diff(span_offsets)).tolist():
        results[i] = _remove_spans(
            words, i, spans[span_offsets[i] : span_offsets[i + 1]] - i
        )
    return results


def _remove_spans(words: Words, text_idx: int, word_spans: np.ndarray) -> RemovalResult:
    data = words.original
    byte_pos = words.offsets[text_idx]
    text_end = words.offsets[text_idx + 1] - 1
    segments, removed_spans, char_pos = [], [], 0
    for first, stop in word_spans.tolist():
        is_prefix = first == words.bounds[text_idx]
        is_suffix = stop == words.bounds[text_idx + 1]
        start = byte_pos if is_prefix else words.ends[first - 1]
        end = text_end if is_suffix else words.starts[stop]
        if not (is_prefix or is_suffix):
            # Keep one separator between the surrounding words, preferring more line breaks.
            inner_start = words.starts[first]
            inner_end = words.ends[stop - 1]
            if data.count(b"\n", inner_end, end) > data.count(
                b"\n", start, inner_start
            ):
                end = inner_end
            else:
                start = inner_start
        segments.append(data[byte_pos:start].decode())
        char_start = char_pos + len(segments[-1])
        byte_pos = end
        char_pos = char_start + len(data[start:end].decode())
        removed_spans.append((char_start, char_pos))
    return "".join(segments) + data[byte_pos:text_end].decode(), removed_spans
