"""Detect license names and notices in text, even when reflowed, commented out or edited.

All templates are compiled into one word-level suffix automaton, which finds the longest match at
each word of a text. Sufficiently long matches that appear in the same order in the text and a
template are chained, and chains with enough template coverage are reported. No shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from starloom.llm.arrays import HashIndex, run_start_mask, window_hashes
from starloom.llm.batches import map_texts
from starloom.llm.license_texts import TEMPLATES, Template
from starloom.llm.suffix_automaton import SuffixAutomaton
from starloom.llm.words import PUNCTUATION_TRANSLATION, Words

_SCAN_SCHEMA = (
    "struct<n_words: long, findings: array<struct<start: long, end: long, template: int,"
    " template_start: int, template_end: int, matched: int, coverage: double, label: string>>>"
)


@dataclass(frozen=True)
class Chaining:
    """Thresholds for chaining matches into findings.

    A match must have at least `min_match` words or cover a whole template. Between matches, a
    chain may skip up to `max_gap` words in the text or template (e.g. a copyright holder's name).
    Templates shorter than `notice_words` words are license names and must match in full. The rest
    are notices and must reach `min_coverage`; where notices overlap, only the best is reported.
    """

    min_match: int = 4
    max_gap: int = 25
    min_coverage: float = 0.6
    notice_words: int = 10


class Span(NamedTuple):
    """Word range `start:end` of a text, with `matched` words from `template_start:template_end`."""

    start: int
    end: int
    template: int
    template_start: int
    template_end: int
    matched: int


def scan_licenses(
    text: Column | str = "text",
    templates: Sequence[Template] = TEMPLATES,
    chaining: Chaining = Chaining(),
) -> Column:
    """Scan `text` for licenses and return a struct of `n_words` and `findings`, sorted by start.

    Each finding has the `Span` fields, where `template` is an index into `templates`, plus that
    template's `coverage` and `label`. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Null or empty text has no words and no findings.
    """
    return map_texts(LicenseScanner(templates, chaining).scan, _SCAN_SCHEMA, text)


class LicenseScanner:
    def __init__(self, templates: Sequence[Template], chaining: Chaining):
        words = Words(
            pa.array([text for _, text in templates], pa.string()),
            PUNCTUATION_TRANSLATION,
        )
        if not words.counts.all():
            raise ValueError("Every template needs at least one word")
        self._chaining = chaining
        self._sizes = words.counts.tolist()
        self._labels = [label for label, _ in templates]
        self._shortest = min([chaining.min_match, *self._sizes])
        self._openings = HashIndex(words.windows(self._shortest))
        hashes = words.hashes().tolist()
        self._automaton = SuffixAutomaton(
            hashes[start:end] for start, end in pairwise(words.bounds)
        )

    def scan(self, texts: pa.Array) -> list[tuple]:
        words = Words(texts, PUNCTUATION_TRANSLATION)
        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
        for (text_idx, template_idx), matches in self._long_matches(words).items():
            template_size = self._sizes[template_idx]
            min_matched = (
                template_size * self._chaining.min_coverage
                if self._is_notice(template_idx)
                else template_size
            )
            chains = _chain_matches(
                sorted(matches), template_size, self._chaining.max_gap
            )
            spans_by_text[text_idx] += [
                chain for chain in chains if chain.matched >= min_matched
            ]
        return list(zip(words.counts.tolist(), map(self._findings, spans_by_text)))

    def _long_matches(self, words: Words) -> dict[tuple[int, int], list[Span]]:
        """Return matches that meet the minimum length, keyed by (text index, template index).

        The automaton skips segments in which no minimum-length match starts.
        """
        hashes = words.hashes()
        starts = words.window_starts(self._shortest)
        hits = starts[
            self._openings.find(window_hashes(hashes, self._shortest)[starts])[0]
        ]
        text_indices = words.owner_at(hits)
        run_bounds = [
            *np.flatnonzero(run_start_mask(hits - np.arange(len(hits)), text_indices)),
            len(hits),
        ]
        matches = defaultdict(list)
        for run_start, run_end in pairwise(run_bounds):
            text_idx = int(text_indices[run_start])
            segment = hashes[hits[run_start] : hits[run_end - 1] + self._shortest]
            segment_offset = int(hits[run_start] - words.bounds[text_idx])
            maximal_matches = self._automaton.maximal_matches(
                segment.tolist(), self._shortest
            )
            for (
                template_idx,
                segment_pos,
                template_pos,
            ), length in maximal_matches.items():
                if length >= min(self._chaining.min_match, self._sizes[template_idx]):
                    start = segment_offset + segment_pos
                    span = Span(
                        start,
                        start + length,
                        template_idx,
                        template_pos,
                        template_pos + length,
                        length,
                    )
                    matches[text_idx, template_idx].append(span)
        return matches

    def _findings(self, spans: list[Span]) -> list[tuple]:
        """Return all name matches and the best of any overlapping notices.

        Notices are ranked by matched minus unmatched template words.
        """
        name_spans = [span for span in spans if not self._is_notice(span.template)]
        notice_spans: list[Span] = []
        for span in sorted(set(spans).difference(name_spans)):
            if not notice_spans or notice_spans[-1].end <= span.start:
                notice_spans.append(span)
            else:
                notice_spans[-1] = max(notice_spans[-1], span, key=self._merit)
        return [
            (
                *span,
                span.matched / self._sizes[span.template],
                self._labels[span.template],
            )
            for span in sorted(name_spans + notice_spans)
        ]

    def _is_notice(self, template_idx: int) -> bool:
        return self._sizes[template_idx] >= self._chaining.notice_words

    def _merit(self, span: Span) -> int:
        return 2 * span.matched - self._sizes[span.template]


def _chain_matches(
    matches: list[Span], template_size: int, max_gap: int
) -> Iterator[Span]:
    """Yield the best chain per starting match, given one template's matches in text order."""
    best_ending_at: list[Span] = []
    for idx, match in enumerate(matches):
        best_chain = match
        for prev_idx in range(idx - 1, -1, -1):
            if matches[prev_idx].start + template_size + max_gap < match.start:
                break
            chain = best_ending_at[prev_idx]
            gaps = match.start - chain.end, match.template_start - chain.template_end
            added_words = match.matched + min(*gaps, 0)
            if (
                max(gaps) <= max_gap
                and added_words > 0
                and chain.matched + added_words > best_chain.matched
            ):
                end_fields = {"end": match.end, "template_end": match.template_end}
                best_chain = chain._replace(
                    matched=chain.matched + added_words, **end_fields
                )
        best_ending_at.append(best_chain)
    sorted_chains = sorted(
        best_ending_at, key=lambda chain: (chain.matched, -chain.end)
    )
    yield from {
        (chain.start, chain.template_start): chain for chain in sorted_chains
    }.values()
