"""Corpus-wide deduplication of lines and passages.

Texts are split into units, which are normalised and hashed. The first occurrence of each digest is
kept and later ones are removed. Lines or paragraphs are one kind of unit. They miss a passage
pasted into the middle of a line, so every window of `passage_words` words is also a unit. A short
line can recur by chance, so it is deduplicated only if its document frequency is high enough.

There is one passage per word, which is too many to shuffle. Each passage therefore selects a
content-defined anchor (Schleimer et al., "Winnowing", 2003), and consecutive passages that share
an anchor are shuffled as a single anchor run. Identical passages have the same anchor, so passages
are compared individually only when an anchor is "mixed", i.e. occurs in runs that differ. The
result is exactly the same as comparing all passages.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import mix64, run_start_mask
from starloom.llm.batches import (
    unique_column_name,
    id_column,
    map_slices,
    iter_slice_ranges,
    text_column,
)
from starloom.llm.cutting import remove_word_spans
from starloom.llm.text_units import (
    UnitArrays,
    lines,
    extract_passages,
    find_anchor_runs,
)
from starloom.llm.words import Words
from starloom.operators.joins import lookup

# Document sort key. `variant` is a hash that distinguishes rows with the same id.
_ORDER_COLUMNS = ["rank", "doc_id", "variant"]
_UNITS_SCHEMA = "rank long, doc_id long, variant long, place int, size int, digest long, later boolean"
_ANCHOR_RUNS_SCHEMA = f"{_UNITS_SCHEMA}, anchor long, mixed boolean, needed int"
_REMOVAL_SCHEMA = "struct<text: string, spans: array<struct<start: long, end: long>>>"
_REMOVAL_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_SLICE_BYTES = 4 << 20
_LINE_BREAKS = {"line": 1, "paragraph": 2}


@dataclass(frozen=True)
class Units:
    """Deduplication unit settings. Words split on ASCII whitespace; case and spacing are ignored.

    `kind` is "line", or "paragraph" for text between blank lines. Those with at least `min_words`
    words are always deduplicated. A shorter one is deduplicated as boilerplate once its length
    times the number of additional documents containing it reaches `min_words`. By default that
    requires 3 documents in total for 10 words, 5 for 5 words and 21 for a single word; rarer
    duplicates are treated as coincidental and kept. `passage_words=None` disables passage matching.
    """

    kind: str = "line"
    min_words: int = 20
    passage_words: int | None = 50

    def __post_init__(self):
        if self.kind not in _LINE_BREAKS:
            raise ValueError(f"kind must be one of {list(_LINE_BREAKS)}")

    def documents_needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum document frequency required to deduplicate a line of each size."""
        return np.where(
            sizes >= self.min_words, 1, 1 + (self.min_words + sizes - 1) // sizes
        )


def remove_duplicate_spans(
    docs: DataFrame,
    units: Units = Units(),
    rank: Column | None = None,
    spans: str = "removed_spans",
) -> DataFrame:
    """Return all rows of `docs` with duplicate units removed from `text`, keeping the first.

    Occurrences are ordered by integer `rank` (ascending, nulls last), then `doc_id`, then position
    in the text. The `spans` column is added or replaced with the `start` and exclusive `end` of
    each removed span, in code points of the original text. Whitespace around a removed span is
    kept on the side with more line breaks. Rows with null or empty text or a null id are ignored
    and returned unchanged. Rows with the same id, text and rank count as one document and get the
    same result; other ties on id and rank are broken by a hash. Empty input returns no rows.
    """
    rank_expr = (
        F.lit(0) if rank is None else F.coalesce(rank.cast("long"), F.lit(2**63 - 1))
    )
    temp_col = unique_column_name(docs, "_found")
    variant_col = unique_column_name(docs, "_variant")
    join_keys = [
        unique_column_name(docs, "_found_id"),
        unique_column_name(docs, "_found_variant"),
    ]
    docs = docs.withColumn(variant_col, F.xxhash64("text", rank_expr))
    order_cols = [
        rank_expr.cast("long").alias("rank"),
        id_column(),
        F.col(variant_col).alias("variant"),
    ]
    columns = [*order_cols, text_column()]

    def join_findings(units_df: DataFrame) -> DataFrame:
        findings = F.collect_set(F.struct("place", "size", "later"))
        by_doc = (
            units_df.groupBy("doc_id", "variant")
            .agg(findings)
            .toDF(*join_keys, temp_col)
        )
        return lookup(
            docs,
            by_doc,
            F.expr(f"doc_id = {join_keys[0]} AND {variant_col} = {join_keys[1]}"),
        )

    extract_units = partial(_extract_lines_and_anchor_runs, units=units)
    units_df = _map_in_order(docs.select(*columns), extract_units, _ANCHOR_RUNS_SCHEMA)
    units_df = _mark_duplicates(_mark_mixed_anchors(units_df), "anchor", "digest")
    units_df = _unmark_rare_duplicates(units_df, "anchor", "digest").where(
        "later OR mixed"
    )
    if units.passage_words:
        texts = join_findings(units_df).select(
            *columns, F.col(temp_col).alias("findings")
        )
        expand_runs = partial(_expand_to_passages, width=units.passage_words)
        units_df = _mark_duplicates(
            _map_in_order(texts, expand_runs, _UNITS_SCHEMA), "digest"
        )

    # Marked nondeterministic only to stop a downstream filter from evaluating the UDF twice.
    remove_spans_udf = F.arrow_udf(
        _remove_flagged_spans, _REMOVAL_SCHEMA
    ).asNondeterministic()
    flagged_docs = join_findings(units_df.where("later"))
    deduped = flagged_docs.withColumn(
        temp_col, remove_spans_udf(text_column(), temp_col)
    )
    updates = {
        "text": F.coalesce(deduped[temp_col]["text"], "text"),
        spans: deduped[temp_col]["spans"],
    }
    return deduped.withColumns(updates).drop(temp_col, variant_col, *join_keys)


def _map_in_order(
    texts: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map slices in document order, so task retries see the same slices and salt the same rows."""
    return map_slices(
        texts.sortWithinPartitions(*_ORDER_COLUMNS), func, schema, _SLICE_BYTES
    )


def _mark_mixed_anchors(anchor_runs: DataFrame) -> DataFrame:
    """Set `mixed` across all slices for anchors that occur in runs with different digests."""
    window = Window.partitionBy("anchor")
    digests_differ = F.min("digest").over(window) != F.max("digest").over(window)
    return anchor_runs.withColumn("mixed", F.max("mixed").over(window) | digests_differ)


def _mark_duplicates(units: DataFrame, *key_cols: str) -> DataFrame:
    """Set `later` across all slices for units whose key has an earlier occurrence."""
    window = Window.partitionBy(*key_cols).orderBy(*_ORDER_COLUMNS, "place")
    return units.withColumn("later", F.col("later") | (F.rank().over(window) > 1))


def _unmark_rare_duplicates(units: DataFrame, *key_cols: str) -> DataFrame:
    """Clear `later` for units whose document frequency is below `needed`."""
    window = Window.partitionBy(*key_cols)
    ranked = units.withColumn(
        "holder", F.dense_rank().over(window.orderBy(*_ORDER_COLUMNS))
    )
    is_frequent = F.max("holder").over(window) >= F.min("needed").over(window)
    return ranked.withColumn("later", F.col("later") & is_frequent)


def _extract_lines_and_anchor_runs(rows: pa.RecordBatch, units: Units) -> dict:
    rows, words = _tokenize_distinct_docs(rows)
    hashes = words.hashes()
    extracted = lines(words, hashes, _LINE_BREAKS[units.kind])
    min_docs = units.documents_needed(extracted.sizes)
    # A line that meets its frequency threshold within this slice does not need the global count.
    min_docs[
        _document_frequencies(extracted.digests, words.owner_at(extracted.places))
        >= min_docs
    ] = 1
    if units.passage_words:
        extracted = extracted.followed_by(
            find_anchor_runs(words, hashes, units.passage_words)
        )
        min_docs = np.pad(
            min_docs, (0, len(extracted.sizes) - len(min_docs)), constant_values=1
        )
    is_duplicate = _duplicate_mask(extracted.digests)
    is_mixed = np.zeros(len(extracted.digests), bool)
    columns = _build_unit_rows(rows, words, extracted, is_duplicate & (min_docs == 1))
    # Only the first row per anchor keeps it and propagates the local `mixed` flag to other slices.
    is_mixed[~is_duplicate] = _duplicate_mask(
        extracted.anchors[~is_duplicate], keep=False
    )
    anchors = np.where(
        _duplicate_mask(extracted.anchors),
        columns["digest"],
        extracted.anchors.view(np.int64),
    )
    return columns | {"anchor": anchors, "mixed": is_mixed, "needed": min_docs}


def _expand_to_passages(rows: pa.RecordBatch, width: int) -> dict:
    """Expand mixed anchor runs into individual passages, passing known duplicates through."""
    rows, words = _tokenize_distinct_docs(rows)
    starts, sizes, is_duplicate = _locate_findings(words, rows["findings"])
    passages = extract_passages(
        words.hashes(), starts[~is_duplicate], sizes[~is_duplicate], width
    )
    duplicate_flags = np.concatenate(
        (_duplicate_mask(passages.digests), is_duplicate[is_duplicate])
    )
    duplicates = UnitArrays(
        starts[is_duplicate],
        sizes[is_duplicate],
        *np.zeros((2, is_duplicate.sum()), np.uint64),
    )
    return _build_unit_rows(
        rows, words, passages.followed_by(duplicates), duplicate_flags
    )


def _build_unit_rows(
    rows: pa.RecordBatch, words: Words, units: UnitArrays, is_duplicate: np.ndarray
) -> dict:
    """Build unit rows, salting the digests of known duplicates, which need no further comparison.

    This limits skew: even a hot digest gets at most one row per slice, except for copies of a
    short line that occurs in too few of the slice's documents to be confirmed as boilerplate.
    """
    doc_indices = words.owner_at(units.places)
    doc_columns = {name: rows[name].to_numpy()[doc_indices] for name in _ORDER_COLUMNS}
    salt = mix64(
        mix64(doc_columns["doc_id"]) + np.arange(len(doc_indices), dtype=np.uint64)
    )
    return doc_columns | {
        "place": units.places - words.bounds[doc_indices],
        "size": units.sizes,
        "digest": np.where(is_duplicate, salt, units.digests).view(np.int64),
        "later": is_duplicate,
    }


def _duplicate_mask(digests: np.ndarray, keep: str | bool = "first") -> np.ndarray:
    return pd.Series(digests).duplicated(keep).to_numpy()


def _document_frequencies(digests: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return the number of distinct documents containing each unit's digest."""
    return pd.Series(doc_indices).groupby(digests).transform("nunique").to_numpy()


def _tokenize_distinct_docs(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, Words]:
    """Return a slice's distinct documents with non-null ids, and their normalised words."""
    rows = rows.filter(rows["doc_id"].is_valid())
    rows = rows.filter(
        run_start_mask(*(rows[name].to_numpy() for name in _ORDER_COLUMNS))
    )
    return rows, Words(pc.utf8_lower(rows["text"]))


def _locate_findings(words: Words, findings: pa.Array) -> list[np.ndarray]:
    """Return the findings' start offsets in `words`, sizes and `later` flags, sorted by offset."""
    doc_indices = pc.list_parent_indices(findings).to_numpy()
    starts, sizes, is_duplicate = map(np.asarray, findings.flatten().flatten())
    starts = words.bounds[doc_indices] + starts
    order = np.argsort(starts)
    return [starts[order], sizes[order], is_duplicate[order]]


def _remove_flagged_spans(texts: pa.Array, findings: pa.Array) -> pa.Array:
    chunks = []
    for row_slice in iter_slice_ranges(texts):
        words = Words(texts[row_slice])
        starts, sizes, _ = _locate_findings(words, findings[row_slice])
        chunks.append(pa.array(remove_word_spans(words, starts, sizes), _REMOVAL_TYPE))
    return pa.concat_arrays(chunks)
