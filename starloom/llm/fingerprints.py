"""Merkle tree document fingerprints: compare roots to test equality and subtrees to locate edits.

Texts are split into sections, paragraphs and sentences, so edits can be located precisely even in
a single-paragraph text. Every character belongs to exactly one sentence. Trees are serialized to
binary values that can be stored and compared without the original text. The column expressions in
this module require no shuffle and treat null text as empty.
"""

from __future__ import annotations

import re
import struct
from collections import Counter
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.batches import map_texts, text_column

_ROOT, _SECTION, _PARAGRAPH, _SENTENCE = range(4)
# Nodes are serialized in pre-order as (digest, level, length in code points).
_DIGEST_BYTES = 16
_NODE_FORMAT = f"<{_DIGEST_BYTES}sBI"

_PARAGRAPH_PATTERN = re.compile(r"[^\n]*(?:\n\s*)?")
_SENTENCE_PATTERN = re.compile(r"[^.!?。！？]*[.!?。！？]*\s*")
# Sections end at blank lines and at content-defined boundaries, about once per this many paragraphs.
# This keeps subtrees small in long texts, and inserting a paragraph shifts no other boundary.
_PARAGRAPHS_PER_SECTION = 8

_COMPARISON_SCHEMA = "likeness: double, edits: array<struct<start: long, end: long>>"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_COMPARISON_TYPE = pa.struct({"likeness": pa.float64(), "edits": pa.list_(_SPAN_TYPE)})


def merkle_tree(text: Column | str = "text") -> Column:
    """Return the serialized Merkle tree of each text."""
    return map_texts(
        lambda texts: list(map(build_tree, texts.to_pylist())), "binary", text
    )


def root_digest(tree: Column | str) -> Column:
    """Return the root digest as lowercase hex. Texts are equal if and only if their digests are."""
    return F.lower(F.hex(F.substring(tree, 1, _DIGEST_BYTES)))


def compare_trees(before: Column | str, after: Column | str) -> Column:
    """Compare two trees and return a struct of `likeness` and `edits`, or null if either is null.

    `likeness` is the fraction of both texts' characters that belong to shared sentences: 1 for
    identical texts, 0 for unrelated ones. `edits` lists the code point spans of `after` that appear
    nowhere in `before`. Swap the arguments to get deletions.
    """

    def compare_batch(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        pairs = zip(old_trees.to_pylist(), new_trees.to_pylist())
        return pa.array(
            [old and new and compare(old, new) for old, new in pairs], _COMPARISON_TYPE
        )

    return F.arrow_udf(compare_batch, f"struct<{_COMPARISON_SCHEMA}>")(before, after)


def compare_versions(text: Column | str, *versions: Column | str) -> Column:
    """Return an array of (hex `root`, `likeness`, `edits`) for `text`, followed by each version.

    Equivalent to `compare_trees` between `text` and each version, but the trees stay task-local.
    """

    def compare_row(*texts: pa.Scalar) -> list[tuple]:
        trees = [build_tree(text.as_py()) for text in texts]
        return [
            (tree[:_DIGEST_BYTES].hex(), *compare(trees[0], tree)) for tree in trees
        ]

    def compare_batch(*columns: pa.Array) -> pa.Array:
        element_type = pa.struct([("root", pa.string()), *_COMPARISON_TYPE])
        return pa.array(list(map(compare_row, *columns)), pa.list_(element_type))

    return_type = f"array<struct<root: string, {_COMPARISON_SCHEMA}>>"
    return F.arrow_udf(compare_batch, return_type)(*map(text_column, (text, *versions)))


def build_tree(text: str) -> bytes:
    sections, paragraphs, section_size = [], [], 0
    for paragraph in filter(None, _PARAGRAPH_PATTERN.findall(text)):
        sentences = filter(None, _SENTENCE_PATTERN.findall(paragraph))
        leaves = [
            _encode_node(_SENTENCE, len(sentence), sentence.encode())
            for sentence in sentences
        ]
        paragraphs.append(_encode_branch(_PARAGRAPH, len(paragraph), leaves))
        section_size += len(paragraph)
        if (
            paragraph.count("\n") > 1
            or paragraphs[-1][0] % _PARAGRAPHS_PER_SECTION == 0
        ):
            sections.append(_encode_branch(_SECTION, section_size, paragraphs))
            paragraphs, section_size = [], 0
    if paragraphs:
        sections.append(_encode_branch(_SECTION, section_size, paragraphs))
    return _encode_branch(_ROOT, len(text), sections)


def compare(before: bytes, after: bytes) -> tuple[float, list[tuple[int, int]]]:
    if before[:_DIGEST_BYTES] == after[:_DIGEST_BYTES]:
        return 1.0, []
    old, new = (
        list(struct.iter_unpack(_NODE_FORMAT, tree)) for tree in (before, after)
    )
    old_counts = Counter(old)
    common = (old_counts & Counter(new)).items()
    shared_chars = sum(
        size * count for (_, level, size), count in common if level == _SENTENCE
    )
    return 2 * shared_chars / (old[0][-1] + new[0][-1]), _find_edit_spans(
        new, old_counts
    )


def _find_edit_spans(
    new_nodes: list[tuple], old_counts: Counter
) -> list[tuple[int, int]]:
    """Return merged spans of changed sentences, skipping subtrees that exist in the old tree."""
    edits: list[tuple[int, int]] = []
    offset, max_level = 0, _ROOT
    for node in new_nodes:
        _, level, size = node
        if level > max_level:
            continue
        if node in old_counts:
            offset, max_level = offset + size, level
        elif level < _SENTENCE:
            max_level = level + 1
        else:
            start = edits.pop()[0] if edits and edits[-1][1] == offset else offset
            offset += size
            edits.append((start, offset))
    return edits


def _encode_branch(level: int, size: int, children: list[bytes]) -> bytes:
    digests = b"".join([child[:_DIGEST_BYTES] for child in children])
    return _encode_node(level, size, digests) + b"".join(children)


def _encode_node(level: int, size: int, content: bytes) -> bytes:
    digest = blake2b(content, digest_size=_DIGEST_BYTES, node_depth=level).digest()
    return struct.pack(_NODE_FORMAT, digest, level, size)
