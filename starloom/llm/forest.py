"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree derives its labels from a different signature offset and is stored as rows sorted by
label. A region is an LSH bucket of documents that share a prefix of the minimum depth. Within a
region, candidates are the neighbours with the longest common prefix, and the required depth grows
with the region's density.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import to_bytes_and_offsets
from starloom.llm.shingles import VALUE_BYTES
from starloom.operators.joins import lookup


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters and candidate pair generation.

    Two sets with Jaccard similarity s share no region with probability
    (1 - s ** min_depth) ** trees. With the defaults, that is 3e-6 at s = 0.8 and 2e-8 at s = 0.85.
    A prefix is extended, up to `max_depth`, until at most `leaf_size` documents share it.
    """

    trees: int = 24
    min_depth: int = 4
    max_depth: int = 16
    leaf_size: int = 3

    @property
    def signature_length(self) -> int:
        return max(self.trees * self.min_depth, self.max_depth)

    def shared_regions(self, signatures: DataFrame) -> DataFrame:
        """Return the non-singleton `regions` of each `doc_id` as (tree, region, members) structs."""
        keys = (F.xxhash64(F.lit(tree), self._root(tree)) for tree in range(self.trees))
        doc_regions = signatures.select(
            "doc_id", F.posexplode(F.array(*keys)).alias("tree", "region")
        )
        shared = (
            doc_regions.groupBy("region")
            .agg(F.count("*").alias("members"))
            .filter("members > 1")
        )
        regions = F.collect_list(F.struct("tree", "region", "members")).alias("regions")
        return (
            lookup(doc_regions, shared, ["region"], "inner")
            .groupBy("doc_id")
            .agg(regions)
        )

    def neighbours(self, docs: DataFrame) -> DataFrame:
        """Return candidate pairs (`low` < `high`) with the first `tree` that produced each.

        `docs` has `doc_id`, `signature` and `regions`. Rows are range-partitioned, so a skewed
        region is spread over many tasks. Each document is paired with fewer than `leaf_size`
        successors per tree. Neighbours are not paired across batch boundaries.
        """
        start = F.col("tree") * (self.min_depth * VALUE_BYTES) + 1
        label = F.substring(
            F.concat("signature", "signature"), start, self.max_depth * VALUE_BYTES
        )
        entries = docs.select("doc_id", "signature", F.inline("regions"))
        entries = entries.select("doc_id", "tree", "region", label.alias("label"))
        sorted_entries = entries.repartitionByRange("region", "label", "doc_id")
        sorted_entries = sorted_entries.sortWithinPartitions(
            "region", "label", "doc_id"
        )
        depths = (self.min_depth, self.max_depth)
        leaf_size = self.leaf_size

        def generate_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _generate_candidate_pairs(batch, *depths, leaf_size)

        pairs = sorted_entries.mapInArrow(
            generate_pairs, "low long, high long, tree int"
        )
        return pairs.groupBy("low", "high").agg(F.min("tree").alias("tree"))

    def _root(self, tree: int) -> Column:
        prefix_bytes = self.min_depth * VALUE_BYTES
        return F.substring("signature", tree * prefix_bytes + 1, prefix_bytes)


def _generate_candidate_pairs(
    batch: pa.RecordBatch, min_depth: int, max_depth: int, leaf_size: int
) -> Iterator[pa.RecordBatch]:
    """Pair each row with the next row in its region and with all later rows in its leaf."""
    ids, trees, regions = (
        batch[name].to_numpy() for name in ("doc_id", "tree", "region")
    )
    data, _ = to_bytes_and_offsets(batch["label"])
    labels = np.frombuffer(data, f"<u{VALUE_BYTES}").reshape(-1, max_depth)
    matches_next = (labels[1:] == labels[:-1]) & (regions[1:] == regions[:-1])[:, None]
    adjacent_lcp = np.logical_and.accumulate(matches_next, axis=1).sum(axis=1)

    # A row's leaf is one level deeper than its longest common prefix (LCP) with `leaf_size` others.
    window_lcp = sliding_window_view(np.pad(adjacent_lcp, leaf_size), leaf_size).min(
        axis=1
    )
    leaf_depth = np.maximum(
        sliding_window_view(window_lcp, leaf_size + 1).max(axis=1) + 1, min_depth
    )

    for distance in range(1, min(leaf_size, len(ids))):
        pair_lcp = sliding_window_view(adjacent_lcp, distance).min(axis=1)
        rows = np.flatnonzero(
            pair_lcp >= (min_depth if distance == 1 else leaf_depth[:-distance])
        )
        low, high = np.sort([ids[rows], ids[rows + distance]], axis=0)
        yield pa.record_batch({"low": low, "high": high, "tree": trees[rows]})
