"""Generate the remaining candidate pairs in LSH forest regions that span multiple components.

Only members outside a region's largest component need to be compared with the rest. Both sides are
split into size-bounded blocks so that a skewed region is spread over many tasks. A task emits a
pair only if the upper bounds on its overlap meet the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import sizes_to_offsets
from starloom.operators.joins import lookup

# Tests whether two sets meet the similarity threshold, given their overlap and sum of sizes.
ThresholdPredicate = Callable

# Target shingles per block. Each member adds a fixed overhead to account for its other fields.
_BLOCK_SHINGLES = 2_000_000
_MEMBER_OVERHEAD = 256


def pairs_across_components(
    members: DataFrame, doc_details: DataFrame, reached: ThresholdPredicate
) -> DataFrame:
    """Return distinct candidate pairs (`low` < `high`) that share a region but not a component.

    Pairs whose overlap upper bound fails the `reached` predicate are pruned. `members` has
    `region`, `doc_id`, `component_id`, the shingle set `size`, and the number of shingles
    `shareable` within the region. `doc_details` has each document's `parity` bits and `regions`.
    """
    region_members = lookup(
        members, _find_multi_component_regions(members), ["region"], "inner"
    )
    candidates = region_members.filter(
        reached(F.col("shareable"), F.expr("size + least_size"))
    )
    enriched = candidates.join(doc_details, "doc_id").withColumn(
        "outside", F.expr("component_id != largest")
    )

    lower_regions = F.filter("regions.region", lambda region: region < F.col("region"))
    member_cols = [
        "probes",
        "outside",
        "doc_id",
        "component_id",
        "size",
        "shareable",
        "parity",
    ]
    member = F.struct(*member_cols, lower_regions.alias("lesser_regions"))
    tiles = enriched.select("*", F.inline(_assign_tiles())).groupBy(
        "region", "row", "column"
    )
    find_pairs = partial(_generate_tile_pairs, reached=reached)
    return tiles.agg(F.collect_list(member).alias("tile")).mapInArrow(
        find_pairs, "low long, high long"
    )


def _find_multi_component_regions(members: DataFrame) -> DataFrame:
    """Return the regions that span multiple components.

    Each row has the region's `largest` component, `least_size`, and tile grid `rows` and `columns`.
    """
    min_size = F.min("size").alias("size")
    weight = F.sum(F.col("size") + _MEMBER_OVERHEAD).alias("weight")
    components = members.groupBy("region", "component_id").agg(weight, min_size)
    largest = F.max(F.struct("weight", "component_id")).alias("largest")
    regions = components.groupBy("region").agg(
        largest, min_size, F.sum("weight").alias("weight")
    )
    return regions.filter("weight > largest.weight").selectExpr(
        "region",
        "largest.component_id AS largest",
        "size AS least_size",
        f"ceil((weight - largest.weight) / {_BLOCK_SHINGLES}) AS rows",
        f"ceil(weight / {_BLOCK_SHINGLES}) AS columns",
    )


def _assign_tiles() -> Column:
    """Assign each member to the build side of one column of tiles.

    Members outside the largest component are also assigned to the probe side of one row.
    """

    def get_buckets(count_col: str) -> tuple[Column, Column]:
        return F.pmod(F.xxhash64("doc_id"), count_col), F.sequence(
            F.lit(0), F.col(count_col) - 1
        )

    def make_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_probe).alias("probes")
        )

    (doc_row, rows), (doc_column, columns) = get_buckets("rows"), get_buckets("columns")
    build_tiles = F.transform(rows, lambda row: make_tile(row, doc_column, False))
    probe_tiles = F.transform(columns, lambda column: make_tile(doc_row, column, True))
    return F.when(F.col("outside"), F.concat(build_tiles, probe_tiles)).otherwise(
        build_tiles
    )


def _generate_tile_pairs(
    batches: Iterator[pa.RecordBatch], reached: ThresholdPredicate
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = _TileMembers(batch["tile"].flatten(), reached)
        bounds = pairwise(sizes_to_offsets(batch["tile"].value_lengths().to_numpy()))
        pairs = [
            pair
            for start, end in bounds
            for pair in members.pairs(np.arange(start, end))
        ]
        low, high = np.sort(np.array(pairs, np.int64).reshape(-1, 2)).T
        yield pa.record_batch({"low": low, "high": high})


class _TileMembers:
    """Flattened, columnar view of the members in a batch of tiles."""

    def __init__(self, members: pa.StructArray, reached: ThresholdPredicate):
        *scalar_fields, parity, self._lesser_regions = members.flatten()
        (
            self._probes,
            self._outside,
            self._ids,
            self._components,
            self._sizes,
            self._shareable,
        ) = map(np.asarray, scalar_fields)
        self._widths = parity.value_lengths().to_numpy()
        self._reached = reached
        self._bits, self._starts = np.asarray(parity.flatten()).view(
            "u8"
        ), sizes_to_offsets(self._widths)

    def pairs(self, tile: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the candidate pairs in a tile.

        Two sets can only match if their parity bitmap widths are equal or differ by a factor of two.
        """
        probe_side = tile[self._probes[tile]]
        build_side = tile[~self._probes[tile]]
        for probe_width in set(self._widths[probe_side].tolist()):
            for build_width in set(self._widths[build_side].tolist()):
                if max(probe_width, build_width) <= 2 * min(probe_width, build_width):
                    probe_rows = probe_side[self._widths[probe_side] == probe_width]
                    build_rows = build_side[self._widths[build_side] == build_width]
                    yield from self._close_pairs(
                        probe_rows, build_rows, min(probe_width, build_width)
                    )

    def _close_pairs(
        self, probe_rows: np.ndarray, build_rows: np.ndarray, width: int
    ) -> Iterator[tuple]:
        ids = self._ids[build_rows]
        components = self._components[build_rows]
        sizes = self._sizes[build_rows]
        in_largest = ~self._outside[build_rows]
        shareable = self._shareable[build_rows]
        build_bits = np.ascontiguousarray(self._folded(build_rows, width).T)
        for probe, probe_bits in zip(
            probe_rows.tolist(), self._folded(probe_rows, width)
        ):
            size_sum = sizes + self._sizes[probe]
            hamming = np.bitwise_count(build_bits ^ probe_bits[:, None]).sum(
                axis=0, dtype=np.int32
            )
            max_overlap = np.minimum(shareable, (size_sum - hamming) >> 1).clip(
                max=self._shareable[probe]
            )
            eligible = (components != self._components[probe]) & (
                in_largest | (ids > self._ids[probe])
            )
            candidates = build_rows[eligible & self._reached(max_overlap, size_sum)]
            if len(candidates):
                yield from (
                    (self._ids[probe], doc_id)
                    for doc_id in self._met_first_here(probe, candidates)
                )

    def _folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        bitmaps = self._bits[
            self._starts[rows, None] + np.arange(self._widths[rows[0]])
        ]
        return np.bitwise_xor.reduce(bitmaps.reshape(len(rows), -1, width), axis=1)

    def _met_first_here(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_regions = set(self._lesser_regions[probe].as_py())
        candidate_regions = self._lesser_regions.take(candidates).to_pylist()
        return self._ids[
            candidates[list(map(probe_regions.isdisjoint, candidate_regions))]
        ]
