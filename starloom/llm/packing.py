"""Bin-pack document pieces into as few training sequences as possible, reporting lower bounds.

Pieces are hashed evenly into partitions of bounded size, each packed with best-fit decreasing. A
partition whose sequence count meets its lower bound is optimal and left unchanged. Partitions
with an optimality gap are paired; each pair repacks its underfilled sequences together and keeps
the result if it uses fewer sequences. Packing shuffles only piece lengths, not their contents.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import unique_column_name
from starloom.llm.bins import best_fit_decreasing, bin_count_lower_bound
from starloom.scratch import materialize

_PLACEMENT_SCHEMA = (
    "item long, length long, partition long, bin long, offset long,"
    " partition_sequences long, partition_lower_bound long"
)
_ADDED_COLUMNS = [
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_lower_bound",
]
# Pair partitions within groups of this size so the pairing window does not run in a single task.
_NEIGHBOURHOOD_SIZE = 1024


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    pieces_per_partition: int = 100_000,
    max_repack_rounds: int = 2,
) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` by bin-packing on its `length`.

    Offsets within a sequence are contiguous from 0. Also adds the row's `partition` and that
    partition's packing stats: `partition_sequences` (sequences used) and `partition_lower_bound`.
    Input columns with these five names are replaced; all others are preserved. Duplicate rows are
    packed separately, and empty input returns no rows. A null length is treated as 0; a length
    outside 0 to `capacity` raises ValueError. Partitions above their lower bound are paired and
    repacked for up to `max_repack_rounds` rounds.
    """
    item_id_col = unique_column_name(pieces_df, "_item")
    pieces_df = materialize(
        pieces_df.drop(*_ADDED_COLUMNS).withColumn(
            item_id_col, F.monotonically_increasing_id()
        )
    )
    items_df = pieces_df.select(
        item_id_col, F.coalesce(F.col("length").cast("long"), F.lit(0))
    )
    items_df = items_df.toDF("item", "length")
    item_count, invalid_count = items_df.agg(
        F.count("*"), F.count_if(~items_df.length.between(0, capacity))
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces have a length outside 0 to {capacity}"
        )

    partition_id = F.pmod(
        F.xxhash64("item"), F.lit(math.ceil(item_count / pieces_per_partition) or 1)
    )
    partition_groups = items_df.withColumn("partition", partition_id).groupBy(
        "partition"
    )
    placements_df = materialize(
        partition_groups.applyInPandas(
            lambda pdf: _pack(pdf, capacity), _PLACEMENT_SCHEMA
        )
    )
    for round_idx in range(max_repack_rounds):
        pairs_df = materialize(_pair_underfilled_partitions(placements_df, round_idx))
        if pairs_df.isEmpty():
            break
        pair_groups = placements_df.join(pairs_df, "partition").groupBy("pair")
        repacked_df = pair_groups.applyInPandas(
            lambda pdf: _repack_partition_pair(pdf, capacity), _PLACEMENT_SCHEMA
        )
        placements_df = materialize(
            repacked_df.unionByName(
                placements_df.join(pairs_df, "partition", "left_anti")
            )
        )

    sequence_id = F.shiftleft("partition", 32) + F.col("bin")
    assignments_df = placements_df.withColumn("sequence_id", sequence_id).select(
        placements_df.item.alias(item_id_col), *_ADDED_COLUMNS
    )
    return pieces_df.join(assignments_df, item_id_col).drop(item_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build one row per `sequence_id` with concatenated `ids` and per-piece `doc_ids` and `offsets`."""
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _pair_underfilled_partitions(placements_df: DataFrame, round_idx: int) -> DataFrame:
    """Pair partitions that exceed their lower bound, returning `partition` and `pair`.

    The pairing is reseeded each round. A partition left without a partner skips the round.
    """
    underfilled_df = placements_df.where("partition_sequences > partition_lower_bound")
    window = Window.partitionBy(
        F.floor(F.col("partition") / _NEIGHBOURHOOD_SIZE)
    ).orderBy(F.xxhash64("partition", F.lit(round_idx)))
    is_first_in_pair = F.row_number().over(window) % 2 == 1
    partner = F.when(is_first_in_pair, F.lead("partition").over(window)).otherwise(
        F.lag("partition").over(window)
    )
    paired_df = (
        underfilled_df.select("partition")
        .distinct()
        .withColumn("partner", partner)
        .dropna()
    )
    return paired_df.select("partition", F.least("partition", "partner").alias("pair"))


def _pack(items_pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    items_pdf = items_pdf.sort_values("item")
    bins, offsets = best_fit_decreasing(items_pdf["length"].to_numpy(), capacity)
    return _with_packing_stats(items_pdf.assign(bin=bins, offset=offsets), capacity)


def _repack_partition_pair(pair_pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack two partitions' underfilled sequences together and redistribute them round-robin."""
    pair_pdf = pair_pdf.drop(columns="pair").sort_values("item")
    is_underfilled = (
        pair_pdf.groupby(["partition", "bin"])["length"].transform("sum") < capacity
    )
    underfilled_pdf = pair_pdf[is_underfilled]
    bins, offsets = best_fit_decreasing(underfilled_pdf["length"].to_numpy(), capacity)
    if bins.max(initial=0) + 1 >= underfilled_pdf.groupby(["partition", "bin"]).ngroups:
        return pair_pdf
    partition_ids = np.unique(pair_pdf["partition"])[bins % 2]
    repacked_pdf = underfilled_pdf.assign(
        partition=partition_ids, bin=pair_pdf["bin"].max() + 1 + bins, offset=offsets
    )
    partition_groups = pd.concat([pair_pdf[~is_underfilled], repacked_pdf]).groupby(
        "partition"
    )
    return pd.concat(
        _with_packing_stats(items_pdf, capacity) for _, items_pdf in partition_groups
    )


def _with_packing_stats(items_pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    unique_bins, bins = np.unique(items_pdf["bin"], return_inverse=True)
    lower_bound = bin_count_lower_bound(items_pdf["length"].to_numpy(), capacity)
    return items_pdf.assign(
        bin=bins,
        partition_sequences=len(unique_bins),
        partition_lower_bound=lower_bound,
    )
