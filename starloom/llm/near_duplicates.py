"""Cluster near-duplicate documents using MinHash and an LSH forest.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. The forest generates candidate pairs. Pairs from the first few trees are verified on their full
   shingle sets, which connects most of each cluster. Pairs from the remaining trees are verified
   only if they are not already connected.
3. The candidates may miss similar pairs within a region. In regions that still have multiple
   components, documents outside the largest are compared with the other components: first using
   bounds with no false negatives, then on full shingle sets.

A cluster of n near-duplicates therefore takes about n comparisons, as do n documents that only
share a passage. Only large clusters that fall just short of matching each other cost more.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import (
    unique_column_name,
    id_column,
    map_slices,
    map_texts,
    iter_slice_ranges,
    text_column,
)
from starloom.llm.components import connected_components
from starloom.llm.divided_regions import pairs_across_components
from starloom.llm.forest import LshForest
from starloom.llm.shingles import minhash_signatures, overlap, parity_bits, shingle_sets
from starloom.operators.joins import lookup
from starloom.scratch import materialize, materialize_bucketed
from starloom.session import get_shuffle_partitions

_FIRST_PASS_TREES = 3
# For regions with at least this many documents, counting shingles is cheaper than testing pairs.
_LARGE_REGION_THRESHOLD = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and Jaccard similarity threshold for near-duplicate detection.

    Shingles have `shingle_words` words, split on ASCII whitespace with A-Z lowercased. Documents
    match if their Jaccard similarity is at least `percent`, which must be from 50 to 100.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 50 to 100"
            )

    def reached(self, intersection_size: Column, size_sum: Column) -> Column:
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)


def group_near_duplicates(
    docs_df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the smallest id in its
    connected component) and `kept` (true for the document with that id).

    Text that is null or has no words has no shingles and matches nothing. Duplicate ids resolve
    to the row with the smallest text hash. Rows with a null id cannot be referenced, so they are
    neither compared nor returned. Empty input returns no rows.
    """
    texts_df = docs_df.select(id_column(), text_column()).filter("doc_id IS NOT NULL")
    sketches_df = materialize(
        _compute_sketches(texts_df, similarity.shingle_words, forest.signature_length)
    )
    digest_groups = sketches_df.filter("n_shingles > 0").groupBy("digest")
    representatives_df = digest_groups.agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
    )
    candidates_df = _find_candidate_docs(
        texts_df, forest.shared_regions(representatives_df), similarity, forest
    )

    neighbours_df = materialize(forest.neighbours(candidates_df))
    first_pass_df = neighbours_df.filter(F.col("tree") < _FIRST_PASS_TREES)
    components_df = connected_components(
        _verify_pairs(first_pass_df, candidates_df, similarity)
    )
    second_pass_df = _filter_unconnected_pairs(
        neighbours_df.filter(F.col("tree") >= _FIRST_PASS_TREES), components_df
    )
    components_df = connected_components(
        _verify_pairs(second_pass_df, candidates_df, similarity).union(components_df)
    )
    final_pass_df = _find_cross_component_pairs(
        candidates_df, components_df, similarity
    ).join(neighbours_df, ["low", "high"], "anti")
    components_df = connected_components(
        _verify_pairs(final_pass_df, candidates_df, similarity).union(components_df)
    )

    digest_components_df = _with_component_id(representatives_df, components_df).select(
        "digest", "component_id"
    )
    component_id = F.coalesce("component_id", "doc_id")
    return lookup(sketches_df, digest_components_df, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return one row, with all input columns, per document that `group_near_duplicates` keeps.

    Rows with a null id are always retained.
    """
    dropped_id_col = unique_column_name(docs_df, "_dropped")
    clusters_df = group_near_duplicates(docs_df, similarity, forest)
    dropped_ids_df = clusters_df.filter(~F.col("kept")).select(
        F.col("doc_id").alias(dropped_id_col)
    )
    retained_df = docs_df.filter("doc_id IS NOT NULL").join(
        dropped_ids_df, F.col("doc_id") == F.col(dropped_id_col), "anti"
    )
    return _dedupe_by_id(retained_df).union(docs_df.filter("doc_id IS NULL"))


def _dedupe_by_id(docs_df: DataFrame) -> DataFrame:
    row_num_col = unique_column_name(docs_df, "_number")
    window = Window.partitionBy("doc_id").orderBy(F.xxhash64(text_column()))
    return (
        docs_df.withColumn(row_num_col, F.row_number().over(window))
        .filter(f"{row_num_col} = 1")
        .drop(row_num_col)
    )


def _compute_sketches(
    texts_df: DataFrame, width: int, signature_length: int
) -> DataFrame:
    """Compute `n_shingles`, a 128-bit shingle set `digest` and a MinHash `signature` per `doc_id`."""

    def sketch_batch(texts: pa.Array) -> list[tuple]:
        sets = shingle_sets(texts, width)
        digests = map(xxhash.xxh3_128_digest, sets)
        return list(
            zip(map(len, sets), digests, minhash_signatures(sets, signature_length))
        )

    sketch = map_texts(
        sketch_batch, "struct<n_shingles: long, digest: binary, signature: binary>"
    )
    sketches_df = texts_df.select(
        "doc_id", sketch.alias("sketch"), F.xxhash64("text").alias("variant")
    )
    deduped_df = sketches_df.groupBy("doc_id").agg(
        F.min_by("sketch", "variant").alias("sketch")
    )
    return deduped_df.select("doc_id", "sketch.*")


def _find_candidate_docs(
    texts_df: DataFrame,
    regions_df: DataFrame,
    similarity: SimilarityConfig,
    forest: LshForest,
) -> DataFrame:
    """Return documents that share a region, bucketed by id to avoid reshuffling their text."""
    width = similarity.shingle_words
    signature_length = forest.signature_length

    def compute_features(texts: pa.Array) -> list[tuple]:
        sets = shingle_sets(texts, width)
        signatures = minhash_signatures(sets, signature_length)
        return list(zip(map(len, sets), signatures, map(parity_bits, sets)))

    num_buckets = get_shuffle_partitions(texts_df.sparkSession)
    deduped_df = _dedupe_by_id(
        texts_df.repartition(num_buckets, "doc_id").join(regions_df, "doc_id")
    )
    features = map_texts(
        compute_features, "struct<size: long, signature: binary, parity: array<long>>"
    )
    candidates_df = deduped_df.withColumn("fields", features).select(
        *deduped_df.columns, "fields.*"
    )
    return materialize_bucketed(candidates_df, "doc_id", num_buckets)


def _verify_pairs(
    pairs_df: DataFrame, candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the similarity threshold.

    Text is joined only for pairs that pass the size and parity bounds.
    """
    width = similarity.shingle_words

    def count_shared_shingles(low_texts: pa.Array, high_texts: pa.Array) -> pa.Array:
        to_sets = partial(shingle_sets, width=width)
        slice_counts = (
            map(overlap, to_sets(low_texts[rows]), to_sets(high_texts[rows]))
            for rows in iter_slice_ranges(low_texts)
        )
        return pa.array(
            [count for counts in slice_counts for count in counts], pa.int64()
        )

    pair_features_df = _join_pair_docs(
        pairs_df, candidates_df.select("doc_id", "size", "parity")
    )
    pair_features_df = pair_features_df.withColumn(
        "sizes", F.col("low_size") + F.col("high_size")
    )
    prefiltered_df = pair_features_df.filter(
        _passes_similarity_bounds(similarity)
    ).select("low", "high", "sizes")
    intersection_size = F.arrow_udf(count_shared_shingles, "long")(
        "low_text", "high_text"
    )
    pair_texts_df = _join_pair_docs(
        prefiltered_df, candidates_df.select("doc_id", "text")
    )
    return pair_texts_df.filter(
        similarity.reached(intersection_size, F.col("sizes"))
    ).select("low", "high")


def _passes_similarity_bounds(similarity: SimilarityConfig) -> Column:
    """Build a predicate that is false only if a pair's sizes or parity bits rule out a match."""
    size_sum = F.col("sizes")
    parity_cols = (F.col("low_parity"), F.col("high_parity"))
    min_length = F.least(*map(F.size, parity_cols))

    def xor_fold(parity: Column) -> Column:
        halves = F.slice(parity, 1, min_length), F.slice(
            parity, min_length + 1, min_length
        )
        folded = F.zip_with(*halves, lambda a, b: a.bitwiseXOR(b))
        return F.when(F.size(parity) == min_length, parity).otherwise(folded)

    diff_bit_counts = F.zip_with(
        *map(xor_fold, parity_cols), lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    hamming_distance = F.aggregate(
        diff_bit_counts, F.lit(0), lambda acc, count: acc + count
    )
    passes_size_bound = similarity.reached(F.least("low_size", "high_size"), size_sum)
    return F.when(
        passes_size_bound,
        similarity.reached((size_sum - hamming_distance) / 2, size_sum),
    ).otherwise(False)


def _find_cross_component_pairs(
    candidates_df: DataFrame, components_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct cross-component pairs that share a region and pass all similarity bounds."""
    nodes_df = _with_component_id(
        candidates_df.drop("text", "signature"), components_df
    )
    nodes_df = nodes_df.join(
        _count_exclusive_shingles(candidates_df, similarity.shingle_words),
        "doc_id",
        "left",
    )
    members_df = nodes_df.select("*", F.inline("regions"))
    exclusive_count = F.when(
        F.col("members") >= _LARGE_REGION_THRESHOLD, F.coalesce("own", F.lit(0))
    ).otherwise(0)
    members_df = members_df.withColumn("shareable", F.col("size") - exclusive_count)
    members_df = members_df.filter(
        100 * F.col("shareable") >= similarity.percent * F.col("size")
    )
    members_df = materialize(
        members_df.select("region", "doc_id", "component_id", "size", "shareable")
    )
    details_df = candidates_df.select("doc_id", "parity", "regions")
    return pairs_across_components(members_df, details_df, similarity.reached)


def _count_exclusive_shingles(candidates_df: DataFrame, width: int) -> DataFrame:
    """Among documents in large regions, count the shingles unique to each one as `own`."""

    def count_shingles(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], width)
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(shingles) for shingles in sets]
        )
        distinct_shingles, first_indices, doc_counts = np.unique(
            np.concatenate(sets), return_index=True, return_counts=True
        )
        return {
            "shingle": distinct_shingles.view(np.int64),
            "doc_id": doc_ids[first_indices],
            "holders": doc_counts,
        }

    large_region_docs_df = candidates_df.filter(
        F.array_max("regions.members") >= _LARGE_REGION_THRESHOLD
    ).select("doc_id", "text")
    shingles_df = map_slices(
        large_region_docs_df, count_shingles, "shingle long, doc_id long, holders long"
    )
    agg_exprs = F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders")
    exclusive_df = shingles_df.groupBy("shingle").agg(*agg_exprs).filter("holders = 1")
    return exclusive_df.groupBy("doc_id").agg(F.count("*").alias("own"))


def _filter_unconnected_pairs(
    pairs_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    is_unconnected = (
        "coalesce(low_component_id, low) != coalesce(high_component_id, high)"
    )
    return (
        _join_pair_docs(pairs_df, components_df, "left")
        .filter(is_unconnected)
        .select("low", "high")
    )


def _with_component_id(docs_df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = docs_df.join(components_df, "doc_id", "left")
    return joined_df.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _join_pair_docs(
    pairs_df: DataFrame, docs_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `docs_df` to both sides of each pair, prefixing its columns with `low_` and `high_`."""
    return pairs_df.join(_prefix_columns(docs_df, "low"), "low", how).join(
        _prefix_columns(docs_df, "high"), "high", how
    )


def _prefix_columns(docs_df: DataFrame, prefix: str) -> DataFrame:
    return docs_df.toDF(
        *(
            prefix if name == "doc_id" else f"{prefix}_{name}"
            for name in docs_df.columns
        )
    )
