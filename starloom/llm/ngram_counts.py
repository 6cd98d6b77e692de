"""Compute exact corpus counts for the n-gram ending at each token, without a row per token.

Documents are tokenized once into blocks. For each order, every block sends its distinct n-grams
and their local counts to shards partitioned by hash. Each shard sums the counts and responds in
request order. This pre-aggregation avoids skew: even a very frequent word is shuffled only once
per block. An n-gram is skipped if a shorter n-gram within it occurs in no other block. Blocks and
responses are bucketed identically, so they join without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    sizes_to_offsets,
    to_bytes_and_offsets,
    mix64,
    factorize_hashes,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from starloom.llm.batches import arrow_schema, id_column, map_slices, text_column
from starloom.llm.varints import pack_counts, pack_hashes, unpack_counts, unpack_hashes
from starloom.llm.words import Words
from starloom.scratch import materialize_bucketed, release_finished_shuffles
from starloom.session import get_shuffle_partitions

# Sentinel hashes for document boundaries. A collision with a word hash is possible but unlikely.
_START = 0x2020202020202001
_END = 0x2020202020202002
_BLOCKS_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, sizes array<long>,"
    " vocabulary binary, codes binary, tokens long, train_tokens long"
)
_REQUESTS_SCHEMA = (
    "shard int, block long, key_steps binary, key_bytes binary, counts binary"
)
_RESPONSES_SCHEMA = "shard int, block long, outside binary, trained long"
_TOKENS_PER_SHARD = 2_000_000


class CountedCorpus(NamedTuple):
    """Blocks joined with their shard responses, plus total and distinct training token counts."""

    blocks: DataFrame
    train_tokens: int
    vocabulary_size: int


class NGrams(NamedTuple):
    """A block's n-grams of one order. `codes` maps each position to an index into `keys`."""

    codes: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    asked: np.ndarray


class Block:
    """Concatenated documents, each encoded as a start marker, its words and an end token.

    `grams[n - 1]` holds the n-gram training counts for each order counted so far. The count is 0
    at positions too close to the start of a document to end a complete n-gram.
    """

    def __init__(self, row: dict):
        self.number = row["block"]
        self.doc_ids = row["doc_ids"]
        self.training = np.array(row["training"])
        sizes = np.array(row["sizes"])
        self.owners = offsets_to_segment_ids(sizes_to_offsets(sizes))
        self.places = concat_ranges(np.zeros_like(sizes), sizes)
        self.trains = np.repeat(self.training, sizes)
        self._vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        self._codes = unpack_counts(row["codes"])
        self._elsewhere = np.ones(len(self.places), bool)
        self.grams: list[NGrams] = []
        for responses in row["answers"]:
            ngrams = self.next_grams()
            remote_counts = np.zeros(len(ngrams.keys), np.int64)
            remote_counts[ngrams.asked] = unpack_counts(b"".join(responses or []))
            self._elsewhere = (remote_counts > 0)[ngrams.codes]
            self.grams.append(
                ngrams._replace(counts=ngrams.counts + np.maximum(remote_counts - 1, 0))
            )

    def next_grams(self) -> NGrams:
        """Return the next order's n-grams with local counts and key-sorted indices to request."""
        order = len(self.grams) + 1
        is_complete = self.places >= order - 1
        codes, keys = self._codes, self._vocabulary
        if order > 1:
            context_hashes = np.roll(
                mix64(self.grams[-1].keys)[self.grams[-1].codes], 1
            )
            codes, keys = factorize_hashes((context_hashes + keys[codes]) * is_complete)
        counts = np.bincount(codes[is_complete & self.trains], minlength=len(keys))
        request_mask = np.zeros(len(keys), bool)
        request_mask[
            codes[is_complete & self._elsewhere & np.roll(self._elsewhere, 1)]
        ] = True
        request_indices = np.flatnonzero(request_mask)
        return NGrams(
            codes,
            keys,
            counts,
            (
                request_indices
                if order > 1
                else request_indices[np.argsort(keys[request_indices])]
            ),
        )


def count_ngrams(
    docs_df: DataFrame, training: Column, order: int, block_bytes: int
) -> CountedCorpus:
    """Count how often each row's n-grams, up to `order`, occur in rows where `training` is true."""
    num_buckets = get_shuffle_partitions(docs_df.sparkSession)
    texts_df = docs_df.select(
        id_column(), text_column(), training.eqNullSafe(True).alias("training")
    )
    blocks_df = map_slices(texts_df, _tokenize_block, _BLOCKS_SCHEMA, block_bytes)
    blocks_df = blocks_df.withColumn("block", F.monotonically_increasing_id())
    blocks_df = materialize_bucketed(blocks_df, "block", num_buckets)
    total_tokens, train_tokens = blocks_df.agg(
        F.sum("tokens"), F.sum("train_tokens")
    ).first()
    num_shards = num_buckets * math.ceil(
        (total_tokens or 1) / _TOKENS_PER_SHARD / num_buckets
    )

    blocks_df = blocks_df.withColumn("answers", F.array().cast("array<array<binary>>"))
    vocabulary_size = 0
    for n in range(1, order + 1):
        responses_df = materialize_bucketed(
            _query_shards(blocks_df, num_shards, num_buckets), "block", num_buckets
        )
        if n == 1 and train_tokens:
            # Exclude the start marker, which is counted as a context but is not a token.
            vocabulary_size = responses_df.agg(F.sum("trained")).first()[0] - 1
        blocks_df = blocks_df.join(responses_df.drop("trained"), "block", "left")
        blocks_df = blocks_df.withColumn(
            "answers", F.array_append("answers", F.col("new"))
        ).drop("new")
        release_finished_shuffles(docs_df.sparkSession)
    return CountedCorpus(blocks_df, train_tokens or 0, vocabulary_size)


def map_blocks(
    blocks_df: DataFrame, func: Callable[[Block], dict], schema: str
) -> DataFrame:
    """Apply `func` to each block to produce any number of rows, as a dict of columns."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                (row,) = batch.slice(row_idx, 1).to_pylist()
                yield pa.record_batch(func(Block(row)), schema=output_schema)

    return blocks_df.mapInArrow(process_batches, schema)


def _tokenize_block(rows: pa.RecordBatch) -> dict:
    words = Words(rows["text"])
    train_mask = rows["training"].to_numpy(zero_copy_only=False)
    offsets = sizes_to_offsets(words.counts + 2)
    tokens = np.full(offsets[-1], _END, np.uint64)
    tokens[offsets[:-1]] = _START
    tokens[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes()
    # Codes are assigned by first appearance, so frequent words tend to get short varints.
    codes, vocabulary = pd.factorize(tokens)
    return {
        "doc_ids": [rows["doc_id"].to_pylist()],
        "training": [train_mask],
        "sizes": [words.counts + 2],
        "vocabulary": [vocabulary.tobytes()],
        "codes": pack_counts(codes, offsets[[0, -1]]),
        "tokens": [(words.counts + 1).sum()],
        "train_tokens": [(words.counts + 1)[train_mask].sum()],
    }


def _query_shards(
    blocks_df: DataFrame, num_shards: int, num_partitions: int
) -> DataFrame:
    """Return each block's responses as `new`, sorted by shard. Each shard covers one key range."""

    def build_requests(block: Block) -> dict:
        ngrams = block.next_grams()
        keys = ngrams.keys[ngrams.asked]
        counts = ngrams.counts[ngrams.asked]
        shard_ids = (keys >> 32) * num_shards >> 32
        offsets = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(keys))
        key_steps, key_bytes = pack_hashes(keys, offsets)
        return {
            "shard": shard_ids[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block.number),
            "key_steps": key_steps,
            "key_bytes": key_bytes,
            "counts": pack_counts(counts, offsets),
        }

    requests_df = map_blocks(
        blocks_df, build_requests, _REQUESTS_SCHEMA
    ).repartitionById(num_partitions, "shard")
    responses_df = requests_df.groupBy("shard").applyInArrow(
        _answer_count_requests, _RESPONSES_SCHEMA
    )
    sorted_responses = F.array_sort(F.collect_list(F.struct("shard", "outside")))[
        "outside"
    ]
    return responses_df.groupBy("block").agg(
        sorted_responses.alias("new"), F.sum("trained").alias("trained")
    )


def _answer_count_requests(questions: pa.Table) -> pa.Table:
    """For each key, return 1 plus its training count in other blocks, or 0 if none contains it."""
    shard_ids, block_ids, key_steps, key_bytes, counts = (
        column.combine_chunks() for column in questions.columns
    )
    keys, offsets = unpack_hashes(key_steps, key_bytes)
    counts, (codes, _) = unpack_counts(
        to_bytes_and_offsets(counts)[0]
    ), factorize_hashes(keys)
    totals = np.bincount(codes, counts).astype(np.int64)
    remote_counts = pack_counts(
        totals[codes] - counts + (np.bincount(codes) > 1)[codes], offsets
    )
    # Report the shard's distinct training key count on one response only, so it is summed once.
    distinct_counts = np.zeros(len(block_ids), np.int64)
    distinct_counts[np.argmin(block_ids)] = np.count_nonzero(totals)
    return pa.table(
        {
            "shard": shard_ids,
            "block": block_ids,
            "outside": remote_counts,
            "trained": distinct_counts,
        }
    )
