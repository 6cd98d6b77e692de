"""Score documents with an n-gram model using deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates
of every order. Mixture weights are bucketed by the longest context seen in training and its
approximate frequency. They are fitted by expectation-maximisation (EM) on leave-one-out counts:
each training document is removed from the counts and predicted from the remaining documents.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import run_start_mask
from starloom.llm.ngram_counts import Block, CountedCorpus, count_ngrams, map_blocks

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double, perplexity double"
)
# A bucket id encodes the n-gram order and the bit length of the context count.
_BUCKETS_PER_ORDER = 64
# The cell key (bucket id plus one byte per order's quantized estimate) must fit in 64 bits.
_MAX_ORDER = 6
_EM_STEPS, _EM_TOLERANCE = 500, 1e-7


def score_documents(
    docs_df: DataFrame, training: Column, order: int = 3, block_bytes: int = 4 << 20
) -> DataFrame:
    """Train an n-gram model on the rows where `training` is true, then score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or
    empty text yields only the end token. All out-of-vocabulary words share a single outcome.
    Text is processed in blocks of `block_bytes` bytes.

    Returns one row per input row, without deduplicating ids: `doc_id`, `held_out`, `n_tokens`,
    `n_known` (tokens seen in training), `train_tokens`, the log10 probabilities `base_score`
    (add-one unigram baseline) and `score` (interpolated model), and the model's `perplexity`.
    Without training data, every score is 0. Empty input returns no rows.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 1 to {_MAX_ORDER}")
    corpus = count_ngrams(docs_df, training, order, block_bytes)
    score_fn = partial(
        _score_block,
        weights=fit_interpolation_weights(corpus, order),
        train_tokens=corpus.train_tokens,
        outcomes=corpus.vocabulary_size + 1,
    )
    return map_blocks(corpus.blocks, score_fn, _SCORES_SCHEMA)


def fit_interpolation_weights(corpus: CountedCorpus, order: int) -> np.ndarray:
    """Fit per-bucket weights for the uniform distribution and for orders 1 to `order`.

    Uses every training token. Tokens whose estimates agree within half a bit are first aggregated
    into one cell, so the size of a bucket does not depend on the size of the corpus.
    """
    sum_cols = ["tokens", *(f"order{n}" for n in range(1, order + 1))]
    schema = ", ".join(
        ["bucket long, cell long", *(f"{name} double" for name in sum_cols)]
    )
    cells_df = map_blocks(
        corpus.blocks, partial(_leave_one_out_cells, tokens=corpus.train_tokens), schema
    )
    totals_df = cells_df.groupBy("bucket", "cell").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    uniform_prob = 1 / (corpus.vocabulary_size + 1)

    def fit_bucket(cells_pdf: pd.DataFrame) -> pd.DataFrame:
        bucket = cells_pdf["bucket"].iloc[0]
        totals = cells_pdf.sort_values("cell")[sum_cols].to_numpy()
        estimates = totals / totals[:, :1]
        estimates[:, 0] = uniform_prob
        weights = maximise_likelihood(
            estimates, totals[:, 0], _uniform_weights(order)[bucket]
        )
        return pd.DataFrame({"bucket": [bucket], "weights": [weights]})

    weights_by_bucket = _uniform_weights(order)
    fitted_df = totals_df.groupBy("bucket").applyInPandas(
        fit_bucket, "bucket long, weights array<double>"
    )
    for bucket, weights in fitted_df.collect():
        weights_by_bucket[bucket] = weights
    return weights_by_bucket


def maximise_likelihood(
    estimates: np.ndarray, tokens: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit mixture weights for the columns of `estimates` by EM, weighting `prior` as one token."""
    weights = prior
    for _ in range(_EM_STEPS):
        expected_counts = (
            weights * ((tokens / (estimates @ weights)) @ estimates) + prior
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _uniform_weights(order: int) -> np.ndarray:
    """Return equal weights over the estimates available in each bucket."""
    bucket_orders = (
        np.arange((order + 1) * _BUCKETS_PER_ORDER)[:, None] // _BUCKETS_PER_ORDER
    )
    return (np.arange(order + 1) <= bucket_orders) / (bucket_orders + 1)


def _estimate_probabilities(
    counts: list[np.ndarray], tokens: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute each position's bucket and per-order probability estimates from n-gram counts."""
    buckets = np.zeros(len(tokens), np.int64)
    estimates = []
    context_counts = [tokens, *(np.roll(count, 1) for count in counts[:-1])]
    for n, (count, context_count) in enumerate(zip(counts, context_counts), start=1):
        estimates.append(count / np.maximum(context_count, 1))
        buckets = np.where(
            context_count > 0,
            n * _BUCKETS_PER_ORDER + np.frexp(context_count)[1],
            buckets,
        )
    return buckets, estimates


def _leave_one_out_cells(block: Block, tokens: int) -> dict:
    """Aggregate the training tokens' leave-one-document-out estimates into quantized cells."""
    doc_indices = block.owners
    target_mask = block.trains & (block.places > 0)
    counts = [
        ngrams.counts[ngrams.codes] - _count_within_document(ngrams.codes, doc_indices)
        for ngrams in block.grams
    ]
    buckets, estimates = _estimate_probabilities(
        counts, tokens - (np.bincount(doc_indices) - 1)[doc_indices]
    )

    keys, estimates = buckets[target_mask], [
        estimate[target_mask] for estimate in estimates
    ]
    for estimate in estimates:
        keys = keys << 8 | (2 - np.frexp(estimate**2)[1]) * (estimate > 0)
    codes, cells = pd.factorize(keys)
    sums = {
        f"order{n}": np.bincount(codes, values)
        for n, values in enumerate(estimates, start=1)
    }
    return {
        "bucket": cells >> 8 * len(counts),
        "cell": cells,
        "tokens": np.bincount(codes),
    } | sums


def _count_within_document(codes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Count the occurrences of each position's code within the same document."""
    sorted_keys = np.sort(codes << 32 | np.arange(len(codes)))
    positions = sorted_keys & 0xFFFFFFFF
    counts = np.empty_like(codes)
    run_ids = np.cumsum(run_start_mask(sorted_keys >> 32, doc_indices[positions]))
    counts[positions] = np.bincount(run_ids)[run_ids]
    return counts


def _score_block(
    block: Block, weights: np.ndarray, train_tokens: int, outcomes: int
) -> dict:
    counts = [ngrams.counts[ngrams.codes] for ngrams in block.grams]
    buckets, estimates = _estimate_probabilities(
        counts, np.full(len(block.places), train_tokens)
    )
    interpolated_probs = sum(
        column[buckets] * p for column, p in zip(weights.T, [1 / outcomes, *estimates])
    )
    target_mask = block.places > 0

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(block.owners, values * target_mask)

    n_tokens = sum_by_document(target_mask)
    score = sum_by_document(np.log10(interpolated_probs))
    return {
        "doc_id": block.doc_ids,
        "held_out": ~block.training,
        "n_tokens": n_tokens.astype(np.int64),
        "n_known": sum_by_document(counts[0] > 0).astype(np.int64),
        "train_tokens": np.full(len(score), train_tokens),
        "base_score": sum_by_document(
            np.log10((counts[0] + 1) / (train_tokens + outcomes))
        ),
        "score": score,
        "perplexity": 10 ** (-score / n_tokens),
    }
