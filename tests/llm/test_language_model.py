from collections import Counter, defaultdict
from math import log10
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm.arrays import sizes_to_offsets
from starloom.llm.language_model import (
    fit_interpolation_weights,
    maximise_likelihood,
    score_documents,
)
from starloom.llm.ngram_counts import count_ngrams
from starloom.llm.varints import pack_counts, pack_hashes, unpack_counts, unpack_hashes
from tests.llm.support import ascii_words, documents, make_random_text
from tests.support import rows

NGRAM_ORDER = 3
TRAINING_FILTER = "doc_id % 5 != 0"


def make_markov_text(seed):
    """Generate synthetic text in which most words depend on the previous word."""
    rng, word_ids = Random(seed), [0]
    for _ in range(seed % 40):
        use_transition = rng.random() < 0.7
        word_id = (
            (3 * word_ids[-1] + rng.randint(1, 2)) % 25
            if use_transition
            else rng.randrange(900)
        )
        word_ids.append(word_id)
    return " ".join(f"w{word_id}" for word_id in word_ids[1:])


def ngrams_by_token(text):
    tokens = ["the start", *ascii_words(text), "the end"]
    return [
        [tuple(tokens[end - n : end]) for n in range(1, min(end, NGRAM_ORDER) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def reference_ngram_counts(texts):
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in ngrams_by_token(text)
        for ngram in token_ngrams
    ]
    return Counter(ngrams) + Counter((*ngram[:-1], "any word") for ngram in ngrams)


def reference_estimates(text, counts, outcomes):
    """Yield each token's bucket and probability estimates, starting with the uniform estimate."""
    for ngrams in ngrams_by_token(text):
        context_counts = [
            count for ngram in ngrams if (count := counts[(*ngram[:-1], "any word")])
        ]
        probabilities = [
            counts[ngram] / context_count
            for ngram, context_count in zip(ngrams, context_counts)
        ]
        bucket = 64 * len(context_counts) + context_counts[-1].bit_length()
        yield bucket, [
            1 / outcomes,
            *probabilities,
            *[0] * (NGRAM_ORDER - len(probabilities)),
        ]


def test_scores_and_weights_match_reference_implementation(spark):
    texts = [make_markov_text(seed) for seed in range(200)]
    docs = documents(spark, texts)
    train_texts = [text for n, text in enumerate(texts) if n % 5]
    counts = reference_ngram_counts(train_texts)
    vocab_size = len({word for text in train_texts for word in text.split()}) + 2
    weights = fit_interpolation_weights(
        count_ngrams(docs, F.expr(TRAINING_FILTER), NGRAM_ORDER, 1 << 20), NGRAM_ORDER
    )

    held_out = defaultdict(list)
    for text in train_texts:
        for bucket, estimates in reference_estimates(
            text, counts - reference_ngram_counts([text]), vocab_size
        ):
            held_out[bucket].append(estimates)
    for bucket, estimates in held_out.items():
        uniform_weights = (np.arange(NGRAM_ORDER + 1) <= bucket // 64) / (
            bucket // 64 + 1
        )
        expected_weights = maximise_likelihood(
            np.array(estimates), np.ones(len(estimates)), uniform_weights
        )
        assert weights[bucket] == pytest.approx(expected_weights, abs=0.03)

    scored_rows = rows(
        score_documents(docs, F.expr(TRAINING_FILTER), NGRAM_ORDER, block_bytes=700)
    )
    expected = [
        sum(
            log10(weights[bucket] @ p)
            for bucket, p in reference_estimates(text, counts, vocab_size)
        )
        for text in texts
    ]
    assert [row[6] for row in scored_rows] == pytest.approx(expected, rel=1e-5)
    assert sum(row[6] for row in scored_rows[::5]) > 0.9 * sum(
        row[5] for row in scored_rows[::5]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted)))
def test_hash_and_count_packing_round_trips(runs):
    hashes = np.array(sum(runs, []), np.uint64)
    offsets = sizes_to_offsets([len(run) for run in runs])
    unpacked_hashes, unpacked_offsets = unpack_hashes(*pack_hashes(hashes, offsets))
    assert np.array_equal(unpacked_hashes, hashes) and np.array_equal(
        unpacked_offsets, offsets
    )
    packed = pack_counts((hashes >> 1).view(np.int64), offsets).to_pylist()
    assert [unpack_counts(run).tolist() for run in packed] == [
        [n >> 1 for n in r] for r in runs
    ]


def test_expectation_maximisation_recovers_a_known_mixture():
    components = np.array([[0.7, 0.1], [0.2, 0.2], [0.1, 0.7]])
    weights = maximise_likelihood(
        components, 1e6 * components @ [0.25, 0.75], np.array([0.5, 0.5])
    )
    assert weights == pytest.approx([0.25, 0.75], abs=1e-4)


def test_scoring_handles_edge_case_rows(spark):
    texts = [
        (1, None),
        (2, " "),
        (3, "A b"),
        (3, "A b"),
        (4, make_random_text(1, 250_000)),
        (None, "a new"),
    ]
    scored_df = score_documents(
        documents(spark, texts, clashing=True), F.expr("doc_id > 0")
    )
    assert rows(
        scored_df, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens"
    ) == [
        *[
            (doc_id, False, n, n, 250_009)
            for doc_id, n in [(1, 1), (2, 1), (3, 3), (3, 3)]
        ],
        (4, False, 250_001, 250_001, 250_009),
        (None, True, 3, 2, 250_009),
    ]
    assert scored_df.filter(
        "NOT (score < 0 AND perplexity BETWEEN 1 AND 1e9)"
    ).isEmpty()


def test_empty_training_set_and_empty_input(spark):
    scored_df = score_documents(documents(spark, ["a b"]), F.lit(False), order=1)
    assert rows(scored_df) == [(0, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert score_documents(documents(spark, []), F.lit(True), order=2).isEmpty()
