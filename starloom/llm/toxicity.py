"""Multi-label toxicity classification with linear models (Read et al., "Classifier Chains", 2011).

Each category's model uses the text features and the probabilities of the preceding categories.
Training uses out-of-fold probabilities, so later models learn how reliable the earlier ones are on
unseen text. There is no built-in word list: terms are words and word prefixes, which group
inflected forms, and Spark selects the most discriminative ones. Feature selection is repeated on
the chain's false negatives, where terms from rare languages or rare types of abuse are easier to
detect.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    offsets_to_segment_ids,
    sorted_unique,
    span_hashes,
)
from starloom.llm.batches import id_column, map_slices, map_texts, text_column
from starloom.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from starloom.llm.words import Words, split_normalized_words
from starloom.scratch import materialize

_PREFIX_BYTES = range(3, 9)
# Critical value of the G-test at p = 1e-5.
_SIGNIFICANCE_THRESHOLD = 19.5
_NUM_STYLE_FEATURES = 4
_STYLE_PENALTY = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    The chain is fitted on at most `max_examples` labelled documents, sampled by id hash. Each of
    up to `searches` feature selection rounds adds the top `terms_per_category` terms for every
    category. `penalty` is the regularisation strength for term weights, and `folds` is the number
    of folds used for out-of-fold probabilities.
    """

    max_examples: int = 20_000
    terms_per_category: int = 500
    searches: int = 3
    folds: int = 4
    penalty: float = 1.0


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category weights for the terms, style features and preceding categories."""

    categories: list[str]
    terms: HashIndex
    weights: list[np.ndarray]

    def probabilities(self, text: Column | str = "text") -> Column:
        """Return a map of category to probability. Text without words scores 0 in all of them."""
        scores = map_texts(self._run, "array<double>", text)
        return F.map_from_arrays(F.lit(self.categories), scores)

    def drop(self, docs: DataFrame, category: str, threshold: float = 0.5) -> DataFrame:
        """Keep the rows, with all columns, whose `category` probability is below `threshold`."""
        return docs.where(self.probabilities()[category] < threshold)

    def _run(self, texts: pa.Array) -> list[list[float]]:
        features = _extract_features(texts, self.terms)
        scores = np.zeros((len(texts), 0))
        for weights in self.weights:
            scores = np.column_stack(
                (scores, _predict(features.beside(scores), weights))
            )
        return scores.tolist()


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Train a chain on `categories`, in order, using the 0/1 columns of those names in `labels`.

    A null label excludes the example from that category only. Duplicate rows for a document are
    reduced to the maximum label and a single text. Labels with no matching document are ignored.
    A category with no positive examples, such as with empty input, always predicts 0.
    """
    max_labels = F.array(
        *(F.max((labels[name].cast("int") > 0).cast("double")) for name in categories)
    )
    filled_labels = F.transform(
        max_labels, lambda label: F.coalesce(label, F.lit(float("nan")))
    )
    labelled = labels.groupBy(id_column()).agg(filled_labels.alias("labels"))
    matched = labelled.join(docs.select(id_column()), "doc_id", "semi")
    sample = materialize(
        matched.orderBy(F.xxhash64("doc_id")).limit(config.max_examples)
    )
    texts = docs.select(id_column(), text_column()).join(F.broadcast(sample), "doc_id")
    examples = materialize(
        texts.groupBy("doc_id", "labels").agg(F.max("text").alias("text"))
    )
    return _train_on_sample(examples, list(categories), config)


def _train_on_sample(
    examples: DataFrame, categories: list[str], config: TrainingConfig
) -> ClassifierChain:
    width = len(categories)
    counts = materialize(_term_counts(examples, width))
    negative_totals = _count_labels(examples, width, 0)

    def select_terms(counts: DataFrame, positives: DataFrame) -> np.ndarray:
        totals = zip(_count_labels(positives, width, 1), negative_totals)
        return _select_significant_terms(counts, totals, config.terms_per_category)

    def fit_with_terms(terms: HashIndex) -> ClassifierChain:
        features, targets = _collect_examples(examples, terms, width)
        return ClassifierChain(categories, terms, fit_chain(features, targets, config))

    chain = fit_with_terms(HashIndex(select_terms(counts, examples)))
    for _ in range(config.searches - 1):
        false_negatives = materialize(_find_false_negatives(examples, chain))
        fn_counts = _term_counts(false_negatives, width).drop("no")
        selected = select_terms(
            fn_counts.join(counts.drop("yes"), ["term", "category"]), false_negatives
        )
        if np.isin(selected, chain.terms.keys).all():
            break
        chain = fit_with_terms(HashIndex(np.concatenate((chain.terms.keys, selected))))
    return chain


def fit_chain(
    features: SparseMatrix, targets: np.ndarray, config: TrainingConfig
) -> list[np.ndarray]:
    """Fit one weight vector per column of `targets`, where NaN marks a missing label."""
    folds = np.arange(len(targets)) % config.folds
    term_count = features.shape[1] - _NUM_STYLE_FEATURES
    chain = []
    for position, labels in enumerate(targets.T, start=1):
        has_label = ~np.isnan(labels)
        chain.append(_fit(features, term_count, labels, has_label, config.penalty))
        if position < targets.shape[1]:
            out_of_fold = np.zeros(len(labels))
            for fold in range(config.folds):
                train_mask = has_label & (folds != fold)
                weights = _fit(features, term_count, labels, train_mask, config.penalty)
                out_of_fold[folds == fold] = _predict(features, weights)[folds == fold]
            features = features.beside(out_of_fold[:, None])
    return chain


def _fit(
    features: SparseMatrix,
    term_count: int,
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a logistic regression, penalising discriminative terms less (Wang and Manning, 2012)."""
    positive = train_mask & (labels == 1)
    negative = train_mask & (labels == 0)
    if not positive.any():
        return np.zeros(features.shape[1])

    def smoothed_frequency(mask: np.ndarray) -> np.ndarray:
        doc_counts = np.bincount(
            features.columns, mask[features.rows], features.shape[1]
        )
        return doc_counts / max(mask.sum(), 1) + 1 / train_mask.sum()

    penalties = penalty / (
        np.log(smoothed_frequency(positive) / smoothed_frequency(negative)) ** 2 + 0.01
    )
    penalties[term_count:] = _STYLE_PENALTY
    return fit_logistic(features, labels, train_mask, penalties)


def _predict(features: SparseMatrix, weights: np.ndarray) -> np.ndarray:
    """Predict probabilities, returning 0 for empty rows or when all weights are zero."""
    has_words = np.bincount(features.rows, features.values != 0, features.shape[0]) > 0
    return sigmoid(features.times(weights)) * has_words * weights.any()


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every term occurrence, whole words before prefixes."""
    text_ids = words.owners()
    occurrences = [(text_ids, words.hashes())]
    for size in _PREFIX_BYTES:
        is_longer = words.ends - words.starts > size
        starts = words.starts[is_longer]
        occurrences.append(
            (text_ids[is_longer], ~span_hashes(words.data, starts, starts + size))
        )
    return tuple(map(np.concatenate, zip(*occurrences)))


def _extract_features(texts: pa.Array, terms: HashIndex) -> SparseMatrix:
    """Build log-scaled term counts, then bias, log length, type-token ratio and letter ratio."""
    words = split_normalized_words(texts)
    text_ids, hashes = _extract_terms(words)
    positions, term_ids = terms.find(hashes)
    cells, counts = np.unique(text_ids[positions] << 32 | term_ids, return_counts=True)
    shape = len(texts), len(terms.keys)
    term_features = SparseMatrix(
        cells >> 32, cells & 0xFFFFFFFF, np.log1p(counts), shape
    )

    whole_words = slice(len(words.starts))
    distinct = (
        sorted_unique(
            text_ids[whole_words] << 40 | (hashes[whole_words] >> 24).view(np.int64)
        )
        >> 40
    )
    type_token_ratio = np.bincount(distinct, minlength=len(texts)) / np.maximum(
        words.counts, 1
    )
    letters = np.bincount(text_ids[whole_words], words.ends - words.starts, len(texts))
    log_length = np.log1p(words.counts)
    return term_features.beside(
        np.column_stack(
            (
                words.counts > 0,
                log_length,
                type_token_ratio,
                letters / np.diff(words.offsets),
            )
        )
    )


def _label_matrix(labels: pa.Array, width: int) -> np.ndarray:
    return labels.flatten().to_numpy().reshape(-1, width)


def _count_labels(examples: DataFrame, width: int, label: int) -> Sequence[int]:
    """Count the examples with the given label in each category."""
    return examples.agg(
        *(F.count_if(F.col("labels")[n] == label) for n in range(width))
    ).first()


def _find_false_negatives(examples: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return the examples with a false negative, with all their other labels set to NaN."""

    def keep_false_negative(label: Column, probability: Column) -> Column:
        return F.when((label == 1) & (probability < 0.5), label).otherwise(float("nan"))

    is_positive = F.array_contains("labels", 1.0)
    labels = F.zip_with(
        "labels", F.map_values(chain.probabilities()), keep_false_negative
    )
    return examples.where(is_positive).withColumn("labels", labels).where(is_positive)


def _term_counts(examples: DataFrame, width: int) -> DataFrame:
    """Count positive (`yes`, minimum 2) and negative (`no`) documents by `term` and `category`."""

    def count_documents(batch: pa.RecordBatch) -> dict:
        text_ids, hashes = _extract_terms(split_normalized_words(batch["text"]))
        codes, terms = pd.factorize(hashes)
        term_doc_pairs = sorted_unique(codes << 32 | text_ids)
        counts = {"term": terms.view(np.int64)}
        for n, labels in enumerate(_label_matrix(batch["labels"], width).T):
            for name, value in ((f"yes{n}", 1), (f"no{n}", 0)):
                matching = term_doc_pairs[labels[term_doc_pairs & 0xFFFFFFFF] == value]
                counts[name] = np.bincount(matching >> 32, minlength=len(terms))
        return counts

    names = [f"{prefix}{n}" for n in range(width) for prefix in ("yes", "no")]
    schema = ", ".join(f"{name} long" for name in ["term", *names])
    sums = (F.sum(name).alias(name) for name in names)
    counts = map_slices(examples, count_documents, schema).groupBy("term").agg(*sums)
    structs = (
        F.expr(f"struct({n} AS category, yes{n} AS yes, no{n} AS no)")
        for n in range(width)
    )
    return counts.select("term", F.inline(F.array(*structs))).where("yes > 1")


def _select_significant_terms(
    counts: DataFrame, totals: Iterable[tuple[int, int]], terms_per_category: int
) -> np.ndarray:
    """Select the terms most significantly overrepresented in each category's positive examples.

    `totals` holds the positive and negative example counts for each category.
    """
    selected, pos, neg = [], F.col("yes"), F.col("no")
    for category, (total_pos, total_neg) in enumerate(totals):
        candidates = counts.where(
            (F.col("category") == category) & (pos * total_neg > neg * total_pos)
        )
        scored = candidates.select(
            "term", _g_statistic(pos, neg, total_pos, total_neg).alias("g")
        )
        ranked = scored.where(F.col("g") >= _SIGNIFICANCE_THRESHOLD).orderBy(
            F.desc("g"), "term"
        )
        selected += [term for term, _ in ranked.limit(terms_per_category).collect()]
    return np.array(selected, np.int64).view(np.uint64)


def _g_statistic(pos: Column, neg: Column, total_pos: int, total_neg: int) -> Column:
    """Compute the log-likelihood ratio statistic of a 2x2 term-label contingency table."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * F.log(F.greatest(count, F.lit(1))) for count in counts)

    total = F.lit(total_pos + total_neg)
    cells = sum_xlogx(pos, neg, total_pos - pos, total_neg - neg, total)
    return 2 * (
        cells
        - sum_xlogx(pos + neg, total - pos - neg, F.lit(total_pos), F.lit(total_neg))
    )


def _collect_examples(
    examples: DataFrame, terms: HashIndex, width: int
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the bounded sample's features and labels, ordered deterministically by id hash."""

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        features = _extract_features(batch["text"], terms)
        order = np.argsort(features.rows, kind="stable")
        offsets = sizes_to_offsets(np.bincount(features.rows))
        return {
            "doc_id": batch["doc_id"],
            "labels": batch["labels"],
            "columns": pa.ListArray.from_arrays(offsets, features.columns[order]),
            "values": pa.ListArray.from_arrays(offsets, features.values[order]),
        }

    schema = (
        "doc_id long, labels array<double>, columns array<long>, values array<double>"
    )
    features_df = map_slices(examples, featurize_batch, schema).withColumn(
        "doc_id", F.xxhash64("doc_id")
    )
    table = features_df.toArrow().sort_by("doc_id")
    _, labels, columns, values = (column.combine_chunks() for column in table.columns)
    row_ids = offsets_to_segment_ids(
        sizes_to_offsets(columns.value_lengths().to_numpy())
    )
    shape = len(table), len(terms.keys) + _NUM_STYLE_FEATURES
    features = SparseMatrix(
        row_ids, columns.flatten().to_numpy(), values.flatten().to_numpy(), shape
    )
    return features, _label_matrix(labels, width)
