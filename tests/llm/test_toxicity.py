"""Toxicity classifier tests. The toxic words are synthetic placeholders."""

from random import Random

import numpy as np
import pytest

from starloom.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from starloom.llm.toxicity import TrainingConfig, fit_chain, train_chain
from tests.llm.support import CONFLICTING_COLUMNS, documents, make_random_text
from tests.support import column, make_df, rows

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def example(number):
    rng = Random(number)
    is_insult = rng.random() < 0.15
    is_threat = rng.random() < 0.1
    toxic_words = [f"grobnak{rng.randrange(999)}"] * 2 * is_insult + [
        "zarplug"
    ] * is_threat
    return " ".join([make_random_text(number, 10 + number % 50), *toxic_words]), [
        is_insult,
        is_threat,
        is_insult or is_threat,
    ]


def matrix_from_dense(values):
    empty = np.zeros(0, np.int64)
    return SparseMatrix(empty, empty, empty, (len(values), 0)).beside(values)


@pytest.fixture(scope="module")
def chain(spark):
    texts, targets = zip(*map(example, range(600)))
    labels = [
        (
            n,
            *(
                None if n % 9 == category else int(target)
                for category, target in enumerate(doc_targets)
            ),
        )
        for n, doc_targets in enumerate(targets)
    ]
    labels += [
        *labels[:5],
        (None, 1, 1, 1),
        (600, 0, 0, 0),
        (601, 0, 0, 0),
        (9999, 1, 1, 1),
    ]
    docs = documents(
        spark, [*texts, None, "", (0, texts[0]), (None, "x")], clashing=True
    )
    return train_chain(
        docs,
        make_df(spark, LABELS_SCHEMA, *labels),
        CATEGORIES,
        TrainingConfig(max_examples=500),
    )


def test_generalises_to_unseen_documents_and_word_forms(spark, chain):
    texts, targets = zip(*map(example, range(1000, 1300)))
    predictions = rows(documents(spark, texts).select("doc_id", chain.probabilities()))
    assert [
        [probabilities[name] > 0.5 for name in CATEGORIES]
        for _, probabilities in predictions
    ] == list(targets)


@pytest.mark.parametrize("searches, caught", [(1, [0]), (2, [0, 1])])
def test_additional_search_detects_rare_toxic_terms_masked_by_common_ones(
    spark, searches, caught
):
    suffixes = (
        ["zarplug"] * 100 + [f"vexum{n} vexum{n + 9}" for n in range(5)] + [""] * 200
    )
    docs = documents(
        spark,
        [f"{make_random_text(n, 30)} {suffix}" for n, suffix in enumerate(suffixes)],
    )
    labels_df = make_df(
        spark,
        "doc_id bigint, toxic int",
        *enumerate(int(bool(suffix)) for suffix in suffixes),
    )
    model = train_chain(docs, labels_df, ["toxic"], TrainingConfig(searches=searches))
    unseen_texts = [
        f"{make_random_text(-1, 30)} {suffix}"
        for suffix in ("zarplug", "vexum77 vexum78", "")
    ]
    flagged_df = documents(spark, unseen_texts).filter(
        model.probabilities()["toxic"] >= 0.5
    )
    assert column(flagged_df, "doc_id") == caught


def test_edge_case_rows_are_filtered_independently(spark, chain):
    long_text = make_random_text(1, 250_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        *[(4, make_random_text(2, 30))] * 2,
        (None, make_random_text(3, 30)),
    ]
    toxic_rows = [(5, long_text + " zarplug" * 5), (None, "grobnak1 grobnak2")]
    filtered_df = chain.drop(
        documents(spark, toxic_rows + clean_rows, clashing=True), "toxic"
    )
    assert rows(filtered_df) == [(*row, *CONFLICTING_COLUMNS) for row in clean_rows]


@pytest.mark.parametrize(
    "texts", [[], ["zarplug", None]], ids=["empty", "nothing toxic"]
)
def test_drops_no_rows_without_positive_examples(spark, texts):
    docs = documents(spark, texts)
    model = train_chain(
        docs, make_df(spark, LABELS_SCHEMA, (0, 0, None, 0)), CATEGORIES
    )
    assert rows(model.drop(docs, "toxic")) == rows(docs)


def test_downstream_model_gives_low_weight_to_overfitted_upstream_model():
    labels = np.random.default_rng(1).integers(0, 2, 200).astype(float)
    one_hot_features = matrix_from_dense(
        np.column_stack((np.eye(200), np.ones((200, 4))))
    )
    _, downstream_weights = fit_chain(
        one_hot_features,
        np.column_stack((labels, labels)),
        TrainingConfig(penalty=0.001),
    )
    assert downstream_weights[-1] < 1


def test_fitted_weights_minimise_regularised_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(400, 5))
    train_mask = np.arange(400) % 4 > 0
    labels = (rng.random(400) < sigmoid(features @ [2, -1, 0, 0, 3])).astype(float)
    weights = fit_logistic(matrix_from_dense(features), labels, train_mask, np.ones(5))
    gradient = (
        features[train_mask].T @ (sigmoid(features @ weights) - labels)[train_mask]
        + weights
    )
    assert np.abs(gradient).max() < 0.2
