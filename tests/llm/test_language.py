import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.language import train_language_profiles
from tests.llm.support import documents
from tests.support import make_df, rows

EXAMPLES = [
    (
        "en",
        "the weather was fine and they walked through the old town with their children",
    ),
    (
        "de",
        "das Wetter war schön und sie gingen mit ihren Kindern durch die alte Stadt",
    ),
    ("ru", "погода была хорошая и они гуляли с детьми по старому городу"),
]


def make_labelled_df(spark, *examples):
    return make_df(spark, "lang string, text string", *examples)


def identify_languages(profiles, docs):
    return rows(
        docs.select("doc_id", profiles.identify().alias("found")), "doc_id", "found.*"
    )


def test_score_approximates_trigram_cosine_similarity(spark):
    def extract_trigrams(text):
        padded = f" {text.lower()} "
        return {padded[n : n + 3] for n in range(len(padded) - 2)}

    texts = [
        "they walked with the children",
        "sie gingen durch die Stadt",
        "они гуляли по городу",
    ]
    profiles = train_language_profiles(make_labelled_df(spark, *EXAMPLES))
    predictions = identify_languages(profiles, documents(spark, texts))
    for (_, lang, score), text, example in zip(
        predictions, texts, EXAMPLES, strict=True
    ):
        doc_ngrams = extract_trigrams(text)
        train_ngrams = extract_trigrams(example[1])
        assert lang == example[0]
        assert score == pytest.approx(
            len(doc_ngrams & train_ngrams)
            / (len(doc_ngrams) * len(train_ngrams)) ** 0.5,
            abs=0.05,
        )


def test_handles_edge_cases_in_training_and_prediction(spark):
    edge_cases = [
        (None, "no language"),
        ("xx", None),
        ("yy", "123"),
        *EXAMPLES,
        *EXAMPLES,
    ]
    examples = make_labelled_df(
        spark, *edge_cases, ("en-copy", EXAMPLES[0][1]), ("en-copy", EXAMPLES[0][1])
    )
    profiles = train_language_profiles(examples.withColumn("bundle", F.lit(0)))
    assert profiles.languages == ["de", "en", "en-copy", "ru"]
    assert np.array_equal(
        profiles.prototypes, train_language_profiles(examples.coalesce(1)).prototypes
    )

    digit_padded_text = "1 " * 800_000 + "ПО СТАРОМУ ГОРОДУ"
    texts = [None, "", "42 ... ́", digit_padded_text, (4, "the town"), (4, "the town")]
    predictions = identify_languages(profiles, documents(spark, texts, clashing=True))
    assert predictions[:3] == [(doc_id, "und", 0.0) for doc_id in range(3)]
    assert [lang for _, lang, _ in predictions[3:]] == ["ru", "en", "en"]


def test_empty_training_set_predicts_und_and_max_languages_is_enforced(spark):
    profiles = train_language_profiles(make_labelled_df(spark))
    assert identify_languages(profiles, documents(spark, ["words"])) == [
        (0, "und", 0.0)
    ]
    assert identify_languages(profiles, documents(spark, [])) == []
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_profiles(make_labelled_df(spark, *EXAMPLES), max_languages=2)
