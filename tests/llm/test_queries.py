"""Check the built-in queries on the sample tables against SQL, reference code or held-out labels."""

import os
import subprocess
import sys
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from starloom.llm import queries, sql
from starloom.llm.license_texts import TEMPLATES
from starloom.llm.licenses import Chaining, LicenseScanner
from starloom.llm.repeats import Units
from tests.llm.support import run_sql, sample_dir
from tests.llm.test_repeats import reference_remaining_words
from tests.support import rows

SQL_BY_QUERY = {
    queries.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.license_mentions: sql.SOFTWARE_LICENSE_NAMES_SQL,
    queries.document_scores: sql.UNIGRAM_SCORES_SQL,
}


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


def table(data_dir, name):
    return pd.read_parquet(Path(data_dir, f"{name}.parquet"))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    columns, expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert rows(query(spark, data_dir), *columns) == list(
        map(pytest.approx, sorted(expected))
    )


def test_flags_contaminated_documents_with_few_false_positives(spark, data_dir):
    docs = table(data_dir, "documents")
    items = table(data_dir, "benchmark").text
    exact_match_ids = set(
        docs.doc_id[[any(item in text for item in items) for text in docs.text]]
    )
    report_pdf = queries.benchmark_contamination(spark, data_dir).toPandas()
    flagged_ids = set(report_pdf.doc_id[report_pdf.contaminated])
    assert (
        len(report_pdf) == len(docs)
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )


def test_packed_pieces_match_tokenizer_checksums_and_fill_sequences(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )
    expected = [
        (doc.doc_id, start, zlib.crc32(ids[start : start + 2048]))
        for doc in table(data_dir, "documents").itertuples()
        for ids in [
            np.array(
                [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0], "<u4"
            )
        ]
        for start in range(0, len(ids), 2048)
    ]
    packed_df = queries.packed_pieces(spark, data_dir)
    assert rows(packed_df, "doc_id", "start", "ids_crc32") == sorted(expected)
    assert (
        packed_df.selectExpr(
            "sum(length) / 2048 / count(DISTINCT sequence_id)"
        ).first()[0]
        > 0.99
    )


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir):
    predictions_pdf = queries.document_languages(spark, data_dir).toPandas()
    predictions_pdf = predictions_pdf.merge(table(data_dir, "documents"))
    assert predictions_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in predictions_pdf.doc_id
    ]
    assert (predictions_pdf.lang_pred == predictions_pdf.lang)[
        predictions_pdf.held_out
    ].mean() > 0.98
    assert predictions_pdf.score.between(0, 1).all()


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    docs = queries.read_corpus_table(spark, sample_dir("sf0.1"))
    labels_df = queries.read_corpus_table(spark, sample_dir("sf0.1"), "labels")
    chain = queries.train_toxicity_chain(docs, labels_df.where("doc_id % 4 != 0"))
    held_out_df = docs.join(labels_df.where("doc_id % 4 = 0"), "doc_id")
    is_flagged = chain.probabilities()["toxic"] >= 0.5
    predictions_pdf = held_out_df.select(
        "toxic", is_flagged.alias("flagged")
    ).toPandas()
    assert predictions_pdf.flagged[predictions_pdf.toxic == 1].mean() > 0.85
    assert predictions_pdf.flagged[predictions_pdf.toxic == 0].mean() < 0.01


def test_no_duplicate_passages_remain(spark, data_dir):
    deduplicated_pdf = queries.texts_without_repeats(spark, data_dir).toPandas()
    joined_pdf = deduplicated_pdf.merge(
        table(data_dir, "documents"), on="doc_id", suffixes=("", "_before")
    )
    assert (
        joined_pdf.text.str.len() + joined_pdf.removed_chars
        == joined_pdf.text_before.str.len()
    ).all()
    word_lists = deduplicated_pdf.text.str.split()
    passages = [
        tuple(words[n : n + 50]) for words in word_lists for n in range(len(words) - 49)
    ]
    ids_with_long_lines_removed = {
        doc.doc_id
        for doc in joined_pdf.itertuples()
        for span in doc.removed_spans
        for line in doc.text_before[span["start"] : span["end"]].split("\n")
        if len(line.split()) >= 20
    }
    assert (
        len(passages) == len(set(passages))
        and 0 < len(ids_with_long_lines_removed) / len(deduplicated_pdf) < 0.3
    )

    joined_pdf = joined_pdf.sort_values("doc_id")
    assert joined_pdf.text.str.split().tolist() == reference_remaining_words(
        joined_pdf.text_before, Units()
    )
    assert (joined_pdf.has_repeats == (joined_pdf.text != joined_pdf.text_before)).all()


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = "import pickle, sys, pyarrow; scan = pickle.load(sys.stdin.buffer)\n"
    script += "print(scan(pyarrow.array(['two words'])))"
    pickled_scan = cloudpickle.dumps(LicenseScanner(TEMPLATES, Chaining()).scan)
    output = subprocess.check_output(
        [sys.executable, "-I", "-c", script], input=pickled_scan, cwd=tmp_path
    )
    assert output.strip() == b"[(2, [])]"
