"""Corpus pipeline tests. The corpus, including its toxic word, is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_random_text,
    replace_random_words,
)
from tests.support import column, make_df, rows

LABELS = "doc_id bigint, quality int, toxic int"
BENCHMARK = "item_id bigint, text string"


def write_corpus(corpus_dir, **tables):
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_clean_and_edge_case_rows(
    spark, tmp_path
):
    passage = make_random_text("passage", 60)
    item = make_random_text("item", 30)
    clean = {n: make_random_text(n, 80) for n in range(100)} | {
        100: None,
        101: "",
        102: make_random_text(102, 100_000),
    }
    toxic = {n: f"{make_random_text(n, 80)} grobnak grobnak" for n in range(200, 230)}
    injected = {
        300: replace_random_words(clean[1], 1, 0),
        301: f"{make_random_text(301, 40)} {passage}",
        302: f"{passage} {make_random_text(302, 40)}",
        303: passage,
        304: f"{make_random_text(304, 40)} {replace_random_words(item, 3, 0)}",
    }
    texts = [*(clean | toxic | injected).items(), (2, clean[2]), (None, "no id")]
    docs = documents(spark, texts, clashing=True).withColumn(
        "n_chars", F.expr("bigint(len(text))")
    )
    labels = [
        (n, None if n % 7 else 1, int(n in toxic)) for n in clean | toxic if n % 5
    ]
    tables = {
        "labels": make_df(spark, LABELS, *labels),
        "benchmark": make_df(spark, BENCHMARK, (1, item)),
    }
    corpus_dir = write_corpus(tmp_path, **tables)
    schema = docs.dtypes
    dropped_ids = {}

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_ids = column(docs, "doc_id")
        docs = materialize(stage(spark, docs, corpus_dir))
        dropped_ids[name] = set(input_ids) - set(column(docs, "doc_id"))
        assert docs.dtypes == schema
    assert dropped_ids == {
        "toxicity": set(toxic),
        "near_dedup": {300},
        "substring_dedup": {303},
        "decontamination": {304},
    }

    expected = clean | {
        301: injected[301],
        302: make_random_text(302, 40),
        None: "no id",
    }
    lengths = {
        doc_id: None if text is None else len(text) for doc_id, text in expected.items()
    }
    assert rows(docs) == [
        (doc_id, text, *CONFLICTING_COLUMNS, lengths[doc_id])
        for doc_id, text in expected.items()
    ]
    assert column(
        pack_stage(spark, docs, corpus_dir).filter("piece = 0"), "doc_id"
    ) == list(expected)


@pytest.mark.parametrize(
    "line_words", [(14, 22, 7), (5, 28, 4)], ids=["long rest", "short rest"]
)
def test_drops_all_contaminated_documents_when_inner_line_is_duplicated(
    spark, tmp_path, line_words
):
    item = "\n".join(make_random_text(f"line{size}", size) for size in line_words)
    texts = [
        f"{make_random_text(n, 30)} {item} {make_random_text(n + 10, 30)}"
        for n in range(2)
    ] + [make_random_text(2, 80)]
    corpus_dir = write_corpus(tmp_path, benchmark=make_df(spark, BENCHMARK, (1, item)))
    deduplicated_df = materialize(
        corpus_pipeline.without_repeats(spark, documents(spark, texts), corpus_dir)
    )
    assert column(
        corpus_pipeline.without_benchmark(spark, deduplicated_df, corpus_dir), "doc_id"
    ) == [2]


def test_deduplication_keeps_one_copy_of_repeated_benchmark_item(spark, tmp_path):
    item = make_random_text("item", 60)
    texts = [
        f"{make_random_text(n, 30)} {item} {make_random_text(n + 10, 30)}"
        for n in range(3)
    ] + [make_random_text(3, 80)]
    corpus_dir = write_corpus(tmp_path, benchmark=make_df(spark, BENCHMARK, (1, item)))
    deduplicated_df = corpus_pipeline.without_repeats(
        spark, documents(spark, texts), corpus_dir
    )
    assert rows(deduplicated_df, "doc_id", "text") == [(0, texts[0]), (3, texts[3])]


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    empty_tables = {
        "labels": make_df(spark, LABELS),
        "benchmark": make_df(spark, BENCHMARK),
    }
    corpus_dir = write_corpus(tmp_path, documents=documents(spark, []), **empty_tables)
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()
