"""Predefined queries over a directory of Parquet tables: `documents`, `labels` and `benchmark`.

Each query takes `(spark, data_dir)` and applies one operator to all rows with production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import mark_contamination
from starloom.llm.language import train_language_profiles
from starloom.llm.language_model import score_documents
from starloom.llm.license_texts import SOFTWARE_NAMES, TEMPLATES
from starloom.llm.licenses import scan_licenses
from starloom.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from starloom.llm.packing import pack_pieces
from starloom.llm.repeats import remove_duplicate_spans
from starloom.llm.tokens import tokenize_into_pieces
from starloom.llm.toxicity import ClassifierChain, train_chain
from starloom.sources.raw import table_path

SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and best match score.

    Rows are evaluated independently, including those with a null or duplicate id.
    """
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    similarities = F.transform(
        "matches", lambda match: 1 - match.edits / match.item_words
    )
    return mark_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_matches"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_plan(read_corpus_table(spark, data_dir))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from profile training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    prediction = (
        train_language_profiles(docs.filter(~held_out)).identify().alias("nearest")
    )
    return docs.select("doc_id", held_out.alias("held_out"), prediction).select(
        "doc_id", "held_out", F.col("nearest.lang").alias("lang_pred"), "nearest.score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses per document. The `base` columns cover only plain software license names."""
    scanned = read_corpus_table(spark, data_dir).select(
        "doc_id", scan_licenses().alias("scan")
    )
    template_ids = [TEMPLATES.index(template) for template in SOFTWARE_NAMES]
    base_matches = F.filter(
        "scan.findings", lambda match: match["template"].isin(template_ids)
    )

    def concat_distinct(labels: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "scan.n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        concat_distinct(base_matches["label"]).alias("base_labels"),
        concat_distinct("scan.findings.label").alias("labels"),
        F.coalesce(F.array_max("scan.findings.coverage"), F.lit(0.0)).alias("score"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines and passages seen earlier, and what was cut."""
    deduped = remove_duplicate_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    removed_chars = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduped.withColumns(
        {"has_repeats": removed_chars > 0, "removed_chars": removed_chars}
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model, holding out one of seven folds from training."""
    return score_documents(
        read_corpus_table(spark, data_dir), training=~_in_fold(2, of=7)
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `toxic` flag and its toxicity probability as `score`."""
    docs = read_corpus_table(spark, data_dir)
    chain = train_toxicity_chain(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", chain.probabilities()["toxic"].alias("score"))
    return scored.select("doc_id", F.expr("score >= 0.5 AS toxic"), "score")


def train_toxicity_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Train a classifier chain on `quality` and `toxic` labels to predict `junk`, then `toxic`."""
    targets = labels.select("doc_id", F.expr("1 - quality AS junk"), "toxic")
    return train_chain(docs, targets, ["junk", "toxic"])


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by id CRC32, reproducible in any tool. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
