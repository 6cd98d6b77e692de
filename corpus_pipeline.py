"""Pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the Parquet tables `documents`,
`labels` and `benchmark`. Every stage except the last preserves its input columns. Each result is
materialized to shared storage, so losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.batches import unique_column_name, release_executor_heaps
from starloom.llm.decontamination import drop_contaminated, mark_contamination
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.queries import packing_plan, read_corpus_table, train_toxicity_chain
from starloom.llm.repeats import remove_duplicate_spans
from starloom.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a classifier chain trained on `labels`.

    Rows are classified independently. Null and empty texts are kept, and nothing is dropped if
    there are no toxic labels.
    """
    return train_toxicity_chain(docs, read_corpus_table(spark, sf_dir, "labels")).drop(
        docs, "toxic"
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, and one row per ID.

    Texts with no words never count as near-duplicates, and rows with a null ID are kept.
    """
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated lines and passages, update `n_chars`, and drop what has nothing left.

    Rows that nothing was cut from, null and empty texts among them, stay as they are. A row that
    has a repeat and also holds an item of `benchmark` goes whole: the cut could leave too little
    of the item for the next stage to find.
    """
    spans_col = unique_column_name(docs, "_spans")
    contaminated_col = unique_column_name(docs, "_quoting")
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    marked_df = mark_contamination(docs, benchmark, matches=contaminated_col)
    deduped_df = remove_duplicate_spans(
        marked_df.withColumn(contaminated_col, F.size(contaminated_col) > 0),
        spans=spans_col,
    )
    is_unchanged = F.size(spans_col) == 0
    deduped_df = deduped_df.filter(
        is_unchanged | ((F.col("text") != "") & ~F.col(contaminated_col))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(length)
        )
    return deduped_df.drop(spans_col, contaminated_col)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a `benchmark` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A null or empty text yields one end token."""
    # Free memory before every worker loads the tokenizer.
    release_executor_heaps(spark)
    return packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeats),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order to `documents`. An empty table produces an empty result."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
