"""Helpers for building small test corpora. All text is synthetic."""

import os
import re
import zlib
from pathlib import Path
from random import Random

import duckdb

from starloom.schema import create_local_df

# Names that collide with the operators' output and temporary columns.
CONFLICTING_COLUMNS = [
    "text_hash",
    "digest",
    "rank",
    "variant",
    "score",
    "kept",
    "_found",
    "_number",
    "a.b",
]


def sample_dir(scale="sf0.001"):
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def make_random_text(seed, num_words, vocabulary=5000):
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, count, seed):
    """Return `text` with `count` randomly chosen words replaced by new ones."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def ascii_words(text):
    return [
        word.decode() for word in re.findall(rb"\S+", (text or "").encode().lower())
    ]


def documents(spark, texts, clashing=False):
    """Build a multi-partition DataFrame from (doc_id, text) pairs or texts numbered from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS if clashing else [], "string")
    schema = {"doc_id": "bigint", "text": "string", **extra_columns}
    return create_local_df(
        spark, [(*pair, *extra_columns) for pair in pairs], schema
    ).coalesce(3)


def run_sql(data_dir, statement):
    """Query the documents and pages in `data_dir` with DuckDB and return (column names, rows)."""
    with duckdb.connect() as db:
        db.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for path in (
            Path(data_dir, f"{table}.parquet") for table in ("documents", "pages")
        ):
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                db.read_parquet(str(files)).create_view(path.stem)
        result = db.execute(statement)
        return [column[0] for column in result.description], result.fetchall()
