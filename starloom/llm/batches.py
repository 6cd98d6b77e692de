"""Helpers for running vectorized text operations in Spark tasks on size-bounded Arrow slices.

Texts are never split, so a text larger than the target size produces an oversized slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starloom.llm.arrays import sizes_to_offsets, run_start_mask

SLICE_BYTES = 1 << 20


def id_column() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_column(text: Column | str = "text") -> Column:
    """Return the text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias("text")


def iter_slice_ranges(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive row ranges, each holding about `slice_bytes` of text."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    bounds = [
        *np.flatnonzero(run_start_mask(byte_offsets // slice_bytes)).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices based on the byte size of their `text` column."""
    for batch in batches:
        release_freed_memory()
        yield from (
            batch[rows] for rows in iter_slice_ranges(batch["text"], slice_bytes)
        )
    release_freed_memory()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of a DataFrame with a `text` column.

    `func` returns a dict of output columns and may produce any number of rows.
    """
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(batches, slice_bytes):
            yield pa.record_batch(func(batch_slice), schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    func: Callable[[pa.Array], object], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply `func` to slices of texts as an Arrow UDF, with one `return_type` value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[rows]), arrow_type) for rows in iter_slice_ranges(texts)
        ]
        release_freed_memory()
        return pa.concat_arrays(chunks)

    return F.arrow_udf(process_batch, return_type)(text_column(text))


def release_freed_memory() -> None:
    """Return unused Arrow memory to the OS.

    Workers are reused across tasks, so both allocators would otherwise stay at their peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def release_executor_heaps(spark: SparkSession) -> None:
    """Request JVM garbage collection on the executors to release heap left over from shuffles.

    This frees memory for a subsequent step that mostly allocates in the Python workers.
    """
    cores = spark.sparkContext.defaultParallelism
    gc_df = spark.range(0, cores, 1, cores).selectExpr(
        "reflect('java.lang.System', 'gc')"
    )
    gc_df.write.format("noop").mode("append").save()


def arrow_schema(schema: str) -> pa.Schema:
    return pa.schema(list(to_arrow_type(DataType.fromDDL(schema))))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
