"""The landing zone: folders of delivered text files, read as numbered lines.

A delivery is identified by its file name and arrival time. Three layouts are supported:

    orders.csv                                        arrival time is the modification time, in UTC
    arrived_at=<microseconds>/orders.csv              lets a re-sent file coexist with the original
    arrived_at=<microseconds>/file_name=named-orders.csv/chunk=<n>/<any name>

The last layout splits a file into chunks of `LINES_PER_CHUNK` lines for parallel writes.
The `named-` prefix distinguishes an empty file name from a null one.
A delivery must appear atomically: write it under a name that starts with `_`, then rename it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.scratch import materialize

DELIVERY_KEY = ["file_name", "arrived_at"]
LINES_SCHEMA = {
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "line_no": "bigint",
    "line_text": "string",
}
LINES_PER_CHUNK = 1_000_000

# Lines are LF-delimited. A carriage return is treated as data unless the reader sets `crlf`.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_NAMED = "named-"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's delivery key, path, size and modification time without reading the file."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    metadata_df = files_df.select(
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.col("_metadata.file_path").alias("uri"),
    )
    return metadata_df.select(*_delivery_key_columns(), "*").drop("uri")


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Like `list_files`, but a chunked delivery is one row whose `path` is the chunks' folder."""
    delivery_path = F.regexp_replace(
        "path", r"(/file_name=[^/]+)/chunk=\d+/[^/]+$", "$1"
    ).alias("path")
    aggregates = F.sum("size_bytes").alias("size_bytes"), F.max("modified_at").alias(
        "modified_at"
    )
    deliveries_df = (
        list_files(spark, folder).groupBy(*DELIVERY_KEY, delivery_path).agg(*aggregates)
    )
    return deliveries_df.select(*DELIVERY_KEY, "size_bytes", "path", "modified_at")


def read_lines(spark: SparkSession, folder: str, crlf: bool = False) -> DataFrame:
    """Read all files in the folder as numbered lines matching `LINES_SCHEMA`."""
    return number_lines(materialize(read_text(spark, [folder], crlf)))


def read_text(
    spark: SparkSession, paths: Iterable[str], crlf: bool = False
) -> DataFrame:
    """Read lines from files and folders, ready to be materialized and passed to `number_lines`."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return add_split_position(
        add_file_metadata(spark.read.text(escaped_paths, **TEXT_OPTIONS), crlf)
    )


def add_file_metadata(text: DataFrame, crlf: bool = False) -> DataFrame:
    """Add source file and input split metadata to the lines of a batch or streaming text source.

    Set `crlf` to strip the trailing carriage return from Windows line endings.
    """
    strip_cr_sql = r"if(endswith(value, '\r'), left(value, len(value) - 1), value)"
    return text.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.expr(strip_cr_sql if crlf else "value").alias("line_text"),
    )


def add_split_position(lines: DataFrame) -> DataFrame:
    """Add a `position` that increments within each input split. Call this before any shuffle."""
    return lines.withColumn("position", F.monotonically_increasing_id())


def number_lines(lines: DataFrame) -> DataFrame:
    """Convert positions within input splits to 1-based line numbers per delivery.

    Only per-split line counts are combined, so no task has to process a whole file.
    `lines` is scanned twice, so its positions must be deterministic.
    """
    split_key = ["uri", "modified_at", "split_start"]
    splits_df = lines.groupBy(*split_key).agg(
        F.min("position").alias("first_position"), F.count("*").alias("line_count")
    )
    file_window = Window.partitionBy("uri").orderBy("split_start")
    lines_before = F.sum("line_count").over(file_window) - F.col("line_count")
    chunk = F.coalesce(_extract_partition_value("chunk").cast("bigint"), F.lit(0))
    offset = chunk * LINES_PER_CHUNK + lines_before + 1 - F.col("first_position")
    offsets_df = splits_df.select(
        "uri", "split_start", *_delivery_key_columns(), offset.alias("shift")
    )
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    joined_df = lines.join(materialize(offsets_df), ["uri", "split_start"])
    return joined_df.select(
        *DELIVERY_KEY, line_no, *lines.drop(*split_key, "position").columns
    )


def first_line_numbers(lines: DataFrame) -> DataFrame:
    """Return each delivery's `first_line_no`, since archived line numbers may not start at 1."""
    return lines.groupBy(*DELIVERY_KEY).agg(F.min("line_no").alias("first_line_no"))


def write_deliveries(lines: DataFrame, folder: str) -> None:
    """Append archived `LINES_SCHEMA` rows to `folder`, one UTF-8 file per delivery and chunk."""
    partition_cols = ["arrived_at", "file_name", "chunk"]
    chunked_df = lines.join(
        materialize(first_line_numbers(lines)), DELIVERY_KEY
    ).selectExpr(
        f"(arrived_at - {_EPOCH}) DIV INTERVAL 1 MICROSECOND AS arrived_at",
        f"'{_NAMED}' || file_name AS file_name",
        f"(line_no - first_line_no) DIV {LINES_PER_CHUNK} AS chunk",
        "line_no",
        "line_text",
    )
    sorted_df = chunked_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "line_no"
    )
    sorted_df.drop("line_no").write.mode("append").partitionBy(*partition_cols).text(
        folder
    )


def _delivery_key_columns() -> list[Column]:
    """Derive `file_name` and `arrived_at` from the `uri` and `modified_at` columns."""
    basename = _unescape(F.substring_index("uri", "/", -1))
    partition_file_name = _unescape(_unescape(_extract_partition_value("file_name")))
    file_name = F.coalesce(
        F.regexp_replace(partition_file_name, f"^{_NAMED}", ""), basename
    )
    partition_micros = _extract_partition_value("arrived_at").cast("bigint")
    arrival_micros = F.coalesce(partition_micros, F.unix_micros("modified_at"))
    arrived_at = F.expr(_EPOCH) + arrival_micros * F.expr("INTERVAL 1 MICROSECOND")
    return [file_name.alias("file_name"), arrived_at.alias("arrived_at")]


def _extract_partition_value(name: str) -> Column:
    return F.nullif(F.regexp_extract("uri", f"/{name}=([^/]+)/", 1), F.lit(""))


def _unescape(text: Column) -> Column:
    """Percent-decode a URI or partition folder name, preserving literal plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
