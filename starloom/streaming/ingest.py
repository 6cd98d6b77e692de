"""Streaming ingestion of CSV files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources import csv, landing
from starloom.sources.changes import prepare_append, prepare_appends
from starloom.sources.landing import DELIVERY_KEY, LINES_SCHEMA
from starloom.sources.raw import FEED_FIELDS
from starloom.sources.warehouse import TableVersion, Warehouse
from starloom.streaming.job import StreamJob


def ingest_files(
    warehouse: Warehouse, feed: str, folder: str, crlf: bool = False
) -> StreamJob:
    """Append the first delivery of each file name to `raw_<feed>`, ignoring redeliveries.

    Unlike the batch load, this quarantines only the malformed lines in `<feed>_bad_lines` and
    loads the rest of the file. Use either batch or streaming ingestion for a feed, not both.
    `crlf` allows Windows line endings.
    """
    fields = FEED_FIELDS[feed]
    deliveries_table = f"{feed}_deliveries_read"

    def load_batch(batch: DataFrame) -> dict[str, TableVersion]:
        lines = landing.number_lines(landing.add_split_position(batch))
        processed = warehouse.read(
            deliveries_table,
            if_missing={name: LINES_SCHEMA[name] for name in DELIVERY_KEY},
        )
        first_deliveries = lines.groupBy("file_name").agg(
            F.min("arrived_at").alias("arrived_at")
        )
        new_deliveries = first_deliveries.join(processed, "file_name", "left_anti")
        deliveries_version = prepare_append(warehouse, deliveries_table, new_deliveries)

        lines_to_load = lines.join(
            warehouse.scan(deliveries_version), DELIVERY_KEY, "left_semi"
        )
        parsed = csv.parse_data_lines(lines_to_load, fields).persist()
        rows_by_table = {
            f"raw_{feed}": csv.select_valid_rows(parsed, fields),
            f"{feed}_bad_lines": csv.bad_lines(parsed),
        }
        try:
            return {deliveries_table: deliveries_version} | prepare_appends(
                warehouse, rows_by_table
            )
        finally:
            parsed.unpersist()

    # Effectively disable maxFileAge so files with old modification times are still loaded.
    reader = warehouse.spark.readStream.option("maxFileAge", "36500d")
    stream = landing.add_file_metadata(
        reader.text(folder, **landing.TEXT_OPTIONS), crlf
    )
    return StreamJob(warehouse, f"ingest_{feed}", stream, load_batch)
