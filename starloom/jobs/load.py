"""Load CSV deliveries into the raw tables, atomically and at most once per file name.

Every delivery is recorded in its feed's ledger with one of three statuses:

    loaded     the earliest delivery of this file name with no malformed lines
    rejected   contains a malformed line, so no rows were loaded; it can be resent
    skipped    an earlier delivery of this file name was already loaded
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.times import timestamp_literal
from starloom.operators.sets import union_with_label, union_all
from starloom.scratch import materialize
from starloom.session import run_concurrently
from starloom.sources import csv
from starloom.sources.changes import compact_version, prepare_append
from starloom.sources.landing import (
    DELIVERY_KEY,
    list_deliveries,
    number_lines,
    read_text,
)
from starloom.sources.raw import FEED_FIELDS
from starloom.sources.warehouse import Warehouse

LEDGER_SCHEMA = {
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "status": "string",
    "data_lines": "bigint",
    "bad_lines": "bigint",
    "rows_loaded": "bigint",
}
# Maximum number of deliveries read and committed in one batch.
DELIVERIES_PER_PAGE = 10_000


def load_landing(
    warehouse: Warehouse,
    landing_dir: str,
    only: Collection[str] | None = None,
    crlf: bool = False,
) -> None:
    """Run `load_feed` on the `orders` and `employees` folders of a landing area."""
    load = partial(load_feed, warehouse, only=only, crlf=crlf)
    run_concurrently(
        warehouse.spark,
        *[partial(load, feed, f"{landing_dir}/{feed}") for feed in FEED_FIELDS],
    )


def load_feed(
    warehouse: Warehouse,
    feed: str,
    folder: str,
    only: Collection[str] | None = None,
    crlf: bool = False,
) -> None:
    """Validate the folder's deliveries that are not yet in the ledger, and load the accepted ones.

    No other files are opened. If `only` is set, other file names are left for a later load. Set
    `crlf` to allow Windows line endings. The ledger and the raw table are committed atomically.
    """
    ledger_df = warehouse.read(f"{feed}_ledger", if_missing=LEDGER_SCHEMA)
    pending_df = list_deliveries(warehouse.spark, folder).join(
        ledger_df, DELIVERY_KEY, "left_anti"
    )
    if only is not None:
        pending_df = pending_df.filter(F.col("file_name").isin(list(only)))
    for paths in _paginate_paths(pending_df):
        _load_text(warehouse, feed, read_text(warehouse.spark, paths, crlf))


def read_raw_table(warehouse: Warehouse, feed: str) -> DataFrame:
    """Read a feed's raw table, including each row's delivery timestamp and source file name."""
    schema = {**FEED_FIELDS[feed], "loaded_at": "timestamp_ntz", "file_name": "string"}
    return warehouse.read(f"raw_{feed}", if_missing=schema)


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the union of all feed ledgers."""
    return union_with_label(
        "feed",
        {feed: warehouse.read(f"{feed}_ledger", LEDGER_SCHEMA) for feed in FEED_FIELDS},
    )


def _paginate_paths(pending_df: DataFrame) -> Iterator[list[str]]:
    """Yield file paths in arrival order, up to `DELIVERIES_PER_PAGE` deliveries at a time."""
    deliveries_df = remaining_df = pending_df.groupBy(*DELIVERY_KEY).agg(
        F.collect_list("path").alias("paths")
    )
    sort_key = F.struct("arrived_at", "file_name")
    while page := remaining_df.orderBy(sort_key).limit(DELIVERIES_PER_PAGE).collect():
        yield [path for delivery in page for path in delivery.paths]
        if len(page) < DELIVERIES_PER_PAGE:
            return
        last_key = F.struct(
            timestamp_literal(page[-1].arrived_at), F.lit(page[-1].file_name)
        )
        remaining_df = deliveries_df.filter(sort_key > last_key)


def _load_text(warehouse: Warehouse, feed: str, text_df: DataFrame) -> None:
    """Parse complete deliveries once, then commit their ledger entries and accepted rows."""
    fields = FEED_FIELDS[feed]
    ledger_table = f"{feed}_ledger"
    raw_table = f"raw_{feed}"
    parsed_df = csv.parse_lines(text_df, fields).withColumn("is_blank", csv.is_blank())
    lines_df = number_lines(materialize(parsed_df.drop("line_text")))
    lines_df = lines_df.withColumn("is_data", csv.is_data(F.col("is_blank")))

    ledger = warehouse.version(ledger_table, if_missing=LEDGER_SCHEMA)
    new_entries = warehouse.write(
        ledger_table, _build_ledger_entries(lines_df, warehouse.scan(ledger))
    )
    accepted_df = warehouse.scan(new_entries).filter(F.col("status") == "loaded")
    valid_df = csv.select_valid_rows(
        lines_df.filter("is_data").join(accepted_df, DELIVERY_KEY, "left_semi"), fields
    )
    ledger = compact_version(warehouse, ledger_table, ledger.plus(new_entries))
    warehouse.commit(
        {
            ledger_table: ledger,
            raw_table: prepare_append(warehouse, raw_table, valid_df),
        }
    )


def _build_ledger_entries(lines_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    deliveries_df = lines_df.groupBy(*DELIVERY_KEY).agg(
        F.count_if("is_data").alias("data_lines"),
        F.count_if(F.col("is_data") & F.col("reason").isNotNull()).alias("bad_lines"),
    )
    # Treat already loaded files as valid deliveries with a null arrival time, so they sort first.
    loaded_files_df = ledger_df.filter(F.col("status") == "loaded").select(
        "file_name", "bad_lines"
    )
    arrival_window = Window.partitionBy("file_name").orderBy(
        F.asc_nulls_first("arrived_at")
    )
    is_valid = F.col("bad_lines") == 0
    already_loaded = F.bool_or(is_valid).over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    status = (
        F.when(already_loaded, "skipped").when(is_valid, "loaded").otherwise("rejected")
    )
    return (
        union_all([deliveries_df, loaded_files_df])
        .withColumn("status", status)
        .filter(F.col("arrived_at").isNotNull())
        .withColumn("rows_loaded", F.expr("if(status = 'loaded', data_lines, 0)"))
        .select(*LEDGER_SCHEMA)
    )
