"""The command line. A command exits with 1 when it finds fault with the data."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.folders import Folder
from starloom.functions.times import time_sql
from starloom.jobs.build import Build, loaded_feeds
from starloom.jobs.build_log import CHECKS_TABLE, FRESHNESS_TABLE, read_log
from starloom.jobs.checks import check_warehouse
from starloom.jobs.facts import BY_FACT_KEY, BY_ORDER, backfill_year
from starloom.jobs.load import load_landing, read_ledger
from starloom.jobs.publish import register_staging
from starloom.jobs.settings import ModelSettings
from starloom.jobs.snapshots import SNAPSHOT_REPORT, take_snapshots
from starloom.operators.sets import union_with_label
from starloom.plans.calendar import FIRST_DAY, LAST_DAY, MART_HOLIDAYS, TRUE_HOLIDAYS
from starloom.plans.feeds import Feeds
from starloom.plans.quality import check_order_freshness
from starloom.queries import all_queries, inputs
from starloom.schema import create_local_df
from starloom.scratch import materialize
from starloom.session import build_session
from starloom.sources import csv
from starloom.sources.landing import read_lines
from starloom.sources.raw import FEED_FIELDS
from starloom.sources.warehouse import Warehouse

_MAX_DISPLAY_ROWS = 100
_BUILD_FLAGS = {
    "--full-refresh": "remake the whole fact",
    "--by-order": "let a corrected order replace its old row",
    "--true-ship-date": "show the real ship date in the reports",
    "--per-level": "keep subtotals out of the summary's running measures",
    "--true-holidays": "put movable holidays on their real days",
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    return int(bool(args.command(build_session(), args)))


def validate(spark: SparkSession, args: Namespace) -> bool:
    """List the bad lines and the drifted headers of a landing area, without loading it."""
    bad_lines, drift = {}, {}
    for feed, fields in FEED_FIELDS.items():
        lines = read_lines(spark, f"{args.landing}/{feed}", args.crlf)
        bad_lines[feed] = csv.bad_lines(csv.parse_data_lines(lines, fields))
        drift[feed] = csv.detect_header_drift(lines, fields)
    return _show_violations(union_with_label("feed", bad_lines)) | _show_violations(
        union_with_label("feed", drift)
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the new files of a landing area into the raw tables."""
    warehouse = _open_warehouse(spark, args)
    load_landing(warehouse, args.landing, args.only, args.crlf)
    _show(read_ledger(warehouse).orderBy("arrived_at", ascending=False))


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Capture changes to customers, products and employees between two builds."""
    warehouse = _open_warehouse(spark, args)
    reports = take_snapshots(warehouse, _resolve_feeds(warehouse, args), args.run_at)
    _show(create_local_df(spark, reports, SNAPSHOT_REPORT))


def build(spark: SparkSession, args: Namespace) -> bool:
    """Advance the snapshots and the fact, run all checks, and publish if the fact is sound."""
    warehouse = _open_warehouse(spark, args)
    settings = ModelSettings(
        grain=BY_ORDER if args.by_order else BY_FACT_KEY,
        true_ship_date=args.true_ship_date,
        per_level=args.per_level,
        holidays=TRUE_HOLIDAYS if args.true_holidays else MART_HOLIDAYS,
        calendar_span=args.calendar,
    )
    feeds = _resolve_feeds(warehouse, args)
    Build(warehouse, feeds, args.run_at, args.full_refresh, settings).run()
    if args.raw:
        folder = Folder(spark, args.raw).path
        raw = {
            feed: inputs.get_raw_table_version(folder, f"raw_{feed}")
            for feed in FEED_FIELDS
        }
        register_staging(warehouse, raw, feeds.staging)
    this_run = f"run_at = {time_sql(args.run_at)}"
    entry = read_log(warehouse).filter(this_run)
    if entry.isEmpty():
        raise SystemExit(
            f"Nothing was built: a run later than {args.run_at} has already finished"
        )
    _show(entry)
    _show(warehouse.read(FRESHNESS_TABLE).filter(this_run))
    _show_violations(warehouse.read(CHECKS_TABLE).filter(f"{this_run} AND NOT passed"))
    return not entry.first().published


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one order year, unless the fact is built --by-order. The next build publishes it."""
    warehouse = _open_warehouse(spark, args)
    backfill_year(warehouse, _resolve_feeds(warehouse, args), args.run_at, args.year)


def check(spark: SparkSession, args: Namespace) -> bool:
    """Show how fresh the orders are, and list the declared checks that fail."""
    warehouse = _open_warehouse(spark, args)
    feeds = _resolve_feeds(warehouse, args)
    _show(check_order_freshness(feeds.orders, [args.run_at]))
    return _show_violations(
        check_warehouse(warehouse, feeds, args.run_at).filter("NOT passed")
    )


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no table uses any more. Run it while no job is writing."""
    for folder in _open_warehouse(spark, args).unused_folders():
        print(folder)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of raw Parquet tables."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _build_parser() -> ArgumentParser:
    on_warehouse = ArgumentParser(add_help=False)
    on_warehouse.add_argument(
        "warehouse", help="the folder that holds all stored tables"
    )
    on_warehouse.add_argument(
        "--name", default="retail", help="prefix of the catalog namespaces"
    )
    on_landing = ArgumentParser(add_help=False)
    on_landing.add_argument(
        "landing", help="a folder with the folders orders and employees"
    )
    on_landing.add_argument(
        "--crlf", action="store_true", help="lines may end as on Windows"
    )
    as_run = ArgumentParser(add_help=False, parents=[on_warehouse])
    as_run.add_argument(
        "--raw", help="a folder of raw Parquet tables to use, not the loaded ones"
    )
    as_run.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=datetime.now(UTC).replace(tzinfo=None),
        help="the run's time in UTC; give the same again to restart a run (default: now)",
    )
    as_run.add_argument(
        "--date-format", help="the pattern of the feeds' dates, such as M/d/yyyy"
    )
    as_run.add_argument(
        "--text-postal-codes", action="store_true", help="keep leading zeros"
    )

    parser = ArgumentParser(prog="starloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command: Callable, *parents: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, parents=list(parents)
        )
        added.set_defaults(command=command)
        return added

    add(validate, on_landing)
    loading = add(load, on_warehouse, on_landing)
    loading.add_argument(
        "--only", nargs="+", metavar="FILE_NAME", help="leave all other files"
    )
    add(snapshot, as_run)
    building = add(build, as_run)
    for switch, purpose in _BUILD_FLAGS.items():
        building.add_argument(switch, action="store_true", help=purpose)
    building.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=(FIRST_DAY, LAST_DAY),
        metavar=("FIRST_DAY", "LAST_DAY"),
        help="the span of the calendar, which the first run and each full refresh make",
    )
    add(backfill, as_run).add_argument("year", type=int)
    add(check, as_run)
    add(unused, on_warehouse)
    querying = add(query)
    querying.formatter_class = RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in all_queries().items()
    )
    querying.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those below"
    )
    querying.add_argument("data_dir")
    querying.add_argument(
        "--output", help="a new folder for the result, instead of showing it"
    )
    return parser


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name)


def _resolve_feeds(warehouse: Warehouse, args: Namespace) -> Feeds:
    feeds = (
        inputs.read_feeds(warehouse.spark, args.raw)
        if args.raw
        else loaded_feeds(warehouse)
    )
    reading = ModelSettings(args.date_format, args.text_postal_codes)
    return feeds.staged_by(reading.applied_to(feeds.staging))


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_violations(faults: DataFrame) -> bool:
    """Show the faults, and say whether there are any."""
    faults = materialize(faults)
    found = not faults.isEmpty()
    if found:
        _show(faults)
    return found
