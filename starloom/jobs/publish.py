"""Write-audit-publish: data is stored and validated before it is published to the marts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from starloom.functions.dates import HolidayRule
from starloom.functions.times import timestamp_literal
from starloom.operators.checks import Check, audit
from starloom.operators.contracts import enforce_contract
from starloom.operators.staging import StagingSpec, build_staging_query
from starloom.operators.star import ROW_POSITION_EXPRS, Report, find_large_dimensions
from starloom.plans import calendar, contracts
from starloom.plans.dimensions import TRACKED_DIMENSIONS
from starloom.plans.facts import ORDER_YEAR
from starloom.plans.reports import detail_report, finance_report
from starloom.plans.staging import ADDRESS_COLUMNS, PRODUCT_COLUMNS
from starloom.plans.star import FACT_TABLE, ORDER_DATE, STAR_TABLES, StoredStar
from starloom.schema import Schema, to_sql_list, create_local_df
from starloom.sources import catalog
from starloom.sources.warehouse import TableVersion, Warehouse

# Catalog layers.
STAGING = "staging"
MARTS = "marts"
FINANCE = "finance"

SUMMARY_TABLE = "fact_agg_summary"
DASHBOARD_TABLE = "dashboard_kpis"
DETAIL_VIEW = "fact_orders_row_level_detail"
FINANCE_VIEW = "vw_orders_finance"
_HISTORY_TABLES = [dimension.history_table for dimension in TRACKED_DIMENSIONS]
MART_TABLES = (*STAR_TABLES, *_HISTORY_TABLES, SUMMARY_TABLE, DASHBOARD_TABLE)

_AUDIT_SCHEMA = {
    "check_name": "string",
    "column_name": "string",
    "failures": "bigint",
    "passed": "boolean",
}


@dataclass(frozen=True)
class Audit:
    """Audit results, with one row per check."""

    results: Sequence[Row]

    @property
    def failed_checks(self) -> int:
        return sum(not result.passed for result in self.results)

    @property
    def passed(self) -> bool:
        return self.failed_checks == 0

    def table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.results, _AUDIT_SCHEMA)


@dataclass(frozen=True)
class Candidate:
    """A stored and audited table version that is not yet visible to readers."""

    table: str
    version: TableVersion
    audit: Audit


def run_audit(df: DataFrame, checks: Sequence[Check]) -> Audit:
    """Run the checks eagerly, collecting only one summary row per check to the driver."""
    return Audit(audit(df, checks).collect())


def write_with_contract(
    warehouse: Warehouse, table: str, df: DataFrame, contract: Schema
) -> DataFrame:
    """Create or replace a table. A contract violation raises `ContractError` before any write."""
    return warehouse.replace(table, enforce_contract(df, contract))


def write_candidate(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    contract: Schema,
    checks: Sequence[Check],
) -> Candidate:
    """Write `df` as an uncommitted version of `table`, and audit the written data."""
    version = warehouse.write(table, enforce_contract(df, contract))
    return Candidate(table, version, run_audit(warehouse.scan(version), checks))


def publish_if_audit_passed(warehouse: Warehouse, candidate: Candidate) -> bool:
    """Publish the candidate if every check passed, and return whether it was published.

    On failure, the table is unchanged and the candidate is saved as `<table>_refused`.
    """
    passed = candidate.audit.passed
    table = candidate.table if passed else f"{candidate.table}_refused"
    warehouse.commit({table: candidate.version})
    return passed


def prepare_calendar(
    warehouse: Warehouse,
    refreshed_at: datetime | None,
    first_day: date = calendar.FIRST_DAY,
    last_day: date = calendar.LAST_DAY,
    holidays: Sequence[HolidayRule] = calendar.MART_HOLIDAYS,
) -> TableVersion:
    """Write a version of `dim_date` and validate it against the sample dates and ISO weeks."""
    calendar_df = calendar.dim_date(warehouse.spark, first_day, last_day, holidays)
    timestamped_df = calendar_df.withColumn(
        "refreshed_at", timestamp_literal(refreshed_at)
    )
    version = warehouse.write(
        "dim_date", enforce_contract(timestamped_df, contracts.DIM_DATE)
    )
    first_error = calendar.find_calendar_errors(warehouse.scan(version)).first()
    if first_error is not None:
        raise ValueError(f"The calendar is wrong about {first_error.date_day}")
    return version


def register_tables(warehouse: Warehouse, tables: Iterable[str]) -> dict[str, str]:
    """Register the current version of each mart table and return its SQL reference.

    The fact table also exposes `order_year`.
    """
    return {
        table: catalog.register_version(
            warehouse,
            table,
            warehouse.version(table),
            ORDER_YEAR if table == FACT_TABLE else None,
        )
        for table in tables
    }


def build_report_query(
    warehouse: Warehouse, report: Report, tables: Mapping[str, str]
) -> str:
    """Build report SQL over registered tables. Order year filters prune fact table partitions."""
    dimensions = {role.table: warehouse.read(role.table) for role in report.roles}
    fact_sql = tables[FACT_TABLE]
    large_dimensions = find_large_dimensions(report.roles, dimensions)
    if report.joined_by_place(large_dimensions):
        version = warehouse.version(FACT_TABLE)
        fact_sql = catalog.register_version(
            warehouse, FACT_TABLE, version, ORDER_YEAR, ROW_POSITION_EXPRS
        )
    year_condition = f"fact.{ORDER_YEAR} = {ORDER_DATE.name}.yr"
    return report.view_query(
        fact_sql, tables, large_dimensions, ORDER_YEAR, {ORDER_DATE: year_condition}
    )


def register_marts(warehouse: Warehouse, true_ship_date: bool = False) -> None:
    """Point the catalog views at the published tables and the reports built on them."""
    tables = register_tables(warehouse, MART_TABLES)
    detail_sql = build_report_query(warehouse, detail_report(true_ship_date), tables)
    finance_sql = build_report_query(warehouse, finance_report(true_ship_date), tables)
    catalog.publish_views(warehouse, MARTS, {DETAIL_VIEW: detail_sql, **tables})
    catalog.publish_views(warehouse, FINANCE, {FINANCE_VIEW: finance_sql})


def register_staging(
    warehouse: Warehouse,
    raw_versions: Mapping[str, TableVersion],
    staging_specs: Mapping[str, StagingSpec],
) -> None:
    """Register staging views over the stored raw tables. Both mappings are keyed by feed."""
    views = {}
    for feed, version in raw_versions.items():
        table = catalog.register_version(warehouse, f"raw_{feed}", version)
        views[f"stg_{feed}"] = build_staging_query(
            table, list(version.schema), staging_specs[feed]
        )
        if feed == "orders":
            views["stg_products"] = (
                f"SELECT DISTINCT {to_sql_list(PRODUCT_COLUMNS)}, updated_at FROM {table}"
            )
            views["stg_location"] = (
                f"SELECT DISTINCT {to_sql_list(ADDRESS_COLUMNS)} FROM {table}"
            )
    catalog.publish_views(warehouse, STAGING, views)


def read_star(warehouse: Warehouse) -> StoredStar:
    """Read the published fact and dimension tables, all from the same release."""
    return StoredStar({table: warehouse.read(table) for table in STAR_TABLES})
