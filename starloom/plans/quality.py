"""Data quality checks for each layer, and diagnostic reports for investigating failures."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import surrogate_key
from starloom.functions.predicates import any_of, matching_labels
from starloom.operators.checks import (
    AcceptedValues,
    Check,
    Relationship,
    RowCheck,
    Unique,
    find_rule_violations,
    not_null,
    positive_value,
    find_duplicate_keys,
)
from starloom.operators.monitoring import freshness
from starloom.operators.sets import union_with_label
from starloom.operators.staging import StagingSpec, stage, find_unparseable_values
from starloom.plans import contracts
from starloom.plans.dimensions import CUSTOMERS, PRODUCTS, Dimension
from starloom.plans.staging import (
    ADDRESS_COLUMNS,
    FEED_STAGING,
    stage_latest_employees,
    stg_location,
)
from starloom.plans.star import FOREIGN_KEYS, Star

# The sales regions.
REGIONS = ("East", "West", "Central", "South")
# Employee statuses: active, terminated, on leave and standby. The marts do not accept standby.
STAGING_STATUS_CHECK = AcceptedValues("status", ("A", "T", "L/A", "SB"))
MART_STATUS_CHECK = AcceptedValues("status", ("A", "T", "L/A"))
LOCATION_REGION_CHECK = AcceptedValues("region", REGIONS)

# Columns that must be non-null in every staged row.
REQUIRED_ORDER_COLUMNS = [
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "emp_id",
    "country_region",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
]
REQUIRED_EMPLOYEE_COLUMNS = [
    "emp_id",
    "first_name",
    "last_name",
    "age",
    "hire_date",
    "status",
]

STALE_AFTER = timedelta(hours=24)

ORDER_RULES = [
    RowCheck("positive_sales", "sales", "sales <= 0"),
    RowCheck("positive_quantity", "quantity", "quantity <= 0"),
    RowCheck("ships_after_order", "ship_date", "ship_date < order_date"),
]


def _not_null_checks(columns: Iterable[str], but: Sequence[str] = ()) -> list[RowCheck]:
    return [not_null(name) for name in columns if name not in but]


_POSITIVE_AMOUNT_CHECKS = [positive_value("sales"), positive_value("quantity")]
_UNIQUE_FACT_KEY_CHECK = Unique("fct_primary_key", screened=True)

STAGING_CHECKS = {
    "stg_orders": [
        *_not_null_checks(REQUIRED_ORDER_COLUMNS),
        Unique("order_id"),
        *_POSITIVE_AMOUNT_CHECKS,
    ],
    "stg_employees": [
        *_not_null_checks(REQUIRED_EMPLOYEE_COLUMNS),
        Unique("emp_id"),
        STAGING_STATUS_CHECK,
    ],
    "stg_location": _not_null_checks(ADDRESS_COLUMNS),
}

# Audit checks that the fact table must pass before it is published.
FACT_CHECKS = [
    *_not_null_checks(contracts.FACT_ORDERS, but=["customer_id"]),
    _UNIQUE_FACT_KEY_CHECK,
    Unique("order_id"),
    *_POSITIVE_AMOUNT_CHECKS,
]

DIMENSION_CHECKS = {
    "dim_customers_history": _not_null_checks(contracts.DIM_CUSTOMERS_HISTORY),
    "dim_products_history": _not_null_checks(contracts.DIM_PRODUCTS_HISTORY),
    "dim_products_current": [
        *_not_null_checks(
            contracts.DIM_PRODUCTS_HISTORY, but=["is_current", "updated_at"]
        ),
        Unique("prod_surr_id"),
    ],
    "dim_employees_history": [
        *_not_null_checks(contracts.DIM_EMPLOYEES_HISTORY),
        MART_STATUS_CHECK,
    ],
    "dim_employees_current": [
        *_not_null_checks(
            contracts.DIM_EMPLOYEES_HISTORY, but=["is_current", "updated_at"]
        ),
        Unique("emp_surr_id"),
        Unique("emp_id"),
        MART_STATUS_CHECK,
    ],
    "dim_location": [
        *_not_null_checks(contracts.DIM_LOCATION),
        Unique("location_surr_id"),
        LOCATION_REGION_CHECK,
    ],
    "dim_date": [
        *_not_null_checks(contracts.DIM_DATE, but=["date_day"]),
        Unique("date_id"),
    ],
}


def published_fact_checks(star: Star) -> list[Check]:
    """Return the primary key and referential integrity checks for the published fact table."""
    relationships = [
        Relationship(foreign_key, star[foreign_key.table])
        for foreign_key in FOREIGN_KEYS
    ]
    return [not_null("fct_primary_key"), _UNIQUE_FACT_KEY_CHECK, *relationships]


def build_staging_models(
    raw_orders: DataFrame,
    raw_employees: DataFrame,
    staging: Mapping[str, StagingSpec] = FEED_STAGING,
) -> dict[str, DataFrame]:
    """Build the models validated by `STAGING_CHECKS`, using only the latest employee extract."""
    return {
        "stg_orders": stage(raw_orders, staging["orders"]),
        "stg_employees": stage_latest_employees(raw_employees, staging["employees"]),
        "stg_location": stg_location(raw_orders),
    }


def check_order_freshness(
    raw_orders: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Report freshness per run, warning if the latest `updated_at` is older than `STALE_AFTER`."""
    return freshness(raw_orders, "updated_at", "loaded_at", run_times, STALE_AFTER)


def find_cast_failures(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each raw value that staging cannot parse, with its row count and first load time."""
    failures_by_feed = {
        feed: find_unparseable_values(raw_df, FEED_STAGING[feed])[
            "column_name", "raw_value", "loaded_at"
        ]
        for feed, raw_df in raw_feeds.items()
    }
    return (
        union_with_label("feed", failures_by_feed)
        .groupBy("feed", "column_name", "raw_value")
        .agg(
            F.count("*").alias("row_count"), F.min("loaded_at").alias("first_loaded_at")
        )
    )


def find_null_violations(orders: DataFrame) -> DataFrame:
    """Return staged orders with nulls in required columns, which are listed in `null_columns`."""
    null_conditions = {
        name: not_null(name).is_broken() for name in REQUIRED_ORDER_COLUMNS
    }
    return orders.filter(any_of(null_conditions.values())).select(
        "row_id",
        "order_id",
        "loaded_at",
        matching_labels(null_conditions).alias("null_columns"),
    )


def rule_violations(orders: DataFrame) -> DataFrame:
    """Return one row per staged order and violated rule in `ORDER_RULES`."""
    projected = orders.select(
        "row_id", "order_id", "order_date", "ship_date", "sales", "quantity"
    )
    return find_rule_violations(projected, ORDER_RULES)


def duplicate_keys(staged: DataFrame, key: str) -> DataFrame:
    """Return duplicate natural key values. `distinct_rows` is 1 if the rows were only re-sent."""
    compare_columns = staged.drop(key, "updated_at", "loaded_at").columns
    return find_duplicate_keys(staged, [key], compare_columns).selectExpr(
        f"string({key}) AS key_value", "row_count", "variants AS distinct_rows"
    )


def find_key_conflicts(dimension: Dimension, source_df: DataFrame) -> DataFrame:
    """Return the dimension keys whose source rows have conflicting attribute values."""
    conflicts = find_duplicate_keys(
        source_df, dimension.key, dimension.attributes
    ).filter("variants > 1")
    key = F.array(*[F.col(name).cast("string") for name in dimension.key])
    return conflicts.select(
        F.get(key, 0).alias("key_id"),
        F.get(key, 1).alias("key_name"),
        "variants",
        "row_count",
    )


def find_key_collisions(raw_orders: DataFrame) -> DataFrame:
    """Return surrogate keys shared by distinct inputs, with the dimension name in `recipe`."""

    def find_collisions(hash_columns: Sequence[str]) -> DataFrame:
        return (
            raw_orders.groupBy(*hash_columns)
            .count()
            .groupBy(surrogate_key(*hash_columns).alias("surrogate_key"))
            .agg(F.count("*").alias("combinations"), F.sum("count").alias("row_count"))
            .filter(F.col("combinations") > 1)
        )

    key_definitions = {
        "customer": CUSTOMERS.hashed,
        "product": PRODUCTS.hashed,
        "location": ADDRESS_COLUMNS,
    }
    return union_with_label(
        "recipe",
        {name: find_collisions(columns) for name, columns in key_definitions.items()},
    )


def find_unaccepted_values(df: DataFrame, check: AcceptedValues) -> DataFrame:
    """Return the check's violations as `found_value` and `row_count`, whichever column it tests."""
    return check.violations(df).toDF("found_value", "row_count")
