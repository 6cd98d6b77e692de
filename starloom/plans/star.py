"""Star schema definition: the foreign keys from the order fact table to its dimensions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame

from starloom.functions.casts import INTEGER
from starloom.operators.staging import StagingSpec, stage
from starloom.operators.star import DimensionRole
from starloom.plans.calendar import dim_date
from starloom.plans.dimensions import CUSTOMERS, EMPLOYEES, PRODUCTS, dim_location
from starloom.plans.facts import fact_orders
from starloom.plans.staging import ORDERS, stage_latest_employees

FACT_TABLE = "fact_orders"

ORDER_DATE = DimensionRole("order_date", "order_date_id", "dim_date", "date_id")
SHIP_DATE = DimensionRole("ship_date", "ship_date_id", "dim_date", "date_id")
CUSTOMER = DimensionRole(
    "customer", "cust_surr_id", "dim_customers_current", "cust_surr_id", hashed=True
)
ACCOUNT = DimensionRole(
    "account", "customer_id", "dim_customers_current", "customer_id"
)
PRODUCT = DimensionRole(
    "product", "prod_surr_id", "dim_products_current", "prod_surr_id", hashed=True
)
LOCATION = DimensionRole(
    "location", "location_surr_id", "dim_location", "location_surr_id", hashed=True
)
# `emp_id` is a raw string in the fact table but an integer in the dimension, so the join casts it.
EMPLOYEE = DimensionRole(
    "employee", "emp_id", "dim_employees_current", "emp_id", INTEGER.read_sql
)

FOREIGN_KEYS = (ORDER_DATE, SHIP_DATE, CUSTOMER, ACCOUNT, PRODUCT, LOCATION, EMPLOYEE)
STAR_TABLES = (FACT_TABLE, *dict.fromkeys(role.table for role in FOREIGN_KEYS))

# Fact and dimension DataFrames keyed by table name, either persisted or computed on the fly.
Star = Mapping[str, DataFrame]


class StoredStar(dict[str, DataFrame]):
    """A star schema backed by plain Parquet scans, so table sizes and row positions are known."""


class InitialBuildStar(Star):
    """The star schema an initial build would publish, computed directly from the raw feeds.

    Each table's query plan is built lazily on first access.
    """

    def __init__(
        self,
        raw_orders: DataFrame,
        raw_employees: DataFrame,
        staging: StagingSpec = ORDERS,
    ):
        staged_orders = stage(raw_orders, staging)
        models: dict[str, Callable[[], DataFrame]] = {
            FACT_TABLE: lambda: fact_orders(staged_orders),
            ORDER_DATE.table: lambda: dim_date(raw_orders.sparkSession),
            CUSTOMER.table: lambda: CUSTOMERS.keyed_extract(staged_orders),
            PRODUCT.table: lambda: PRODUCTS.keyed_extract(raw_orders),
            LOCATION.table: lambda: dim_location(raw_orders),
            EMPLOYEE.table: lambda: EMPLOYEES.keyed_extract(
                stage_latest_employees(raw_employees)
            ),
        }
        self._models = {table: cache(model) for table, model in models.items()}

    def __getitem__(self, table: str) -> DataFrame:
        return self._models[table]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._models)

    def __len__(self) -> int:
        return len(self._models)
