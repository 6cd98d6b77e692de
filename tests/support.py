"""Helpers for building test inputs and comparing results. All people and places are fictional."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb

from starloom.schema import create_local_df
from starloom.sources.raw import RAW_TABLES


def at(day, hour=0):
    """Return a datetime in January 2019."""
    return datetime(2019, 1, day, hour)


def order(order_id="A", **changes):
    """Return a valid raw order row, with optional column overrides."""
    return {
        "row_id": "1",
        "order_id": order_id,
        "order_date": "2018-03-05",
        "ship_date": "2018-03-08",
        "ship_mode": "Ground",
        "customer_id": "C-1",
        "customer_name": "Ada",
        "sales_agent_id": "7",
        "country_region": "Norland",
        "city": "Elm",
        "state": "Vale",
        "postal_code": "15401",
        "region": "East",
        "product_id": "P-1",
        "category": "Garden",
        "sub_category": "Hoses",
        "product_name": "Long hose",
        "sales": "10.00",
        "quantity": "2",
        "cost_percent": "0.5",
        "updated_at": at(1),
        "loaded_at": at(2),
    } | changes


def employee(emp_id="7", **changes):
    """Return a valid raw employee row, with optional column overrides."""
    return {
        "emp_id": emp_id,
        "name": "Bo",
        "surname": "Lind",
        "level": "Senior",
        "state": "Vale",
        "age": "40",
        "hire_date": "2010-05-01",
        "job_title": "Clerk",
        "status": "A",
        "updated_at": at(1),
        "loaded_at": at(2),
    } | changes


def raw_orders(spark, *orders):
    return create_local_df(
        spark, [list(row.values()) for row in orders], RAW_TABLES["raw_orders"]
    )


def raw_employees(spark, *employees):
    return create_local_df(
        spark, [list(row.values()) for row in employees], RAW_TABLES["raw_employees"]
    )


def make_df(spark, schema, *data):
    """Create a DataFrame from a 'name type, name type' schema string and one tuple per row."""
    return create_local_df(
        spark, data, dict(field.split() for field in schema.split(", "))
    )


def csv_line(row):
    """Serialize a raw row as a CSV line, omitting the last column (`loaded_at`)."""
    fields = ["" if value is None else str(value) for value in list(row.values())[:-1]]
    return ",".join(
        '"' + f.replace('"', '""') + '"' if set(f) & set(',"') else f for f in fields
    )


def csv_header(row):
    return ",".join(list(row)[:-1])


def write_landing_csv(path, *raw_rows, extra_lines=()):
    """Write a CSV file with a header and the given rows to a landing directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [csv_header(raw_rows[0]), *map(csv_line, raw_rows), *extra_lines]
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def column(df, name):
    return [value for (value,) in rows(df, name)]


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the raw tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as conn:
        for table in RAW_TABLES:
            conn.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
                table
            )
        result = conn.execute(statement)
        return [field[0] for field in result.description], result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates. Floats use 11 significant digits."""

    def count_rows(records):
        return Counter(tuple(map(_normalize_value, row)) for row in records)

    unexpected = count_rows(actual) - count_rows(expected)
    missing = count_rows(expected) - count_rows(actual)
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:3]}, lacking {list(missing)[:3]}"


def _normalize_value(value):
    return f"{value + 0:.11g}" if isinstance(value, float) else value
