"""Small raw tables that cover as many edge cases as possible.

All data is synthetic, and many strings are intentionally malformed. Values are drawn from short
lists so that ties, duplicates, nulls and boundary timestamps are common.
"""

from datetime import datetime
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources.raw import RAW_TABLES
from tests.support import at, csv_header, csv_line, employee, order

# The earliest run sees no data, the second only valid rows, and the last load arrives after all runs.
RUNS = [(at(9), True), (at(1), False), (at(3), False), (at(12), False), (at(6), False)]
DIRTY_LOAD_TIMES = [at(5), at(6), at(8), at(11), at(14)]
UPDATE_TIMESTAMPS = [
    None,
    *map(at, range(1, 15)),
    datetime(2019, 1, 5, 0, 0, 0, 250000),
]

ORDER_VALUES = {
    "row_id": ["2", "10", "9", " +03 ", None, "r1"],
    "order_date": [
        "2019-07-04",
        "2020-12-31",
        "2016-12-31",
        " 2019-03-05 ",
        None,
        "2019-02-29",
    ],
    "ship_date": [
        "2019-07-08",
        "2020-12-31",
        "2021-01-01",
        "2018-03-05",
        None,
        "0000-01-01",
    ],
    "ship_mode": ["ground", "", None],
    "customer_id": ["C-2", "c-1", "C", "C-3", "C-4", "", None],
    "customer_name": ["ada", "Ada ", "1-Ada", "Zoë", "Zoë", "\U0001f600", "￮", None],
    "sales_agent_id": ["007", " 8", "9", "10", "99", "x", "", None],
    "city": ["Elm-North", "North", None],
    "state": ["Vale-Elm", "_null_", None],
    "postal_code": ["05401", "A1B", None],
    "region": ["West", "east", "", None],
    "product_id": ["P-2", "P-3", "Long hose", None],
    "category": ["Kitchen", "garden", None],
    "sub_category": ["Pans", None],
    "product_name": ['Pan, 9" wide', "P-1", "L\\R", None],
    "sales": [
        "10.004",
        "-0.005",
        "0.004",
        ".5",
        "5.",
        "-7.33",
        "9" * 18 + ".99",
        None,
        "1e3",
    ],
    "quantity": ["1", "7", "0", "-1", "1" * 17, None, "2.5"],
    "cost_percent": ["9.994", "0.125", None, "9.995"],
}
EMPLOYEE_VALUES = {
    "name": ["bo", "Cy", None],
    "surname": ["Ek", None],
    "level": ["Junior", None],
    "age": ["41", " 40", None, "old"],
    "hire_date": ["2011-01-01", None, "1/5/2010"],
    "job_title": ["Lead", None],
    "status": ["T", "SB", "L/A", "a", "", None],
}
EMPLOYEE_IDS = [*map(str, range(7, 24)), "007", "x", None]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(data_dir, tables):
    """Write each raw table to Parquet from a list of row tuples. Omitted tables are written empty."""
    for name, columns in RAW_TABLES.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, schema)
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=200)


def make_edge_case_tables(seed=1):
    rng = Random(seed)
    pick = rng.choice

    def sample_overrides(values):
        return {
            name: pick(choices)
            for name, choices in values.items()
            if rng.random() < 0.2
        }

    def sample_timestamps():
        loaded_at = pick(DIRTY_LOAD_TIMES)
        timestamps = [ts for ts in UPDATE_TIMESTAMPS if ts is None or ts <= loaded_at]
        return {
            "updated_at": pick(timestamps[-4:] + timestamps),
            "loaded_at": loaded_at,
        }

    order_ids = [*(f"O-{i}" for i in range(70)), "o-1", "_null_", "", None]
    orders = [order(order_id) for order_id in order_ids[:12]]
    orders += [
        order(pick(order_ids), **sample_overrides(ORDER_VALUES), **sample_timestamps())
        for _ in range(500)
    ]
    orders += [
        order(
            pick(order_ids),
            customer_id=f"R-{rare_id}",
            product_id=f"R-{rare_id}",
            **sample_timestamps(),
        )
        for rare_id in list(range(15)) * 2
    ]
    orders += rng.sample(orders, 40)

    employees = [employee(emp_id) for emp_id in EMPLOYEE_IDS[:10]]
    employees += [employee("7", loaded_at=DIRTY_LOAD_TIMES[-1])]
    for _ in range(110):
        timestamps = {
            "updated_at": pick([*UPDATE_TIMESTAMPS, None, None]),
            "loaded_at": pick(DIRTY_LOAD_TIMES),
        }
        employees.append(
            employee(
                pick(EMPLOYEE_IDS), **sample_overrides(EMPLOYEE_VALUES), **timestamps
            )
        )

    customer_ids = ["C-1", "C-2", "C-3", "nobody"]
    change_times = [at(2), at(14), at(20), at(20)]
    return {
        "raw_orders": [row.values() for row in orders],
        "raw_employees": [row.values() for row in employees],
        "build_runs": RUNS,
        "order_deletions": [
            (pick(order_ids[:-1]), at(rng.randint(4, 14))) for _ in range(40)
        ],
        "customer_renames": [
            (i, pick(customer_ids), pick(["Eve", "Ada", None]), pick(change_times))
            for i in range(8)
        ],
        "title_changes": [
            (i, pick(EMPLOYEE_IDS[:-1]), pick(["Chief", None]), pick(change_times))
            for i in range(20)
        ],
        "order_file_lines": _make_file_lines(rng, order),
        "employee_file_lines": _make_file_lines(rng, employee),
    }


def _make_file_lines(rng, make_row):
    """Build CSV deliveries with IDs starting at 1. Line numbers have gaps and a random offset."""
    ids = iter(range(1, 100))
    header = csv_header(make_row())

    def make_line(timestamp="2019-01-01 00:00:00", state="Vale"):
        return (
            csv_line(make_row(str(next(ids)), updated_at=None, state=state)) + timestamp
        )

    invalid_timestamps = [
        "2019-01-01",
        "2019-02-30 00:00:00",
        "2019-01-01 24:00:00",
        " ",
        '""""',
    ]
    invalid_timestamps += [
        "2019-01-01T00:00:00",
        "2019-01-01 00:00:00.1234567",
        "2019-01-01 00:00:00 ",
    ]
    valid_lines = [
        make_line(),
        "",
        make_line(state='a,"b"'),
        "   ",
        make_line(state="\\"),
        make_line(state=" é "),
    ]
    valid_lines += [
        make_line('"2019-01-01 00:00:00.5'),
        make_line(state=None),
        make_line(),
        make_line(state="c,"),
    ]
    valid_lines += [
        make_line(state="a\rb"),
        make_line(state="#\0"),
        make_line(state="long, " * 4000),
    ]
    valid_lines += [
        make_line(state="a\uffffb"),
        make_line(),
        "\ufeff" + make_line(),
        make_line(state="a\u2028b"),
        make_line(),
    ]
    deliveries = {
        ("a b+c%20é,[1]=:.csv", at(9)): [header.upper(), *valid_lines, valid_lines[0]],
        ("_twice.csv", at(1)): [header.replace("state", '" State "'), make_line()],
        ("_twice.csv", datetime(2019, 1, 1, 0, 0, 0, 1)): [
            header + ",,É",
            make_line(),
            "short",
        ],
        ("repaired.csv", at(2)): [
            header,
            make_line(),
            make_line(","),
            make_line(",,"),
            "\t",
            '"open,' + make_line(),
        ],
        ("repaired.csv", at(7)): [header.replace(",state", ""), make_line()],
        ("Repaired.csv", at(8)): [
            header,
            *map(make_line, ["", '""', '"', *invalid_timestamps]),
        ],
        ("very_wide.csv", at(5)): [header, "," * 30_000],
        ("only_header.csv", at(3)): ['a,"b""c",'],
        ("no_header.csv", at(3)): [make_line(), make_line(), make_line()],
        ("blank_first_line.csv", at(4)): ["", header, make_line()],
    }
    lines = [
        (*delivery, first_line_no + 3 * index, text)
        for delivery, texts in deliveries.items()
        for first_line_no in [rng.choice([-5, 0, 1, 999_990])]
        for index, text in enumerate(texts)
    ]
    return rng.sample(lines, len(lines))
