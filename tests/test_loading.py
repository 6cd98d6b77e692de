import os
from datetime import UTC
from pathlib import Path

import pytest

from starloom.jobs.load import load_feed, read_ledger, read_raw_table
from starloom.queries.loading import csv_bad_lines, file_load_ledger
from starloom.schema import create_local_df
from starloom.sources import landing
from tests.odd_tables import write_tables
from tests.support import (
    assert_same_rows,
    at,
    column,
    csv_header,
    csv_line,
    write_landing_csv,
    order,
    rows,
)


def arrives(path, arrived_at):
    epoch_seconds = arrived_at.replace(tzinfo=UTC).timestamp()
    os.utime(path, (epoch_seconds, epoch_seconds))


def test_lines_round_trip_across_chunks_and_input_splits(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(landing, "LINES_PER_CHUNK", 40)
    configure({"spark.sql.files.maxPartitionBytes": "150"})
    texts = [
        "",
        " padded ",
        'é,"\\"',
        "a line that is a good deal longer than the others",
    ]
    lines = [
        ("big 100%.csv", at(2), line_no, texts[line_no % 4])
        for line_no in range(1, 101)
    ]
    lines += [("big 100%.csv", at(3), 1, "sent again")]

    landing.write_deliveries(
        create_local_df(spark, reversed(lines), landing.LINES_SCHEMA), str(tmp_path)
    )
    assert landing.list_files(spark, str(tmp_path)).count() == 4
    assert_same_rows(landing.read_lines(spark, str(tmp_path)).collect(), lines)
    sizes = rows(
        landing.list_deliveries(spark, str(tmp_path)), "arrived_at", "size_bytes"
    )
    assert sizes == [
        (at(2), sum(len(line[3].encode()) + 1 for line in lines[:100])),
        (at(3), 11),
    ]
    for path, size in rows(
        landing.list_deliveries(spark, str(tmp_path)), "path", "size_bytes"
    ):
        chunks = Path(path.removeprefix("file:")).glob("chunk=*/*.txt")
        assert sum(chunk.stat().st_size for chunk in chunks) == size


def test_malformed_file_is_fully_rejected_then_loaded_after_fix_then_skipped(
    warehouse, tmp_path
):
    csv_path = tmp_path / "orders 1+2.csv"
    for day, extra_lines in [(2, ["cut,short"]), (3, ["", "  "]), (4, [])]:
        write_landing_csv(
            csv_path,
            order("A"),
            order("B", city='St. "Elm", North'),
            extra_lines=extra_lines,
        )
        arrives(csv_path, at(day))
        warehouse = warehouse.reopened()
        load_feed(warehouse, "orders", str(tmp_path))

    assert rows(read_ledger(warehouse).drop("feed", "file_name")) == [
        (at(2), "rejected", 3, 1, 0),
        (at(3), "loaded", 2, 0, 2),
        (at(4), "skipped", 2, 0, 0),
    ]
    assert rows(
        read_raw_table(warehouse, "orders"),
        "order_id",
        "city",
        "loaded_at",
        "file_name",
    ) == [
        ("A", "Elm", at(3), csv_path.name),
        ("B", 'St. "Elm", North', at(3), csv_path.name),
    ]


def test_selected_files_can_be_loaded_first(warehouse, tmp_path):
    for year in ("2017", "2018"):
        write_landing_csv(tmp_path / f"{year}.csv", order(year))
    load_feed(warehouse, "orders", str(tmp_path), only=["2017.csv"])
    assert column(read_raw_table(warehouse, "orders"), "order_id") == ["2017"]
    load_feed(warehouse, "orders", str(tmp_path))
    assert column(read_raw_table(warehouse, "orders"), "order_id") == ["2017", "2018"]


def test_read_lines_handles_bom_and_crlf(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        "header\n\nlast", encoding="utf-8-sig", newline="\r\n"
    )
    lines = rows(
        landing.read_lines(spark, str(tmp_path), crlf=True), "line_no", "line_text"
    )
    assert lines == [(1, "header"), (2, ""), (3, "last")]


def test_arrival_times_are_utc_regardless_of_session_timezone(
    spark, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    write_landing_csv(tmp_path / "orders.csv", order())
    arrives(tmp_path / "orders.csv", at(2))
    assert column(landing.list_files(spark, str(tmp_path)), "arrived_at") == [at(2)]


def test_load_interrupted_before_commit_can_be_retried(
    warehouse, tmp_path, monkeypatch
):
    def interrupt_commit(*_):
        raise InterruptedError

    write_landing_csv(tmp_path / "orders.csv", order())
    monkeypatch.setattr(warehouse, "commit", interrupt_commit)
    with pytest.raises(InterruptedError):
        load_feed(warehouse, "orders", str(tmp_path))

    reopened_warehouse = warehouse.reopened()
    assert read_raw_table(reopened_warehouse, "orders").isEmpty()
    load_feed(reopened_warehouse, "orders", str(tmp_path))
    assert column(read_ledger(reopened_warehouse), "rows_loaded") == [1]
    assert read_raw_table(reopened_warehouse, "orders").count() == 1


def test_field_parsing_is_independent_of_line_length(warehouse, tmp_path):
    raw_to_parsed = {
        '"Ada"x': "Adax",
        '"Ada" ': "Ada ",
        ' "Ada"': ' "Ada"',
        '"A""da"x""': 'A"dax""',
    }
    lines = [
        csv_line(order(customer_name="NAME", product_name=product)).replace(
            "NAME", raw_field
        )
        for raw_field in raw_to_parsed
        for product in ("short", "long" * 6000)
    ]
    write_landing_csv(
        tmp_path / "orders.csv", order(customer_name=None), extra_lines=lines
    )
    load_feed(warehouse, "orders", str(tmp_path))
    names = column(read_raw_table(warehouse, "orders"), "customer_name")
    assert names == [*sorted(2 * list(raw_to_parsed.values())), None]


def test_validator_and_ledger_agree_on_carriage_returns_and_empty_file_name(
    spark, tmp_path
):
    header = csv_header(order())
    valid_line = csv_line(order())
    files = {
        "": [header, valid_line],
        "returns.csv": [header, f"{valid_line}\r", "\r", valid_line],
    }
    lines = [
        (name, at(2), *line)
        for name in files
        for line in enumerate(files[name], start=1)
    ]
    write_tables(tmp_path, {"order_file_lines": lines})
    assert rows(
        csv_bad_lines(spark, str(tmp_path)), "file_name", "line_no", "reason"
    ) == [
        ("returns.csv", 2, "bad_timestamp"),
        ("returns.csv", 3, "too_few_fields"),
    ]
    ledger_rows = rows(
        file_load_ledger(spark, str(tmp_path)), "file_name", "status", "bad_lines"
    )
    assert ledger_rows == [("", "loaded", 0), ("returns.csv", "rejected", 2)]


def test_paginated_deliveries_all_load_in_order(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr("starloom.jobs.load.DELIVERIES_PER_PAGE", 2)
    for arrived_at, name in [
        (1, "[a].csv"),
        (1, "{b,c}*.csv"),
        (1, "é%20.csv"),
        (2, "a.csv"),
    ]:
        write_landing_csv(tmp_path / f"arrived_at={arrived_at}" / name, order(name))
    write_landing_csv(tmp_path / "arrived_at=3" / "[a].csv", order("sent again"))
    load_feed(warehouse, "orders", str(tmp_path))
    loaded_rows = rows(read_raw_table(warehouse, "orders"), "order_id", "file_name")
    assert loaded_rows == [
        (name, name) for name in ("[a].csv", "a.csv", "{b,c}*.csv", "é%20.csv")
    ]
    assert column(read_ledger(warehouse), "status") == ["loaded"] * 4 + ["skipped"]
