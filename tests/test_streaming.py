import pytest
from pyspark.errors import StreamingQueryException

from starloom.jobs.load import read_raw_table
from starloom.operators.history import OPEN_END
from starloom.queries.streams import stream_dedupe_orders
from starloom.schema import to_ddl
from starloom.sources.raw import RAW_TABLES
from starloom.streaming import orders
from starloom.streaming.employees import keep_employee_history, read_employee_history
from starloom.streaming.ingest import ingest_files
from starloom.streaming.job import StreamJob
from tests.odd_tables import write_tables
from tests.support import (
    at,
    column,
    write_landing_csv,
    employee,
    order,
    raw_employees,
    raw_orders,
    rows,
)


def read_parquet_stream(spark, folder, table):
    return spark.readStream.schema(to_ddl(RAW_TABLES[table])).parquet(str(folder))


def append_parquet(df, folder):
    df.write.mode("append").parquet(str(folder))


def test_replaying_committed_batch_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    original_commit = warehouse.commit

    def commit_then_fail(*changes):
        original_commit(*changes)
        raise InterruptedError

    stream_df = read_parquet_stream(spark, tmp_path, "raw_orders")
    append_parquet(raw_orders(spark, order("A"), order("B")), tmp_path)
    monkeypatch.setattr(warehouse, "commit", commit_then_fail)
    with pytest.raises(StreamingQueryException):
        orders.keep_daily_sales(warehouse, stream_df).drain()

    reopened = warehouse.reopened()
    append_parquet(
        raw_orders(spark, order("B", updated_at=at(30)), order("C")), tmp_path
    )
    orders.keep_daily_sales(reopened, stream_df).drain()
    totals_df = orders.read_result(reopened, orders.DAILY_SALES)
    assert rows(totals_df, "order_count", "total_sales") == [(3, 30)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_restart_fails_when_checkpoint_is_missing(spark, warehouse, tmp_path):
    job = orders.pass_orders_once(
        warehouse, read_parquet_stream(spark, tmp_path, "raw_orders")
    )
    job.apply(orders.read_result(warehouse, orders.DISTINCT_ORDERS), 0)
    with pytest.raises(FileNotFoundError, match="has run before"):
        job.drain()


def test_late_rows_insert_orders_without_overwriting_newer_versions(
    spark, warehouse, tmp_path
):
    job = orders.keep_fact(
        warehouse, read_parquet_stream(spark, tmp_path, "raw_orders")
    )
    append_parquet(
        raw_orders(spark, order("A", updated_at=at(5)), order("B", updated_at=at(5))),
        tmp_path,
    )
    job.drain()
    timestamps = {"A": at(4), "B": at(6), "C": at(1)}
    second_batch = [
        order(order_id, sales="99", updated_at=ts)
        for order_id, ts in timestamps.items()
    ]
    append_parquet(raw_orders(spark, *second_batch, order("D", sales="?")), tmp_path)
    job.drain()

    fact_df = orders.read_result(warehouse, orders.LIVE_FACT)
    assert rows(fact_df, "order_id", "sales") == [("A", 10), ("B", 99), ("C", 99)]
    assert column(warehouse.read("live_fact_rejected"), "order_id") == ["D"]


def test_late_update_is_inserted_between_history_versions(spark, warehouse, tmp_path):
    job = keep_employee_history(
        warehouse, read_parquet_stream(spark, tmp_path, "raw_employees")
    )
    append_parquet(
        raw_employees(spark, employee(), employee(updated_at=at(9)), employee("8")),
        tmp_path,
    )
    job.drain()
    append_parquet(
        raw_employees(spark, employee(updated_at=at(5), loaded_at=at(20))), tmp_path
    )
    job.drain()
    assert rows(
        read_employee_history(warehouse), "emp_id", "valid_from", "valid_to"
    ) == [
        (7, at(1), at(5)),
        (7, at(5), at(9)),
        (7, at(9), OPEN_END),
        (8, at(1), OPEN_END),
    ]


def test_ingest_quarantines_malformed_lines_and_skips_resent_files(warehouse, tmp_path):
    write_landing_csv(
        tmp_path / "arrived_at=1" / "a.csv", order("A"), extra_lines=["cut,short"]
    )
    job = ingest_files(warehouse, "orders", str(tmp_path))
    query = job.start(processingTime="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    write_landing_csv(tmp_path / "arrived_at=2" / "a.csv", order("resent"))
    write_landing_csv(tmp_path / "arrived_at=2" / "b.csv", order("B"))
    job.drain()
    job.drain()
    assert column(read_raw_table(warehouse, "orders"), "order_id") == ["A", "B"]
    bad_lines_df = warehouse.read("orders_bad_lines").drop("arrived_at")
    assert rows(bad_lines_df) == [("a.csv", 3, "too_few_fields", "cut,short")]


def test_deduplicates_orders_across_micro_batches(spark, tmp_path, monkeypatch):
    loads = {2: "AB", 9: "AC", 30: "AD"}
    input_rows = [
        order(key, updated_at=at(n), loaded_at=at(n)) for n in loads for key in loads[n]
    ]
    write_tables(tmp_path, {"raw_orders": [row.values() for row in input_rows]})
    snapshots, original_drain = [], StreamJob.drain

    def drain_and_record_order_ids(job):
        original_drain(job)
        snapshots.append(
            "".join(column(job.warehouse.read(orders.DISTINCT_ORDERS), "order_id"))
        )

    monkeypatch.setattr(StreamJob, "drain", drain_and_record_order_ids)
    stream_dedupe_orders(spark, str(tmp_path))
    assert snapshots == ["AB", "ABC", "ABCD"]


def test_small_micro_batch_writes_only_upserted_rows(spark, warehouse, written):
    job = orders.keep_fact(warehouse, raw_orders(spark))
    input_rows = [order(str(n), order_date=f"{2017 + n % 4}-03-05") for n in range(100)]
    job.apply(raw_orders(spark, *input_rows), 0)
    written.clear()
    job.apply(
        raw_orders(spark, *[row | {"updated_at": at(5)} for row in input_rows[:4]]), 1
    )
    assert sum(written) == 4
    timestamps = column(orders.read_result(warehouse, orders.LIVE_FACT), "updated_at")
    assert timestamps == [at(1)] * 96 + [at(5)] * 4
