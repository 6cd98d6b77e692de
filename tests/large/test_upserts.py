from starloom.sources.changes import prepare_upsert
from tests.large.support import SMALL_BYTE_LIMIT, ORDER_COUNT, make_wide_orders
from tests.support import rows


def test_upsert_rewrites_unchanged_rows_without_shuffle(
    spark, warehouse, as_if_large, shuffled
):
    warehouse.replace("orders", make_wide_orders(spark, sales="'old'"))
    batch = make_wide_orders(spark, ORDER_COUNT - 2, count=5, sales="'new'")

    def upsert():
        warehouse.commit(
            prepare_upsert(warehouse, "orders", batch, ["order_id"]).tables
        )

    assert shuffled(upsert) < SMALL_BYTE_LIMIT
    counts = rows(warehouse.read("orders").groupBy("sales").count())
    assert counts == [("new", 5), ("old", ORDER_COUNT - 2)]
