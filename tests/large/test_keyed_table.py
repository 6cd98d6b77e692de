from starloom.sources.changes import KeyedTable
from tests.large.support import SMALL_BYTE_LIMIT, ORDER_COUNT, make_wide_orders
from tests.support import rows


def test_read_and_compaction_shuffle_only_replaced_rows(
    spark, warehouse, as_if_large, shuffled
):
    batches = [
        make_wide_orders(spark, n * (ORDER_COUNT - 10), sales=f"'{n}'")
        for n in range(3)
    ]
    table = KeyedTable(warehouse, "orders", ["order_id"], dict(batches[0].dtypes))
    for batch in batches:
        warehouse.commit(table.prepare_upsert(batch).tables)

    for action in (table.read().toArrow, table.fold):
        assert shuffled(action) < SMALL_BYTE_LIMIT * len(batches)
        counts = rows(table.read().groupBy("sales").count())
        assert counts == [
            ("0", ORDER_COUNT - 10),
            ("1", ORDER_COUNT - 10),
            ("2", ORDER_COUNT),
        ]


def test_upsert_finds_replaced_rows_without_full_shuffle(
    spark, warehouse, as_if_large, shuffled
):
    initial = make_wide_orders(spark, sales="'old'")
    table = KeyedTable(warehouse, "orders", ["order_id"], dict(initial.dtypes))
    for batch in (initial, make_wide_orders(spark, count=1, sales="'corrected'")):
        warehouse.commit(table.prepare_upsert(batch).tables)

    replaced = table.prepare_upsert(make_wide_orders(spark, count=2)).replaced
    assert shuffled(replaced.toArrow) < SMALL_BYTE_LIMIT
    assert rows(replaced, "order_id", "sales") == [("0", "corrected"), ("1", "old")]
