from starloom.plans.facts import fact_orders
from starloom.plans.reconciliation import compare_facts_by_year
from starloom.plans.staging import stg_orders
from starloom.scratch import materialize
from tests.large.support import SMALL_BYTE_LIMIT, ORDER_COUNT, make_wide_orders
from tests.support import rows


def test_fact_comparison_does_not_shuffle_text_columns(spark, shuffled):
    feeds = make_wide_orders(spark), make_wide_orders(
        spark, sales="if(id < 3, '11', '10')"
    )
    changes = compare_facts_by_year(
        *[materialize(fact_orders(stg_orders(raw))) for raw in feeds]
    )
    assert shuffled(changes.collect) < SMALL_BYTE_LIMIT
    assert rows(changes.drop("order_year")) == [(ORDER_COUNT - 3, 3, 3, 3)]
