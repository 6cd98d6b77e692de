import pytest

from starloom.plans.facts import latest_copies, latest_forms
from starloom.plans.staging import stg_orders
from tests.large.support import SMALL_BYTE_LIMIT, make_wide_orders
from tests.support import assert_same_rows


@pytest.mark.parametrize("latest", [latest_copies, latest_forms])
def test_dedupe_sorts_and_shuffles_only_duplicate_orders(
    spark, configure, shuffled, latest
):
    edge_cases = {
        "order_id": "if(id < 4, NULL, string(id))",
        "sales": "array('?', '7', '10')[id % 3]",
    }
    staged = stg_orders(
        make_wide_orders(spark).union(
            make_wide_orders(spark, count=40, day=2, **edge_cases)
        )
    )
    expected = latest(staged).collect()

    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    deduped = latest(staged)
    assert shuffled(deduped.toArrow) < SMALL_BYTE_LIMIT
    assert_same_rows(deduped.collect(), expected)
