from starloom.operators.checks import Relationship, audit
from starloom.plans.quality import FACT_CHECKS
from starloom.plans.star import ACCOUNT
from starloom.scratch import materialize
from tests.large.support import SMALL_BYTE_LIMIT, ORDER_COUNT, make_wide_orders
from tests.support import rows


def test_audit_does_not_shuffle_unique_fact_keys(spark, as_if_large, shuffled):
    keys = make_wide_orders(spark).union(make_wide_orders(spark, count=3))
    checks = [check for check in FACT_CHECKS if check.column == "fct_primary_key"]
    results = audit(keys.selectExpr("ship_mode AS fct_primary_key"), checks)
    assert shuffled(results.collect) < SMALL_BYTE_LIMIT
    assert rows(results, "check_name", "failures") == [("not_null", 0), ("unique", 3)]


def test_audit_shuffles_foreign_key_once(spark, as_if_large, shuffled):
    fact = make_wide_orders(spark).selectExpr("ship_mode AS customer_id")
    results = audit(fact, [Relationship(ACCOUNT, materialize(fact.limit(5)))])
    assert shuffled(results.collect) < 400 * ORDER_COUNT
    assert rows(results, "failures") == [(ORDER_COUNT - 5,)]
