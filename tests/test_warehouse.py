"""Warehouse jobs against DuckDB over the same tables, on the regular and the odd copy."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows
from quarry.plans import warehouse as W

CASES = [
    (W.latest_order_as_of_job, W.CUSTOMER_LATEST_ORDER_AS_OF_SQL),
    (W.order_revision_full_join_job, W.ORDER_REVISION_FULL_JOIN_SQL),
    (W.customer_max_order_job, W.CUSTOMER_MAX_ORDER_SQL),
    (W.part_supplier_bridge_job, W.PART_SUPPLIER_BRIDGE_SQL),
    (W.orders_with_returns_job, W.ORDERS_WITH_RETURNS_SQL),
    (W.key_audit_job, W.LINEITEM_KEY_AUDIT_SQL),
    (W.cascade_delete_job, W.CUSTOMER_CASCADE_DELETE_SQL),
    (W.region_nation_cross_job, W.REGION_NATION_CROSS_SQL),
    (W.nation_same_region_pairs_job, W.NATION_SAME_REGION_PAIRS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_cross_limit_keeps_first_positions(spark, sf001):
    got = [r["position"] for r in W.region_nation_cross_job(spark, sf001, limit=7).collect()]
    assert sorted(got) == list(range(1, 8))
