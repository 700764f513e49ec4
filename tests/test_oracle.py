"""Every query with reference SQL matches DuckDB on the same tables."""

from __future__ import annotations

import pytest
from cartwheel.plans import warehouse
from tests.oracle import compare


LOAD_CASES = [
    (warehouse.load_customers, warehouse.LOAD_CUSTOMERS_SQL),
    (warehouse.load_products, warehouse.LOAD_PRODUCTS_SQL),
    (warehouse.load_orders, warehouse.LOAD_ORDERS_SQL),
    (warehouse.load_order_items, warehouse.LOAD_ORDER_ITEMS_SQL),
    (warehouse.load_all, warehouse.LOAD_ALL_SQL),
    (warehouse.rejected_files, warehouse.REJECTED_FILES_SQL),
    (warehouse.landing_violations, warehouse.LANDING_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", LOAD_CASES, ids=[c[0].__name__ for c in LOAD_CASES])
def test_load_matches_reference_sql(spark, sf_small, job, sql):
    assert compare(job(spark, sf_small), sql, sf_small) is None
