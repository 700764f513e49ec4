"""Generated orders and lines: exact sizes, valid values, repeatable under any partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.operators import generate
from cartwheel.plans import generate as jobs
from cartwheel.sources.warehouse import read_table

UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def test_gen_orders_properties(spark, sf_tiny):
    customers = read_table(spark, sf_tiny, "customers")
    orders = generate.gen_orders(customers, seed=3, as_of="2026-01-15 10:30:00", n=500)
    rows = orders.collect()
    assert len(rows) == 500
    assert len({r.order_id for r in rows}) == 500
    assert orders.where(~F.col("order_id").rlike(UUID)).count() == 0
    known = {r.customer_id for r in customers.collect()}
    assert {r.customer_id for r in rows} <= known
    assert {r.status for r in rows} <= set(generate.STATUSES)
    assert {r.payment_method for r in rows} <= set(generate.PAYMENT_METHODS)
    for r in rows:
        lag = __import__("datetime").datetime(2026, 1, 15, 10, 30) - r.order_date
        assert lag.seconds == 0 and lag.microseconds == 0 and 0 <= lag.days <= 90


def test_gen_orders_repeatable_across_partitionings(spark, sf_tiny):
    customers = read_table(spark, sf_tiny, "customers")
    a = generate.gen_orders(customers, 3, "2026-01-15 10:30:00", 300).collect()
    b = generate.gen_orders(customers.repartition(7), 3, "2026-01-15 10:30:00", 300).collect()
    c = generate.gen_orders(customers, 4, "2026-01-15 10:30:00", 300).collect()
    assert sorted(a) == sorted(b)
    assert not ({r.order_id for r in a} & {r.order_id for r in c})


def test_gen_order_items_properties(spark, sf_tiny):
    orders = read_table(spark, sf_tiny, "orders")
    products = read_table(spark, sf_tiny, "products")
    items = generate.gen_order_items(orders, products, seed=5)
    rows = items.collect()
    prices = {r.products_id: r.price for r in products.collect()}
    per_order = {}
    for r in rows:
        per_order[r.order_id] = per_order.get(r.order_id, 0) + 1
        assert r.products_id in prices
        assert 1 <= r.quantity <= 5
        assert r.unit_price == prices[r.products_id]
    assert set(per_order) == {r.order_id for r in orders.collect()}
    assert set(per_order.values()) <= {1, 2, 3}
    assert len({r.order_item_id for r in rows}) == len(rows)
    discounted = [r for r in rows if r.discount != 0]
    assert 0.20 <= len(discounted) / len(rows) <= 0.30
    from decimal import ROUND_HALF_UP, Decimal
    for r in discounted:
        assert r.discount == (r.unit_price * Decimal("0.05")).quantize(Decimal("0.01"), ROUND_HALF_UP)
    again = generate.gen_order_items(orders.repartition(5), products.repartition(3), seed=5).collect()
    assert sorted(again) == sorted(rows)


def test_gen_dataset_is_consistent(spark, scratch):
    tables = jobs.gen_dataset(spark, scratch, customers=30, products=10, orders=80, seed=9)
    assert tables["orders"].join(tables["customers"], "customer_id", "left_anti").count() == 0
    assert tables["order_items"].join(tables["orders"], "order_id", "left_anti").count() == 0
    assert tables["order_items"].join(tables["products"], "products_id", "left_anti").count() == 0
    assert tables["orders"].count() == 80
