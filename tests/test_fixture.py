"""Marts and measures on a small hand-computed warehouse.

The rows are made up for the test; expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from cartwheel.operators import kpis, marts
from cartwheel.plans.warehouse import ensure_tables
from cartwheel.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from cartwheel.sources.warehouse import Tables, stored_path

T = dt.datetime


@pytest.fixture(scope="module")
def tables(spark):
    customers = spark.createDataFrame([
        ("c1", "Ana", None, None, None, None, None), ("c2", "João", None, None, None, None, None),
        ("c3", "Ana", None, None, None, None, None), ("c4", "Davi", None, None, None, None, None)],
        CUSTOMERS.schema)
    products = spark.createDataFrame([
        ("p1", None, "Lamp", "Home", D("100.00")), ("p2", None, "Ball", "Sport", D("20.00")),
        ("p3", None, "Cable", "Home", D("5.00")), ("p4", None, "Hat", "Fashion", D("50.00"))], PRODUCTS.schema)
    orders = spark.createDataFrame([
        ("o1", "c1", T(2025, 9, 30, 23, 59, 59, 999999), "paid", None),
        ("o2", "c1", T(2025, 10, 1), "cancelled", None),
        ("o3", "c2", T(2025, 10, 1, 12), "refunded", None),
        ("o4", "c3", T(2025, 10, 15, 8), "pending", None),
        ("o5", "c2", T(2025, 12, 5, 9), "paid", None)], ORDERS.schema)
    items = spark.createDataFrame([
        ("i1", "o1", "p1", 3, D("100.00"), D("5.00")), ("i2", "o1", "p2", 1, D("20.00"), D("0.00")),
        ("i3", "o2", "p2", 2, D("20.00"), D("1.00")), ("i4", "o3", "p1", 1, D("90.00"), D("0.00")),
        ("i5", "o5", "p3", 1, D("5.00"), D("0.00")), ("i6", "o5", "p3", 3, D("5.00"), D("0.25"))],
        ORDER_ITEMS.schema)
    return Tables(customers=customers, products=products, orders=orders, order_items=items)


@pytest.fixture(scope="module")
def sales(tables):
    return marts.sales_summary(tables.orders, tables.customers, tables.order_items, tables.products)


def r6(x):
    return None if x is None else round(x, 6)


def test_marts(tables, sales):
    assert sorted(r.total_value for r in sales.collect()) == [D("5.00"), D("14.75"), D("20.00"), D("39.00"),
                                                             D("90.00"), D("295.00")]
    act = {r.customer_id: (r.total_orders, r.total_spent, r6(r.avg_order_value)) for r in
           marts.customer_activity(tables.customers, tables.orders, tables.order_items).collect()}
    assert act == {"c1": (3, D("354.00"), 118.0), "c2": (3, D("109.75"), 36.583333), "c3": (1, None, None),
                   "c4": (0, None, None)}
    perf = {r.products_id: (r.total_quantity_sold, r.total_revenue, r6(r.avg_discount)) for r in
            marts.product_performance(tables.products, tables.order_items).collect()}
    assert perf == {"p1": (4, D("385.00"), 2.5), "p2": (3, D("59.00"), 0.5), "p3": (4, D("19.75"), 0.125),
                    "p4": (None, None, None)}
    assert {r.day: r.revenue for r in marts.daily_revenue(sales).collect()} == {
        dt.date(2025, 9, 30): D("315.00"), dt.date(2025, 10, 1): D("129.00"), dt.date(2025, 12, 5): D("19.75")}
    assert [(r.customer_id, r.total_spent) for r in marts.top_customers(sales).collect()] == [
        ("c1", D("354.00")), ("c2", D("109.75"))]
    assert [(r.products_id, r.total_sold) for r in marts.top_products(sales).collect()] == [
        ("p1", 4), ("p3", 4), ("p2", 3)]


def test_measures(sales):
    t = kpis.average_ticket(sales).first()
    assert (t.revenue, t.orders, t.average_ticket) == (D("463.75"), 4, 115.9375)
    growth = [(r.month.month, r.revenue, r6(r.growth)) for r in kpis.monthly_growth(sales).orderBy("month").collect()]
    assert growth == [(9, D("315.00"), None), (10, D("129.00"), -0.590476), (11, D("0.00"), -1.0), (12, D("19.75"), None)]
    q = [(r.quarter.month, r.revenue, r6(r.growth)) for r in kpis.quarterly_growth(sales).orderBy("quarter").collect()]
    assert q == [(7, D("315.00"), None), (10, D("148.75"), -0.527778)]
    cat = {r.category: (r.revenue, r.units, r.orders, r6(r.revenue_share)) for r in
           kpis.category_performance(sales).collect()}
    assert cat == {"Home": (D("404.75"), 8, 3, 0.872776), "Sport": (D("59.00"), 3, 2, 0.127224)}
    assert [r.new_customers for r in kpis.customer_acquisition(sales).orderBy("month").collect()] == [1, 1, 0, 0]
    assert [r6(r.retention_rate) for r in kpis.customer_retention(sales).orderBy("month").collect()] == [
        None, 1.0, 0.0, None]
    assert [r6(r.churn_rate) for r in kpis.customer_churn(sales).orderBy("month").collect()] == [None, 0.0, 1.0, None]
    val = {r.customer_id: (r.revenue, r.orders, r.average_ticket) for r in kpis.customer_value(sales).collect()}
    assert val == {"c1": (D("354.00"), 2, 177.0), "c2": (D("109.75"), 2, 54.875)}
    abc = {r.products_id: (r6(r.cumulative_share), r.abc_class) for r in kpis.abc_classification(sales).collect()}
    assert abc == {"p1": (0.830189, "A"), "p2": (0.957412, "B"), "p3": (1.0, "C")}
    assert [(r.products_id, r.revenue) for r in kpis.top_products_by_revenue(sales).orderBy("rank").collect()] == [
        ("p1", D("385.00")), ("p2", D("59.00")), ("p3", D("19.75"))]
    trend = {(r.month.month, r.category): r.revenue for r in kpis.category_trend(sales).collect()}
    assert trend == {(9, "Home"): D("295.00"), (9, "Sport"): D("20.00"), (10, "Home"): D("90.00"),
                     (10, "Sport"): D("39.00"), (12, "Home"): D("19.75")}
    assert [r.units for r in kpis.items_sold(sales).orderBy("month").collect()] == [4, 3, 0, 4]
    period = kpis.filter_period(sales, "2025-10-01 00:00:00", "2025-12-01 00:00:00")
    assert sorted(r.order_id for r in period.collect()) == ["o2", "o3"]


def test_ensure_tables_creates_only_missing(spark, tables, tmp_path):
    root = str(tmp_path)
    tables.orders.write.parquet(stored_path(root, ORDERS))
    got = {r.table_name: (r.existed, r.row_count) for r in ensure_tables(spark, root).collect()}
    assert got == {"customers": (False, 0), "products": (False, 0), "orders": (True, 5), "order_items": (False, 0)}
    created = spark.read.parquet(stored_path(root, ORDER_ITEMS))
    assert created.schema == ORDER_ITEMS.schema
