"""Loads that judge raw lines one by one, on small made-up files."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from cartwheel.operators import marts
from cartwheel.operators.load import dated_versions
from cartwheel.plans import warehouse
from cartwheel.schemas import SPECS
from cartwheel.sources.warehouse import Tables, read_warehouse
from tests.oracle import compare

DAYS = ["2026-01-01", "2026-01-02", "2026-01-03"]


def customer(day, line, key, state, signup="2025-01-01"):
    return f"raw/customers/{day}/a.csv", line, key, "Ana", "", signup, "Brasil", state, "Santos"


def order(day, line, key, customer_id, date="2026-01-01 10:00:00"):
    return f"raw/orders/{day}/a.csv", line, key, customer_id, date, "paid", "pix"


def item(day, line, key, order_id, quantity="1", product="p1"):
    return f"raw/order_items/{day}/a.csv", line, key, order_id, product, quantity, "10.00", "0.0"


@pytest.fixture(scope="module")
def tables(spark):
    stored = {"customers": [("c1", "Ana", "", None, "Brasil", "SP", "Santos")], "products": [("p1", "S", "Lamp", "Home", D("9.00"))],
              "orders": [], "order_items": []}
    landing = {
        "customers": [customer(DAYS[1], 2, "c1", "RJ"), customer(DAYS[1], 3, "c1", "XX", "ontem"), customer(DAYS[2], 2, "c2", "BA")],
        "products": [(f"raw/products/{DAYS[2]}/a.csv", 2, "p1", "S", "Lamp", "Office", "12.5")],
        # o2 waits for c2. o3 first waits too, but a later line with a known customer sets it before c2 comes.
        "orders": [order(DAYS[0], 2, "o1", "c1"), order(DAYS[0], 3, "o2", "c2", "2026-01-02 09:00:00"), order(DAYS[0], 4, "o3", "c2"),
                   order(DAYS[1], 2, "o3", "c1", "2026-01-02 23:59:59.999999")],
        "order_items": [item(DAYS[0], 2, "i1", "o1"), item(DAYS[0], 3, "i2", "o2", "2"), item(DAYS[0], 4, "i3", "o3", "x"),
                        item(DAYS[1], 2, "i4", "o3", "4"), item(DAYS[2], 2, "i5", "o9")]}
    return (Tables(**{n: spark.createDataFrame(rows, SPECS[n].schema) for n, rows in stored.items()}),
            {n: spark.createDataFrame(rows, SPECS[n].landing_schema) for n, rows in landing.items()})


def test_an_invalid_line_keeps_only_itself_out(spark, tables, scratch):
    stored, landing = tables
    done = warehouse.load_lines(spark, {n: stored[n] for n in SPECS}, landing, scratch)
    assert {r.customer_id: r.state for r in done["customers"].table.collect()} == {"c1": "RJ", "c2": "BA"}
    assert {r.order_item_id for r in done["order_items"].table.collect()} == {"i1", "i2", "i4"}
    aside = [tuple(r) for n in SPECS for r in spark.read.parquet(f"{scratch}/_reports/invalid_lines/{n}").collect()]
    assert sorted(aside) == sorted([("customers", *customer(DAYS[1], 3, "c1", "XX", "ontem")),
                                    ("order_items", *item(DAYS[0], 4, "i3", "o3", "x")), ("order_items", *item(DAYS[2], 2, "i5", "o9"))])

    versions = lambda name, columns: dated_versions(stored[name], done[name].valid, SPECS[name].key, columns)
    got = marts.sales_as_ordered(done["orders"].table, done["order_items"].table, versions("customers", ["state", "city"]),
                                 versions("products", ["category", "price"])).collect()
    # i1 was ordered before the customer moved; c2 was not known yet when i2 was ordered.
    assert {r.order_item_id: (r.state, r.category, r.list_price, r.total_value) for r in got} == {
        "i1": ("SP", "Home", D("9.00"), D("10.00")), "i2": ("BA", "Home", D("9.00"), D("20.00")),
        "i4": ("RJ", "Home", D("9.00"), D("40.00"))}


def test_valid_lines_equal_their_sql(spark, odd_dir):
    assert compare(warehouse.load_valid_lines(spark, odd_dir), warehouse.LOAD_VALID_LINES_SQL, odd_dir) is None


def test_every_sales_line_has_its_past_values(spark, odd_dir):
    got = warehouse.sales_at_order_time(spark, odd_dir)
    _, done = warehouse._load_lines(spark, odd_dir)
    now = marts.sales_summary(*(done[n].table for n in ("orders", "customers", "order_items", "products")))
    same = ["order_id", "order_date", "customer_id", "products_id", "total_value"]
    assert got.select(*same).exceptAll(now.select(*same)).isEmpty() and got.count() == now.count()
