"""Streaming ingestion and running aggregates on small made-up arriving files."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from decimal import Decimal as D

import pytest

from cartwheel.operators.load import plan_load
from cartwheel.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from cartwheel.sources.versions import VersionedTable
from cartwheel.streaming import quarantine
from cartwheel.streaming.revenue import DailyRevenueKeeper

# Made-up raw order files, in arrival order; the second has an invalid line.
FILES = [
    [("raw/orders/2026-01-01/a.csv", 2, "o1", "c1", "2026-01-01 10:00:00", "paid", "pix"),
     ("raw/orders/2026-01-01/a.csv", 3, "o2", "c1", "2026-01-01 11:00:00", "pending", "card")],
    [("raw/orders/2026-01-02/a.csv", 2, "o3", "c1", "ontem", "paid", "pix"),
     ("raw/orders/2026-01-02/a.csv", 3, "o1", "c1", "2026-01-01 10:00:00", "refunded", "pix")],
    [("raw/orders/2026-01-03/a.csv", 2, "o2", "c1", "2026-01-02 09:00:00", "paid", "card"),
     ("raw/orders/2026-01-03/a.csv", 3, "o4", "c1", "2026-01-02 09:30:00", "paid", "boleto"),
     ("raw/orders/2026-01-03/a.csv", 4, "o4", "c1", "2026-01-02 09:30:00", "paid", "boleto")],
]


def arrive(spark, landing, index):
    """Write one made-up raw file into the landing folder, newer than the ones before."""
    work = os.path.join(landing, f"_tmp{index}")
    spark.createDataFrame(FILES[index], ORDERS.landing_schema).coalesce(1).write.parquet(work)
    dest = os.path.join(landing, f"{index:04d}.parquet")
    shutil.copyfile(glob.glob(f"{work}/part-*.parquet")[0], dest)
    os.utime(dest, (1_700_000_000 + index * 10,) * 2)
    return dest


def table_versions(root, *names):
    """How often a full table was written below each folder."""
    return [len(glob.glob(f"{root}/{name}/attempts/*/table")) for name in names]


@pytest.fixture()
def setup(spark, tmp_path):
    customers = spark.createDataFrame([("c1", "Ana", None, None, None, None, None)], CUSTOMERS.schema)
    stored = tmp_path / "stored_orders"
    spark.createDataFrame(
        [("o0", "c1", dt.datetime(2025, 12, 1), "paid", "pix")], ORDERS.schema).write.parquet(str(stored))
    landing = tmp_path / "landing"
    landing.mkdir()
    return customers, str(stored), str(landing), str(tmp_path)


def test_quarantine_takes_a_repeated_file_once(spark, setup):
    customers, _, landing, root = setup
    arrive(spark, landing, 1)

    def start():
        return quarantine.start_quarantine(spark, "orders", landing, f"{root}/ckpt", f"{root}/bad",
                                           {"customers": lambda: customers})

    start().awaitTermination()
    shutil.copyfile(os.path.join(landing, "0001.parquet"), os.path.join(landing, "0002.parquet"))
    start().awaitTermination()
    assert [(r.line_no, r.value) for r in quarantine.quarantined(spark, f"{root}/bad").collect()] == [(2, "ontem")]


def test_daily_revenue_follows_files_of_any_table_in_turn(spark, tmp_path):
    # Made-up tables: a sale of 10.00 becomes 20.00, then its order moves to the next day.
    order, line = ("o1", "c1", dt.datetime(2026, 1, 1), "paid", "pix"), ("i1", "o1", "p1", 1, D("10.00"), D("0.00"))
    now = {
        "customers": spark.createDataFrame([("c1", "Ana", None, None, None, None, None)], CUSTOMERS.schema),
        "products": spark.createDataFrame([("p1", None, "Lamp", "Home", None)], PRODUCTS.schema),
        "orders": spark.createDataFrame([order], ORDERS.schema),
        "order_items": spark.createDataFrame([line], ORDER_ITEMS.schema)}
    keeper = DailyRevenueKeeper(spark, str(tmp_path / "daily"), {n: (lambda n=n: now[n]) for n in now})
    keeper.initialize()
    for name, row in (("order_items", ("i1", "o1", "p1", 2, D("10.00"), D("0.00"))),
                      ("orders", ("o1", "c1", dt.datetime(2026, 1, 2), "paid", "pix"))):
        after = spark.createDataFrame([row], now[name].schema)
        keeper.hook(name)(0, after, now[name], after)
        now[name] = after
    assert [tuple(r) for r in keeper.current().collect()] == [(dt.date(2026, 1, 2), D("20.00"))]


def test_an_order_line_may_refer_to_an_empty_key(spark):
    # Made up: a product whose key is the empty text. Orders must name their customer.
    lines = spark.createDataFrame([("f", 2, "i1", "o1", "", "1", "1.00", "0")], ORDER_ITEMS.landing_schema)
    keys = {"order_id": spark.createDataFrame([("o1",)], "k string"), "products_id": spark.createDataFrame([("",)], "k string")}
    assert plan_load(spark.createDataFrame([], ORDER_ITEMS.schema), lines, ORDER_ITEMS, keys).table.count() == 1
    order = spark.createDataFrame([("f", 2, "o1", "", "2026-01-01 10:00:00", "paid", "pix")], ORDERS.landing_schema)
    customers = {"customer_id": spark.createDataFrame([("",)], "k string")}
    assert plan_load(spark.createDataFrame([], ORDERS.schema), order, ORDERS, customers).table.count() == 0


def test_quarantine_names_every_file_of_a_batch(spark, setup):
    customers, _, landing, root = setup
    for i in range(3):
        arrive(spark, landing, i)
    quarantine.start_quarantine(spark, "orders", landing, f"{root}/ckpt", f"{root}/bad",
                                {"customers": lambda: customers}).awaitTermination()
    assert [c.files for c in VersionedTable(spark, f"{root}/bad").commits()] == [(f[0][0],) for f in FILES]
    assert table_versions(root, "bad") == [1]
    assert [(r.line_no, r.value) for r in quarantine.quarantined(spark, f"{root}/bad").collect()] == [(2, "ontem")]


def test_daily_revenue_after_each_file_of_one_batch(spark, tmp_path):
    # Made-up files of one batch: the first doubles a sale, the second ends it, the third sells on the next day.
    day, n = dt.datetime(2026, 1, 1), D("0.00")
    orders = [("o1", "c1", day, "paid", "pix"), ("o2", "c1", day + dt.timedelta(1), "paid", "pix")]
    now = {
        "customers": spark.createDataFrame([("c1", "Ana", None, None, None, None, None)], CUSTOMERS.schema),
        "products": spark.createDataFrame([("p1", None, "Lamp", "Home", None)], PRODUCTS.schema),
        "orders": spark.createDataFrame(orders, ORDERS.schema),
        "order_items": spark.createDataFrame([("i1", "o1", "p1", 1, D("10.00"), n)], ORDER_ITEMS.schema)}
    keeper = DailyRevenueKeeper(spark, str(tmp_path / "daily"), {t: (lambda t=t: now[t]) for t in now})
    keeper.initialize()
    rows = spark.createDataFrame(
        [("1.csv", 2, "i1", "o1", "p1", 2, D("10.00"), n), ("2.csv", 2, "i1", "o9", "p1", 2, D("10.00"), n),
         ("3.csv", 2, "i2", "o2", "p1", 3, D("10.00"), n)],
        "file_name string, line_no int, order_item_id string, order_id string, products_id string, quantity int, "
        "unit_price decimal(18,2), discount decimal(18,2)")
    keeper.hook("order_items")(0, rows, now["order_items"], rows)
    assert sorted((r.file_name, r.day.day, r.revenue) for r in keeper.updates().collect()) == [
        ("1.csv", 1, D("20.00")), ("2.csv", 1, None), ("3.csv", 2, D("30.00"))]
    assert [(r.day.day, r.revenue) for r in keeper.current().collect()] == [(2, D("30.00"))]


def rows_kept(query):
    """How many rows of state the stream has stored; a batch that is computed twice counts twice."""
    return sum(step["numRowsUpdated"] for progress in query.recentProgress for step in progress["stateOperators"])
