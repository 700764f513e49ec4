"""Load rules on small made-up raw files.

Every customer, product, order and line below is invented for the tests;
the invalid values are deliberately malformed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel.operators.load import keep_last, primary_key_violations, upsert
from cartwheel.plans.warehouse import load_warehouse
from cartwheel.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS


def lines(spark, spec, rows):
    return spark.createDataFrame(rows, spec.landing_schema)


def stored(spark, spec, rows):
    return spark.createDataFrame(rows, spec.schema)


@pytest.fixture()
def base(spark):
    # Made-up stored tables: one customer, product, order and line.
    customers = stored(spark, CUSTOMERS, [("c1", "Ana", None, dt.date(2025, 1, 1), "Brasil", "SP", "Rio")])
    products = stored(spark, PRODUCTS, [("p1", "SKU-00001", "Lamp", "Casa", Decimal("100.00"))])
    orders = stored(spark, ORDERS, [("o1", "c1", dt.datetime(2025, 9, 30, 23, 59, 59, 999999), "paid", "pix")])
    items = stored(spark, ORDER_ITEMS, [("i1", "o1", "p1", 3, Decimal("100.00"), Decimal("5.00"))])
    return {"customers": customers, "products": products, "orders": orders, "order_items": items}


def run(spark, base, landing, scratch, names):
    empty = {n: lines(spark, s, []) for n, s in
             (("customers", CUSTOMERS), ("products", PRODUCTS), ("orders", ORDERS), ("order_items", ORDER_ITEMS))}
    empty.update(landing)
    return load_warehouse(spark, base, empty, scratch, names)


def test_last_line_wins_and_untouched_rows_stay(spark, base, scratch):
    # Made-up raw order lines; o2 appears twice in one file.
    landing = {"orders": lines(spark, ORDERS, [
        ("raw/orders/2026-01-01/a.csv", 2, "o2", "c1", "2026-01-01 10:00:00", "paid", "card"),
        ("raw/orders/2026-01-01/a.csv", 3, "o2", "c1", "2026-01-01 10:00:00.5", "refunded", "card"),
        ("raw/orders/2026-01-02/a.csv", 2, "o1", "c1", " 2025-10-01 00:00:00 ", "cancelled", ""),
    ])}
    out = run(spark, base, landing, scratch, ("orders",))["orders"].table
    got = {r.order_id: r for r in out.collect()}
    assert got["o2"].status == "refunded" and got["o2"].order_date == dt.datetime(2026, 1, 1, 10, 0, 0, 500000)
    assert got["o1"].status == "cancelled" and got["o1"].payment_method == ""
    assert len(got) == 2


def test_invalid_line_rejects_whole_file_even_if_overwritten(spark, base, scratch):
    # Made-up raw files with a deliberately bad timestamp, an unknown customer and a missing field.
    landing = {"orders": lines(spark, ORDERS, [
        ("raw/orders/2026-01-01/a.csv", 2, "o3", "c1", "2026-01", "paid", "card"),
        ("raw/orders/2026-01-01/a.csv", 3, "o3", "c1", "2026-01-01 10:00:00", "paid", "card"),
        ("raw/orders/2026-01-01/b.csv", 2, "o4", "c9", "2026-01-01 10:00:00", "paid", "card"),
        ("raw/orders/2026-01-01/c.csv", 2, "o5", "c1", "2026-01-01 10:00:00", "paid", None),
    ])}
    done = run(spark, base, landing, scratch, ("orders",))["orders"]
    assert sorted(r.order_id for r in done.table.collect()) == ["o1"]
    rejected = {r.file_name: (r.first_bad_line, r.reason) for r in done.rejected.collect()}
    assert rejected == {"raw/orders/2026-01-01/a.csv": (2, "type"),
                        "raw/orders/2026-01-01/b.csv": (2, "reference"),
                        "raw/orders/2026-01-01/c.csv": (2, "fields")}
    cols = {(r.file_name[-5:], r.column_name, r.value) for r in done.quarantine.collect()}
    assert cols == {("a.csv", "order_date", "2026-01"), ("b.csv", "customer_id", "c9"),
                    ("c.csv", "payment_method", None)}


# Made-up raw field values, some deliberately malformed.
@pytest.mark.parametrize("raw,ok", [
    ("3", True), (" 3 ", True), ("x", False), ("3.0", False), ("", False), (" ", False), ("99999999999", False),
])
def test_quantity_parsing(spark, base, scratch, raw, ok):
    landing = {"order_items": lines(spark, ORDER_ITEMS, [
        ("raw/order_items/2026-01-01/a.csv", 2, "i9", "o1", "p1", raw, "10.5", "0.0")])}
    out = run(spark, base, landing, scratch, ("order_items",))["order_items"].table
    assert ("i9" in {r.order_item_id for r in out.collect()}) == ok


# Made-up money values, some deliberately malformed.
@pytest.mark.parametrize("raw,ok", [
    ("12.30", True), ("12.3", True), ("-1", True), ("1.005", False), ("12,50", False), ("R$ 10,00", False),
    ("", False), ("12.", False),
])
def test_money_parsing(spark, base, scratch, raw, ok):
    landing = {"products": lines(spark, PRODUCTS, [("raw/products/2026-01-01/a.csv", 2, "p9", "S", "N", "C", raw)])}
    out = run(spark, base, landing, scratch, ("products",))["products"].table
    assert ("p9" in {r.products_id for r in out.collect()}) == ok


# Made-up dates, some deliberately impossible or malformed.
@pytest.mark.parametrize("raw,ok", [
    ("2025-02-28", True), ("2024-02-29", True), ("2025-02-29", False), ("2025-13-01", False),
    ("01/02/2025", False), ("ontem", False), ("", False), ("2025-10", False),
])
def test_date_parsing(spark, base, scratch, raw, ok):
    landing = {"customers": lines(spark, CUSTOMERS, [
        ("raw/customers/2026-01-01/a.csv", 2, "c9", "N", "e", raw, "Brasil", "SP", "")])}
    out = run(spark, base, landing, scratch, ("customers",))["customers"].table
    got = {r.customer_id: r for r in out.collect()}
    assert ("c9" in got) == ok
    if ok:
        assert got["c9"].city == ""


def test_children_see_new_parents_and_rerun_is_stable(spark, base, scratch, tmp_path):
    landing = {
        "customers": lines(spark, CUSTOMERS, [("raw/customers/d/a.csv", 2, "c2", "Bia", "", "2025-01-01", "", "", "")]),
        "orders": lines(spark, ORDERS, [("raw/orders/d/a.csv", 2, "o2", "c2", "2026-01-01 00:00:00", "paid", "pix")]),
        "order_items": lines(spark, ORDER_ITEMS, [
            ("raw/order_items/d/a.csv", 2, "i2", "o2", "p1", "2", "100.00", "0.00")]),
    }
    first = run(spark, base, landing, scratch, ("customers", "products", "orders", "order_items"))
    assert {r.order_item_id for r in first["order_items"].table.collect()} == {"i1", "i2"}
    again_base = {n: first[n].table for n in first}
    second = run(spark, again_base, landing, str(tmp_path), ("customers", "products", "orders", "order_items"))
    for n in first:
        assert sorted(first[n].table.collect()) == sorted(second[n].table.collect())
        r = second[n].report.first()
        assert r.rows_before == r.rows_after


def test_keep_last_upsert_and_key_checks(spark):
    df = spark.createDataFrame(
        [("f1", 2, "k", "a"), ("f1", 3, "k", "b"), ("f0", 9, "k", "z"), ("f1", 2, "j", "c")],
        "file_name string, line_no int, key string, v string")
    assert sorted(keep_last(df, "key", ["key", "v"]).collect()) == [("j", "c"), ("k", "b")]
    target = spark.createDataFrame([("k", "old"), ("m", "keep")], "key string, v string")
    batch = spark.createDataFrame([("k", "new"), ("n", "add")], "key string, v string")
    assert sorted(upsert(target, batch, "key").collect()) == [("k", "new"), ("m", "keep"), ("n", "add")]
    dup = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "key string")
    assert sorted((r.key, r.rows) for r in primary_key_violations(dup, "key").collect()
                  if r.key is not None) == [("a", 2)]


def test_load_from_csv_files_matches_load_from_lines(spark, base, tmp_path):
    from cartwheel.plans.warehouse import load_from_files
    from cartwheel.schemas import SPECS
    from cartwheel.sources.warehouse import stored_path

    stored_root = tmp_path / "stored"
    for name, df in base.items():
        df.write.parquet(stored_path(str(stored_root), SPECS[name]))
    raw = tmp_path / "raw"
    # Made-up raw files: two order files and one order-line file with a bad quantity.
    (raw / "orders" / "2026-01-01").mkdir(parents=True)
    (raw / "orders" / "2026-01-02").mkdir(parents=True)
    (raw / "order_items" / "2026-01-02").mkdir(parents=True)
    (raw / "customers").mkdir()
    (raw / "products").mkdir()
    (raw / "orders" / "2026-01-01" / "a.csv").write_text(
        "order_id,customer_id,order_date,status,payment_method\no2,c1,2026-01-01 10:00:00,paid,pix\n"
        "o3,c1,2026-01-01 11:00:00,paid,\"card, credit\"\n")
    (raw / "orders" / "2026-01-02" / "a.csv").write_text(
        "order_id,customer_id,order_date,status,payment_method\no2,c1,2026-01-01 10:00:00,refunded,pix\n")
    (raw / "order_items" / "2026-01-02" / "a.csv").write_text(
        "order_item_id,order_id,product_id,quantity,unit_price,discount\ni2,o2,p1,x,10.00,0.00\n")
    done = load_from_files(spark, str(raw), str(stored_root), str(tmp_path / "out"))
    orders = {r.order_id: r for r in done["orders"].table.collect()}
    assert orders["o2"].status == "refunded" and orders["o3"].payment_method == "card, credit"
    assert set(orders) == {"o1", "o2", "o3"}
    assert [r.order_item_id for r in done["order_items"].table.collect()] == ["i1"]
    rejected = done["order_items"].rejected.collect()
    assert len(rejected) == 1 and rejected[0].reason == "type" and rejected[0].first_bad_line == 2
