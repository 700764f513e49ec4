"""Change feed, record history, price report and daily run on small made-up tables."""

from __future__ import annotations

import datetime as dt
from cartwheel.operators.load import changed_values, plan_load, record_versions
from cartwheel.plans import reports, warehouse
from cartwheel.schemas import CUSTOMERS, ORDERS
from cartwheel.sources.warehouse import read_warehouse


def test_changed_values(spark):
    day = dt.datetime(2026, 1, 1, 10)
    before = spark.createDataFrame([("o1", "c1", day, "paid", ""), ("o2", "c1", day, None, "pix")], ORDERS.schema)
    after = spark.createDataFrame([("o1", "c1", day, "paid", None), ("o2", "c1", day, None, "pix"),
                                   ("o3", None, day, "paid", "pix")], ORDERS.schema)
    got = {tuple(r)[1:] for r in changed_values(before, after, ORDERS).collect()}
    assert got == {
        ("o1", "payment_method", "update", "", None), ("o3", "customer_id", "insert", None, None),
        ("o3", "order_date", "insert", None, "2026-01-01 10:00:00.000000"), ("o3", "status", "insert", None, "paid"),
        ("o3", "payment_method", "insert", None, "pix")}
    assert changed_values(after, after, ORDERS).isEmpty()


def test_record_versions(spark):
    def line(file, number, city, signup="2026-01-01"):
        return (file, number, "c1", "Ana", "a@x", signup, "BR", "SP", city)

    stored = spark.createDataFrame([("c1", "Ana", "a@x", dt.date(2026, 1, 1), "BR", "SP", "Santos")], CUSTOMERS.schema)
    lines = spark.createDataFrame([
        line("a", 2, "Santos"), line("b", 2, "Campinas"), line("b", 3, "Osasco"), line("c", 2, "Lins", "ontem"),
        line("d", 2, "Osasco"), line("e", 2, "Santos")], CUSTOMERS.landing_schema)
    got = record_versions(stored, plan_load(stored, lines, CUSTOMERS))
    assert sorted((r.from_file or "", r.until_file, r.city) for r in got.collect()) == [
        ("", "b", "Santos"), ("b", "e", "Osasco"), ("e", None, "Santos")]


def test_history_and_changes_lead_to_the_loaded_customers(spark, sf_tiny):
    loaded = warehouse.load_customers(spark, sf_tiny)
    newest = warehouse.customer_history(spark, sf_tiny).where("until_file IS NULL").select(*CUSTOMERS.columns)
    assert newest.exceptAll(loaded).isEmpty() and loaded.exceptAll(newest).isEmpty()
    changed = warehouse.load_changes(spark, sf_tiny).where("table_name = 'customers' AND change = 'insert'")
    assert changed.select("row_key").distinct().count() == loaded.count() - read_warehouse(
        spark, sf_tiny).customers.count()


def test_daily_run_refreshes_marts_at_their_location(spark, sf_tiny, scratch):
    first = {r.mart: r for r in reports.daily_run(spark, sf_tiny, scratch).collect()}
    assert first["sales_summary"].rows_after > first["sales_summary"].rows_before
    assert first["sales_summary"].total_after == first["daily_revenue"].total_after
    counts = {r.mart: r.row_count for r in reports.build_marts(spark, sf_tiny, scratch).collect()}
    assert counts == {m: r.rows_after for m, r in first.items()}
    again = {r.mart: r.row_count for r in reports.build_marts(spark, sf_tiny, scratch, refresh=True).collect()}
    assert again == {m: r.rows_before for m, r in first.items()}
