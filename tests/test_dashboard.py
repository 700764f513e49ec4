"""Dashboard pages over a few hand-worked sales lines."""

from __future__ import annotations

from datetime import date

from cartwheel.operators.dashboard import dashboard_pages


def test_pages_show_periods_of_the_range_and_totals_of_its_sales(spark):
    # Made-up sales: one line before the range, two in it, one after it.
    lines = [("o1", "2025-08-05", "c1", "p1", "x", 1, 100), ("o2", "2025-09-05", "c1", "p1", "x", 2, 150),
             ("o3", "2025-10-01", "c2", "p2", None, 3, 50), ("o4", "2026-01-01", "c2", "p2", None, 4, 70)]
    sales = spark.createDataFrame(lines, "order_id string, day string, customer_id string, products_id string, "
                                         "category string, quantity int, value int").selectExpr(
        "order_id", "cast(day as timestamp_ntz) order_date", "customer_id", "customer_id customer_name", "products_id",
        "products_id product_name", "category", "quantity", "cast(value as decimal(18,2)) unit_price",
        "cast(0 as decimal(18,2)) discount", "cast(value as decimal(30,2)) total_value")
    got = {(r.page, r.kpi, r.period, r.item): r.value for r in dashboard_pages(sales).collect()}
    assert got[1, "total_revenue", None, None] == 200 and got[1, "average_ticket", None, None] == 100
    assert got[1, "monthly_growth", date(2025, 9, 1), None] == 0.5  # looks back to August
    assert got[3, "items_sold", date(2025, 12, 1), None] == 0
    assert got[3, "category_trend", date(2025, 10, 1), None] == 50
    assert got[2, "customer_value", None, "c2"] == 50
    assert got[2, "customer_acquisition", date(2025, 9, 1), None] == 0
    assert {k[2] for k in got if k[2]} == {date(2025, m, 1) for m in (9, 10, 11, 12)}
    assert sum(v for (_, kpi, _, _), v in got.items() if kpi == "abc_classification") == 2
