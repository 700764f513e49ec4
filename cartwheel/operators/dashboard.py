"""The three dashboard pages (revenue, customers, products) as one table of values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators import kpis

# Page, measure, its period column, its item column and the column shown.
SERIES = [
    (1, kpis.monthly_growth, "month", None, "growth"),
    (1, kpis.quarterly_growth, "quarter", None, "growth"),
    (2, kpis.customer_acquisition, "month", None, "new_customers"),
    (2, kpis.customer_retention, "month", None, "retention_rate"),
    (2, kpis.customer_churn, "month", None, "churn_rate"),
    (3, kpis.category_trend, "month", "category", "revenue"),
    (3, kpis.items_sold, "month", None, "units"),
]
TOTALS = [
    (1, kpis.total_revenue, None, None, "revenue"),
    (1, kpis.average_ticket, None, None, "average_ticket"),
    (1, kpis.category_performance, None, "category", "revenue"),
    (2, kpis.customer_value, None, "customer_id", "revenue"),
    (2, kpis.top_spenders, None, "customer_id", "total_spent"),
    (3, kpis.top_products_by_revenue, None, "products_id", "revenue"),
]


def _values(df: DataFrame, page: int, kpi: str, period: str | None, item: str | None, value: str) -> DataFrame:
    return df.select(
        F.lit(page).alias("page"), F.lit(kpi).alias("kpi"),
        (F.col(period) if period else F.lit(None)).cast("date").alias("period"),
        (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
        F.col(value).cast("double").alias("value"))


def dashboard_pages(sales: DataFrame, start: str = "2025-09-01", end: str = "2026-01-01") -> DataFrame:
    """``page``, ``kpi``, ``period``, ``item`` and ``value`` for the range from ``start`` up to ``end``.

    Measures by month or quarter use all of ``sales``, since they look back,
    and show the periods that begin in the range. The others see only the
    range's sales. ABC classes are shown by their number of products.
    """
    inside = kpis.filter_period(sales, f"{start} 00:00:00", f"{end} 00:00:00")
    shown = [_values(measure(sales), page, measure.__name__, period, *rest).where(
        (F.col("period") >= F.lit(start).cast("date")) & (F.col("period") < F.lit(end).cast("date")))
        for page, measure, period, *rest in SERIES]
    shown += [_values(measure(inside), page, measure.__name__, *rest) for page, measure, *rest in TOTALS]
    classes = kpis.abc_classification(inside).groupBy("abc_class").count()
    shown.append(_values(classes, 3, "abc_classification", None, "abc_class", "count"))
    return reduce(DataFrame.unionByName, shown)
