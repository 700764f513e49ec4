"""Jobs for the marts and dashboard measures.

Each function reads the warehouse folder at ``root`` and returns its result.
The six marts are stored at ``location`` (by default a new folder below the
session's shared one), kept as they are unless ``refresh`` is set, and returned
as read back; the derived marts read the stored ``sales_summary``. The
measures are computed from the sales lines without storing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import dashboard, kpis, marts
from cartwheel.plans.marts import build_mart, build_mart_tables, build_marts as build_all_marts, mart_totals
from cartwheel.plans.warehouse import load_warehouse
from cartwheel.schemas import SPECS
from cartwheel.sources.storage import fresh_location, materialize
from cartwheel.sources.warehouse import Tables, read_landing_all, read_table, read_warehouse


def sales_lines(spark: SparkSession, root: str, order_columns: tuple[str, ...] = (),
                customer_columns: tuple[str, ...] = ()) -> DataFrame:
    t = read_warehouse(spark, root)
    return marts.sales_summary(t.orders, t.customers, t.order_items, t.products,
                               order_columns=order_columns, customer_columns=customer_columns)


def _stored_mart(spark: SparkSession, root: str, name: str, location: str | None, refresh: bool) -> DataFrame:
    return build_mart(read_warehouse(spark, root), location or fresh_location(spark, "marts"), name, refresh)


# Marts (stored) ------------------------------------------------------------

def sales_summary(spark: SparkSession, root: str, location: str | None = None, refresh: bool = False) -> DataFrame:
    return _stored_mart(spark, root, "sales_summary", location, refresh).select(*marts.SALES_COLUMNS)


def customer_activity(spark: SparkSession, root: str, location: str | None = None, refresh: bool = False) -> DataFrame:
    return _stored_mart(spark, root, "customer_activity", location, refresh)


def product_performance(spark: SparkSession, root: str, location: str | None = None, refresh: bool = False) -> DataFrame:
    return _stored_mart(spark, root, "product_performance", location, refresh)


def daily_revenue(spark: SparkSession, root: str, location: str | None = None, refresh: bool = False) -> DataFrame:
    return _stored_mart(spark, root, "daily_revenue", location, refresh)


def top_customers(spark: SparkSession, root: str, location: str | None = None, refresh: bool = False) -> DataFrame:
    return _stored_mart(spark, root, "top_customers", location, refresh).orderBy(
        F.col("total_spent").desc_nulls_first(), F.col("customer_id").asc())


def top_products(spark: SparkSession, root: str, location: str | None = None, refresh: bool = False) -> DataFrame:
    return _stored_mart(spark, root, "top_products", location, refresh).orderBy(
        F.col("total_sold").desc_nulls_first(), F.col("products_id").asc())


def build_marts(spark: SparkSession, root: str, location: str | None = None, refresh: bool = False) -> DataFrame:
    """Build the marts that ``location`` lacks, or all with ``refresh``; row count per mart."""
    return build_all_marts(spark, read_warehouse(spark, root), location or fresh_location(spark, "marts"), refresh)


def daily_run(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load the raw files, then refresh the marts at ``location``; each mart's size before and after."""
    location = location or fresh_location(spark, "marts")
    stored = read_warehouse(spark, root)
    before = build_mart_tables(stored, location)
    loads = load_warehouse(spark, {n: stored[n] for n in SPECS}, read_landing_all(spark, root),
                           fresh_location(spark, "warehouse"))
    after = build_mart_tables(Tables(**{n: load.table for n, load in loads.items()}), location, refresh=True)
    return mart_totals(before, "before").join(mart_totals(after, "after"), "mart").select(
        "mart", "rows_before", "rows_after", "total_before", "total_after")


def dashboard_pages(spark: SparkSession, root: str, location: str | None = None, start: str = "2025-09-01",
                    end: str = "2026-01-01") -> DataFrame:
    """Write the three dashboard pages to ``location`` as a new version of one table, and read it back.

    The sales lines are joined and stored once; every measure reads them from there.
    """
    pages = dashboard.dashboard_pages(_stored_mart(spark, root, "sales_summary", None, False), start, end)
    return materialize(pages, location or fresh_location(spark, "dashboard"), refresh=True)


# Measures ------------------------------------------------------------------

def order_item_totals(spark: SparkSession, root: str) -> DataFrame:
    return marts.order_item_totals(read_table(spark, root, "order_items"))


def sales_in_period(spark: SparkSession, root: str, start: str = "2025-09-01 00:00:00",
                    end: str = "2026-01-01 00:00:00", location: str | None = None) -> DataFrame:
    """The period's lines of the sales summary at ``location``, which is built if it is missing.

    The mart is stored by month, so only the period's months are read.
    """
    sales = _stored_mart(spark, root, "sales_summary", location, refresh=False)
    return kpis.filter_period(sales, start, end).select(*marts.SALES_COLUMNS)


def _over_sales(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(sales_lines(spark, root))
    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = f"``kpis.{fn.__name__}`` over the warehouse's sales lines."
    return job


total_revenue = _over_sales(kpis.total_revenue)
average_ticket = _over_sales(kpis.average_ticket)
monthly_growth = _over_sales(kpis.monthly_growth)
quarterly_growth = _over_sales(kpis.quarterly_growth)
category_performance = _over_sales(kpis.category_performance)
customer_acquisition = _over_sales(kpis.customer_acquisition)
customer_retention = _over_sales(kpis.customer_retention)
customer_churn = _over_sales(kpis.customer_churn)
customer_value = _over_sales(kpis.customer_value)
top_spenders = _over_sales(kpis.top_spenders)
abc_classification = _over_sales(kpis.abc_classification)
top_products_by_revenue = _over_sales(kpis.top_products_by_revenue)
category_trend = _over_sales(kpis.category_trend)
items_sold = _over_sales(kpis.items_sold)
monthly_kpis = _over_sales(kpis.monthly_kpis)
cohort_retention = _over_sales(kpis.cohort_retention)
rfm_segments = _over_sales(kpis.rfm_segments)
