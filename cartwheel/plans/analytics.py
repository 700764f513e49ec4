"""Analytics and approximate jobs over a warehouse root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import analytics, approx
from cartwheel.plans.reports import sales_lines
from cartwheel.sources.warehouse import read_table


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeat_purchase_rate(sales_lines(spark, root))


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_by_state(sales_lines(spark, root, customer_columns=("state",)))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payment_method_mix(sales_lines(spark, root, order_columns=("payment_method",)))


def order_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_status_breakdown(read_table(spark, root, "orders"), read_table(spark, root, "order_items"))


def refund_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    return analytics.refund_rate_by_product(sales_lines(spark, root, order_columns=("status",)))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.basket_size_distribution(read_table(spark, root, "orders"),
                                              read_table(spark, root, "order_items"))


def purchase_intervals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.purchase_intervals(sales_lines(spark, root))


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    return analytics.discount_impact(sales_lines(spark, root))


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_profile(read_table(spark, root, "customers"), sales_lines(spark, root))


def cumulative_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cumulative_daily_revenue(sales_lines(spark, root))


def moving_average_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.moving_average_revenue(sales_lines(spark, root))


def year_over_year_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.year_over_year_monthly(sales_lines(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_products_per_category(sales_lines(spark, root))


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_rollup(sales_lines(spark, root))


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_buyers_by_month(sales_lines(spark, root))


def approx_line_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_line_value_quantiles(sales_lines(spark, root))


def approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_products(read_table(spark, root, "order_items"))
