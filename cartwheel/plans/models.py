"""Mining and model jobs over a warehouse root's sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import mining, models, recommend
from cartwheel.plans.reports import sales_lines


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return mining.product_pairs(sales_lines(spark, root))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return mining.frequent_itemsets(sales_lines(spark, root))


def product_affinity_components(spark: SparkSession, root: str) -> DataFrame:
    return mining.product_affinity_components(sales_lines(spark, root))


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    return mining.customer_segments_kmeans(sales_lines(spark, root))


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    return models.churn_prediction(sales_lines(spark, root))


def customer_value_prediction(spark: SparkSession, root: str) -> DataFrame:
    return models.customer_value_prediction(sales_lines(spark, root))


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.revenue_forecast(sales_lines(spark, root))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommend.product_recommendations(sales_lines(spark, root))
