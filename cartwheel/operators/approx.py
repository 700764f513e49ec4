"""Approximate aggregates with bounded memory per group.

* distinct buyers per month: HyperLogLog++ (``approx_count_distinct``);
* line-value quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy products: frequent-item candidates, then exact shares for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import month_of


def approx_distinct_buyers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per month; ``rsd`` is the relative standard deviation."""
    return sales.groupBy(month_of("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("buyers"))


def approx_line_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of line value per category.

    The rank error is at most 1 / ``accuracy`` of the category's values.
    """
    q = F.percentile_approx("total_value", [0.5, 0.9], accuracy)
    return sales.groupBy("category").agg(q.alias("_q")).select(
        "category",
        F.col("_q")[0].cast("decimal(38,2)").alias("median_value"),
        F.col("_q")[1].cast("decimal(38,2)").alias("p90_value"),
    )


def approx_heavy_products(order_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines, with their share.

    ``freqItems`` (Karp, Shenker and Papadimitriou) finds, in one pass with
    about ``1 / min_share`` counters per task, a candidate set that contains
    every product at or above the share. Only candidates are then counted
    exactly, so the reported shares are exact and the candidate list, bounded
    by the counters, is all that reaches the driver.
    """
    found = order_items.stat.freqItems(["products_id"], support=min_share).first()
    candidates = [c for c in (found[0] if found else []) if c is not None]
    total = order_items.agg(F.count(F.lit(1))).scalar()
    counted = order_items.where(F.col("products_id").isin(candidates)).groupBy("products_id").agg(
        F.count(F.lit(1)).alias("_n"))
    return counted.select("products_id", (F.col("_n") / total).alias("share")).where(F.col("share") >= min_share)
