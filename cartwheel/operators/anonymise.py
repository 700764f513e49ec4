"""A copy of the warehouse that names nobody, in which all sales still add up.

Customers lose their name, email and country, and their signup date becomes
the month. Of month, state and city, each customer keeps only what enough
others share. Customer, order and order line ids become keyed digests, so the
tables still join, but nobody without the secret can tell which old id a new
one stands for, not even by digesting a list of known ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import money_or_zero, month_of
from cartwheel.operators.kpis import fixed, revenue_sum
from cartwheel.operators.marts import sales_summary, sales_sql
from cartwheel.sources.warehouse import Tables

PLACE = ["signup_month", "state", "city"]


def secret_ids(spark: SparkSession, secret: str) -> Callable[[str], Column]:
    """A function from a column's name to that column's HMAC-SHA-256 under ``secret``, in hexadecimal.

    The key reaches the tasks as the value of a one-row table and not as a
    literal, since literals are printed in query plans and event logs.
    """
    if not secret:
        raise ValueError("ids need a secret that is not empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    pads = spark.createDataFrame(
        [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "inner binary, outer binary")

    def new_id(column: str) -> Column:
        first = F.sha2(F.concat(pads.select("inner").scalar(), F.col(column).cast("binary")), 256)
        return F.sha2(F.concat(pads.select("outer").scalar(), F.unhex(first)), 256).alias(column)

    return new_id


def _with_matches(df: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with the columns of its row in ``other``, where null keys equal each other."""
    named = other.withColumnsRenamed({c: f"_{c}" for c in keys})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
    return df.join(named, same, "left").drop(*[f"_{c}" for c in keys])


def hide_rare_places(customers: DataFrame, k: int) -> DataFrame:
    """Set to null what fewer than ``k`` customers share of ``signup_month``, ``state`` and ``city``.

    Groups of ``k`` or more with the same month, state and city keep all three.
    The rest are grouped by month and state, and who is then still in a smaller
    group, by state. Null equals null. Each coarser count adds up the finer one,
    so the customers are counted once, however many live in one place.
    """
    places = fixed(customers.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("_in_city")))
    months = places.where(F.col("_in_city") < k).groupBy("signup_month", "state").agg(
        F.sum("_in_city").alias("_in_month"))
    states = months.where(F.col("_in_month") < k).groupBy("state").agg(F.sum("_in_month").alias("_in_state"))
    counted = _with_matches(_with_matches(places, months, ["signup_month", "state"]), states, ["state"])

    def enough(count: str) -> Column:
        return F.coalesce(F.col(count) >= k, F.lit(False))

    city = enough("_in_city")
    month = city | enough("_in_month")
    shown = counted.select(
        *PLACE, city.alias("_show_city"), month.alias("_show_month"), (month | enough("_in_state")).alias("_show_state"))
    return (
        _with_matches(customers, shown, PLACE)
        .withColumns({
            "signup_month": F.when(F.col("_show_month"), F.col("signup_month")),
            "state": F.when(F.col("_show_state"), F.col("state")),
            "city": F.when(F.col("_show_city"), F.col("city")),
        })
        .drop("_show_month", "_show_state", "_show_city")
    )


def _reordered(table: DataFrame, key: str) -> DataFrame:
    """Rows in the order of their new key: in the old order, a row's place would give its old id away."""
    return table.hint("rebalance", key).sortWithinPartitions(key)


def anonymised(tables: Tables, secret: str, k: int = 5) -> Tables:
    """The four tables with new ids and without names, emails, countries or places that fewer than ``k`` share."""
    new_id = secret_ids(tables.customers.sparkSession, secret)
    people = tables.customers.select(
        new_id("customer_id"), month_of("signup_date").alias("signup_month"), "state", "city")
    orders = tables.orders.withColumns({c: new_id(c) for c in ("order_id", "customer_id")})
    lines = tables.order_items.withColumns({c: new_id(c) for c in ("order_item_id", "order_id")})
    return Tables(
        customers=_reordered(hide_rare_places(people, k), "customer_id"),
        products=tables.products,
        orders=_reordered(orders, "order_id"),
        order_items=_reordered(lines, "order_item_id"),
    )


def anonymous_totals(copy: Tables) -> DataFrame:
    """One row per customer of an anonymised copy: what is left of month and place, their orders and revenue."""
    orders = copy.orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    nameless = copy.customers.withColumn("name", F.lit(None).cast("string"))
    revenue = sales_summary(copy.orders, nameless, copy.order_items, copy.products).groupBy("customer_id").agg(
        revenue_sum().alias("revenue"))
    return copy.customers.join(orders, "customer_id", "left").join(revenue, "customer_id", "left").select(
        *PLACE, F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        money_or_zero(F.col("revenue")).alias("revenue"))


# Reference SQL (DuckDB) over the warehouse tables, used by the tests.

ANONYMOUS_TOTALS_SQL = f"""
WITH sales AS ({sales_sql()}),
revenues AS (SELECT customer_id, SUM(total_value) AS revenue FROM sales GROUP BY customer_id),
counts AS (SELECT customer_id, COUNT(*) AS orders FROM shop_orders GROUP BY customer_id),
people AS (
  SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS month, state, city,
         COUNT(*) OVER (PARTITION BY date_trunc('month', signup_date), state, city) >= 5 AS same_city
  FROM shop_customers),
rest AS (
  SELECT *, same_city OR COUNT(*) OVER (PARTITION BY month, state, same_city) >= 5 AS same_month FROM people),
last AS (
  SELECT *, same_month OR COUNT(*) OVER (PARTITION BY state, same_month) >= 5 AS same_state FROM rest)
SELECT CASE WHEN same_month THEN month END AS signup_month,
       CASE WHEN same_state THEN state END AS state,
       CASE WHEN same_city THEN city END AS city,
       COALESCE(orders, 0) AS orders,
       COALESCE(revenue, 0) AS revenue
FROM last LEFT JOIN counts USING (customer_id) LEFT JOIN revenues USING (customer_id)
"""
