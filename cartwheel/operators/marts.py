"""The six sales marts and the line-value projection.

``sales_summary`` is the denormalised fact every dashboard measure reads:
one row per order line whose order, customer and product all exist, with
the line value. The other marts are plain aggregates of it or of the base
tables.

Plan notes. Order lines are the largest table. Orders are joined to
customers first (both narrower than lines), then lines are joined to products
(the catalogue is small, so the planner broadcasts it when its measured size
allows) and to the order/customer rows on ``order_id``. The outer-join marts
aggregate lines per order or per product *before* joining, so the join and
the final aggregate see one row per order or product instead of one per line,
and a product or customer holding a large share of lines is summed by partial
aggregation on every executor instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import day_of, line_value, month_of, ratio
from cartwheel.operators.load import version_at

SALES_COLUMNS = [
    "order_id", "order_date", "customer_id", "customer_name", "products_id", "product_name",
    "category", "quantity", "unit_price", "discount", "total_value",
]


# The stored mart has a folder for each of these, so that a period opens its own months alone. Lines without a
# date have a folder of their own.
SALE_MONTH = "sale_month"


def by_month(sales: DataFrame) -> DataFrame:
    """``sales`` with its month, spread so that every month's lines are written to few, evenly sized files."""
    return sales.withColumn(SALE_MONTH, month_of("order_date")).hint("rebalance", SALE_MONTH)


def order_item_totals(order_items: DataFrame) -> DataFrame:
    """Every order line as stored, with ``total_value``; no join."""
    return order_items.select(
        "order_item_id", "order_id", "products_id", "quantity", "unit_price", "discount",
        line_value().alias("total_value"),
    )


def sales_summary(orders: DataFrame, customers: DataFrame, order_items: DataFrame,
                  products: DataFrame, order_columns: tuple[str, ...] = (),
                  customer_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per order line with a known order, customer and product.

    All statuses count; repeated lines and a product listed twice in an order
    all stay. Keys match by exact text and null never matches.

    ``order_columns`` and ``customer_columns`` carry extra fields of the
    order (``status``, ``payment_method``) or customer (``state``) onto each
    line, after the standard columns.
    """
    buyers = orders.select("order_id", "order_date", "customer_id", *order_columns).join(
        customers.select("customer_id", F.col("name").alias("customer_name"), *customer_columns),
        "customer_id",
    )
    lines = order_items.select("order_id", "products_id", "quantity", "unit_price", "discount").join(
        products.select("products_id", F.col("name").alias("product_name"), "category"), "products_id"
    )
    return lines.join(buyers, "order_id").select(
        *SALES_COLUMNS[:-1], line_value().alias("total_value"), *order_columns, *customer_columns,
    )


def sales_as_ordered(orders: DataFrame, order_items: DataFrame, customer_versions: DataFrame,
                     product_versions: DataFrame) -> DataFrame:
    """The lines of the sales summary with the customer's place and the product's category and list price
    as they stood when the order was made.

    Versions come from ``load.dated_versions``, one row per customer or product,
    so a record's past adds no rows to the joins.
    """
    lines = order_items.select("order_item_id", "order_id", "products_id", line_value().alias("total_value"))
    placed = lines.join(orders.select("order_id", "customer_id", "order_date"), "order_id").withColumn(
        "_day", day_of("order_date"))
    customer, product = version_at(F.col("_places"), F.col("_day")), version_at(F.col("_prices"), F.col("_day"))
    return placed.join(customer_versions.withColumnRenamed("versions", "_places"), "customer_id").withColumn(
        "_customer", customer).drop("_places").join(
        product_versions.withColumnRenamed("versions", "_prices"), "products_id").withColumn("_product", product).select(
        "order_item_id", "order_id", "order_date", "customer_id", "_customer.state", "_customer.city", "products_id",
        "_product.category", F.col("_product.price").alias("list_price"), "total_value")


def customer_activity(customers: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per customer, buyer or not.

    ``total_orders`` counts joined (order, line) rows, so an order counts once
    per line or once when it has no lines; ``total_spent`` and
    ``avg_order_value`` are the sum and mean of line values, per line.
    """
    per_order = order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(line_value()).alias("spent"),
        F.count(line_value()).alias("n_values"),
    )
    per_customer = (
        orders.select("order_id", "customer_id")
        .join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(F.col("order_id").isNotNull(), F.greatest(F.coalesce("n_lines", F.lit(0)), F.lit(1))).otherwise(0)).alias("rows"),
            F.sum("spent").alias("spent"),
            F.sum("n_values").alias("n_values"),
        )
    )
    return (
        customers.select("customer_id", "name")
        .join(per_customer, "customer_id", "left")
        .groupBy("customer_id", "name")
        .agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_orders"),
            F.sum("spent").cast("decimal(38,2)").alias("total_spent"),
            F.sum("n_values").alias("_n"),
        )
        .select("customer_id", "name", "total_orders", "total_spent",
                ratio("total_spent", "_n").alias("avg_order_value"))
    )


def product_performance(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per product, sold or not: units, revenue and mean discount per line.

    Lines count whether or not their order exists. An unsold product has
    three nulls.
    """
    per_product = order_items.groupBy("products_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(line_value()).alias("revenue"),
        F.sum("discount").alias("disc_sum"),
        F.count("discount").alias("disc_n"),
    )
    return (
        products.select("products_id", "name", "category")
        .join(per_product, "products_id", "left")
        .groupBy("products_id", "name", "category")
        .agg(
            F.sum("units").cast("bigint").alias("total_quantity_sold"),
            F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
            F.sum("disc_sum").alias("_d"),
            F.sum("disc_n").alias("_n"),
        )
        .select("products_id", "name", "category", "total_quantity_sold", "total_revenue",
                ratio("_d", "_n").alias("avg_discount"))
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per calendar day of ``order_date``; days without sales have no row."""
    return sales.groupBy(day_of("order_date").alias("day")).agg(
        F.sum("total_value").cast("decimal(38,2)").alias("revenue")
    )


def top_customers(sales: DataFrame) -> DataFrame:
    """Every buying customer by total spend, highest first (nulls first), ties by id."""
    return (
        sales.groupBy("customer_id", "customer_name")
        .agg(F.sum("total_value").cast("decimal(38,2)").alias("total_spent"))
        .orderBy(F.col("total_spent").desc_nulls_first(), F.col("customer_id").asc())
    )


def top_products(sales: DataFrame) -> DataFrame:
    """Every sold product by units, most first (nulls first), ties by id."""
    return (
        sales.groupBy("products_id", "product_name")
        .agg(F.sum("quantity").cast("bigint").alias("total_sold"))
        .orderBy(F.col("total_sold").desc_nulls_first(), F.col("products_id").asc())
    )


# Reference SQL (DuckDB) over the warehouse tables, used by the tests.

def sales_sql(order_columns: tuple[str, ...] = (), customer_columns: tuple[str, ...] = ()) -> str:
    """DuckDB SQL for the sales lines that the measures start from, with extra columns as in ``sales_summary``."""
    extra = "".join(f", {c}" for c in (*order_columns, *customer_columns))
    return f"""
SELECT order_id, products_id, customer_id, order_date, category, quantity, unit_price, discount,
       buyer.name AS customer_name, product.name AS product_name,
       quantity * unit_price - discount AS total_value{extra}
FROM shop_order_items
JOIN shop_products product USING (products_id)
JOIN shop_orders USING (order_id)
JOIN shop_customers buyer USING (customer_id)
"""


ORDER_ITEM_TOTALS_SQL = """
SELECT order_item_id, order_id, products_id, quantity, unit_price, discount,
       quantity * unit_price - discount AS total_value
FROM shop_order_items
"""

DAILY_REVENUE_SQL = f"""
WITH sales AS ({sales_sql()})
SELECT CAST(order_date AS DATE) AS day, SUM(total_value) AS revenue
FROM sales GROUP BY 1
"""

TOP_CUSTOMERS_SQL = f"""
WITH sales AS ({sales_sql()})
SELECT customer_id, customer_name, SUM(total_value) AS total_spent
FROM sales GROUP BY customer_id, customer_name
ORDER BY total_spent DESC NULLS FIRST, customer_id
"""

TOP_PRODUCTS_SQL = f"""
WITH sales AS ({sales_sql()})
SELECT products_id, product_name, SUM(quantity)::BIGINT AS total_sold
FROM sales GROUP BY products_id, product_name
ORDER BY total_sold DESC NULLS FIRST, products_id
"""
