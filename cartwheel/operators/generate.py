"""Synthetic order data at any size.

Generated tables have these shapes: numbered names and
e-mails, six states and six cities drawn independently, four categories,
prices of 20 to 1500 with two decimals, orders up to 90 days before
``as_of``, four statuses and four payment methods, one to three lines per
order, quantities of 1 to 5, and on about one line in four a discount of 5%
of one unit's price. Every value is a repeatable draw (``functions.random``),
so output does not depend on partitioning and a seed reproduces it.

A row picked "at random" from another table is a drawn index joined to a
dense numbering of that table: an equi-join, with no table on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.random import choice, draw, uniform_int, uuid_text
from cartwheel.operators.ordered import dense_index
from cartwheel.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

# Value domains of generated states, cities, categories, statuses and payment methods.
STATES = ["PR", "SP", "RJ", "RS", "SC", "MG"]
CITIES = ["Curitiba", "São Paulo", "Rio", "Porto Alegre", "Florianópolis", "Belo Horizonte"]
CATEGORIES = ["Eletrônicos", "Casa", "Esporte", "Moda"]
STATUSES = ["paid", "cancelled", "refunded", "pending"]
PAYMENT_METHODS = ["card", "pix", "boleto", "paypal"]


def _as_of(as_of: str) -> F.Column:
    return F.lit(as_of).cast("timestamp_ntz")


def gen_customers(spark: SparkSession, seed: int, as_of: str, n: int = 50) -> DataFrame:
    i = F.col("id")
    df = spark.range(n).select(
        uuid_text(seed, "customer", i).alias("customer_id"),
        F.format_string("Cliente %d", i).alias("name"),
        F.format_string("cliente%d@exemplo.com", i).alias("email"),
        F.date_sub(F.to_date(_as_of(as_of)), uniform_int(seed, "signup", 0, 365, i)).alias("signup_date"),
        F.lit("Brasil").alias("country"),
        choice(STATES, seed, "state", i).alias("state"),
        choice(CITIES, seed, "city", i).alias("city"),
    )
    return df.select([F.col(f.name).cast(f.dataType) for f in CUSTOMERS.schema.fields])


def gen_products(spark: SparkSession, seed: int, n: int = 20) -> DataFrame:
    i = F.col("id")
    cents = uniform_int(seed, "price", 2000, 150000, i)
    df = spark.range(n).select(
        uuid_text(seed, "product", i).alias("products_id"),
        F.format_string("SKU-%05d", i).alias("sku"),
        F.format_string("Produto %d", i).alias("name"),
        choice(CATEGORIES, seed, "category", i).alias("category"),
        (cents.cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias("price"),
    )
    return df.select([F.col(f.name).cast(f.dataType) for f in PRODUCTS.schema.fields])


def gen_orders(customers: DataFrame, seed: int, as_of: str, n: int = 100) -> DataFrame:
    """``n`` orders for customers drawn with replacement, dated 0 to 90 whole days before ``as_of``."""
    spark = customers.sparkSession
    numbered = dense_index(customers, "customer_id", "_pick")
    size = numbered.agg(F.count(F.lit(1))).scalar()
    i = F.col("id")
    orders = spark.range(n).select(
        "id",
        uuid_text(seed, "order", i).alias("order_id"),
        F.pmod(draw(seed, "order-customer", i), size).cast("int").alias("_pick"),
        (_as_of(as_of) - F.make_dt_interval(uniform_int(seed, "order-day", 0, 90, i))).alias("order_date"),
        choice(STATUSES, seed, "status", i).alias("status"),
        choice(PAYMENT_METHODS, seed, "payment", i).alias("payment_method"),
    )
    picked = orders.join(numbered, "_pick")
    return picked.select([F.col(f.name).cast(f.dataType) for f in ORDERS.schema.fields])


def gen_order_items(orders: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """One to three lines per order, each for a product drawn with replacement.

    ``unit_price`` is the product's price; one line in four has a discount of
    5% of that price, rounded half up to cents, and the others 0.00.
    """
    numbered = dense_index(products, "products_id", "_pick").join(
        products.select("products_id", "price"), "products_id")
    size = numbered.agg(F.count(F.lit(1))).scalar()
    oid = F.col("order_id")
    lines = orders.select("order_id").where(oid.isNotNull()).select(
        "order_id", F.explode(F.sequence(F.lit(1), uniform_int(seed, "lines", 1, 3, oid))).alias("_line"))
    line = F.col("_line")
    lines = lines.select(
        uuid_text(seed, "order-item", oid, line).alias("order_item_id"),
        "order_id",
        F.pmod(draw(seed, "item-product", oid, line), size).cast("int").alias("_pick"),
        uniform_int(seed, "quantity", 1, 5, oid, line).alias("quantity"),
        (uniform_int(seed, "discounted", 0, 3, oid, line) == 0).alias("_discounted"),
    )
    priced = lines.join(numbered, "_pick").select(
        "order_item_id", "order_id", "products_id", "quantity",
        F.col("price").alias("unit_price"),
        F.when(F.col("_discounted"), F.round(F.col("price") * F.lit(0.05).cast("decimal(3,2)"), 2))
        .otherwise(F.lit(0).cast("decimal(18,2)")).alias("discount"),
    )
    return priced.select([F.col(f.name).cast(f.dataType) for f in ORDER_ITEMS.schema.fields])
