"""Products that a customer has not bought yet, by their chance to be on the customer's next order line.

That chance is the chance of the product's category for this customer times
the product's share of the category's lines. The first is learned from the
customer's own lines, beside ``prior_lines`` lines spread as everyone's are: a
new customer is offered the best sellers, a regular one more of what they buy.

Customers are never paired with the whole catalogue. Within a category, and
among all categories that a customer never bought from, chances fall in the
order of plain sales. The ``n`` best new products therefore lie among the first
``n + b`` of such a list, where ``b`` counts the customer's own products on it,
and the work grows with the customers and their purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.kpis import fixed
from cartwheel.operators.ordered import running_total

WHOLE_SHOP = "all"


def _category_list(category: str = "category") -> F.Column:
    return F.concat(F.lit("category "), F.col(category)).alias("list")


def best_sellers(goods: DataFrame) -> DataFrame:
    """Every product on two lists, its category's and the whole shop's, numbered through all lists by sales."""
    lists = goods.select(_category_list(), "products_id", "sold").unionByName(
        goods.select(F.lit(WHOLE_SHOP).alias("list"), "products_id", "sold"))
    order = [F.col("list").asc(), F.col("sold").desc(), F.col("products_id").asc()]
    return fixed(running_total(lists.withColumn("_one", F.lit(1)), order, "_one", "position").drop("_one"))


def product_recommendations(sales: DataFrame, n: int = 10, prior_lines: float = 50.0) -> DataFrame:
    """The ``n`` likeliest products that each buying customer has not bought, ranked from 1; ties by product id.

    ``score`` is the chance that the customer's next line is of this product.
    A customer who has bought nearly the whole catalogue gets fewer than ``n``.
    Products without a category share one.
    """
    bought = fixed(sales.where(F.col("products_id").isNotNull()).groupBy("customer_id", "products_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min(F.coalesce("category", F.lit(""))).alias("category")))
    goods = bought.groupBy("products_id").agg(F.sum("lines").alias("sold"), F.min("category").alias("category"))
    ranked = best_sellers(goods)
    lists = ranked.groupBy("list").agg(
        F.min("position").alias("first"), F.max("position").alias("last"), F.sum("sold").alias("list_sold"))
    all_sold = bought.agg(F.sum("lines")).scalar()

    own = fixed(
        bought.select("customer_id", "products_id", "lines")
        .join(goods.select("products_id", _category_list()), "products_id")
        .groupBy("customer_id", "list").agg(F.count(F.lit(1)).alias("width"), F.sum("lines").alias("lines")))
    customers = own.groupBy("customer_id").agg(F.sum("width").alias("width"), F.sum("lines").alias("all_lines"))
    wanted = own.join(customers.drop("width"), "customer_id").unionByName(
        customers.withColumns({"list": F.lit(WHOLE_SHOP), "lines": F.lit(0)}))

    # How much likelier than for everyone. On the shop's own list this is the value for categories never bought
    # from; a product of a bought category that matters is also on that category's list, with the higher value.
    lift = (F.lit(prior_lines) + F.col("lines") * all_sold / F.col("list_sold")) / (prior_lines + F.col("all_lines"))
    end = F.least(F.col("last"), F.col("first") + F.col("width") + F.lit(n - 1))
    places = wanted.join(lists, "list").select(
        "customer_id", lift.alias("lift"), F.explode(F.sequence("first", end)).alias("position"))
    offers = places.join(ranked.select("position", "products_id", "sold"), "position").select(
        "customer_id", "products_id", (F.col("lift") * F.col("sold") / all_sold).alias("score"),
        F.lit(False).alias("owned"))
    owned = bought.select("customer_id", "products_id", F.lit(0.0).alias("score"), F.lit(True).alias("owned"))
    new = offers.unionByName(owned).groupBy("customer_id", "products_id").agg(
        F.max("score").alias("score"), F.bool_or("owned").alias("owned")).where(~F.col("owned"))
    best_first = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("products_id").asc())
    return new.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n).select(
        "customer_id", "rank", "products_id", "score")
