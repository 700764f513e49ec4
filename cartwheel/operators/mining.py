"""Basket mining and customer segmentation.

* ``product_pairs`` joins the distinct products of each order with each other,
  after dropping products too rare to be in a pair.
* ``frequent_itemsets`` mines the same baskets with Spark ML's parallel
  FP-growth.
* ``product_affinity_components`` labels the connected groups of the pair
  graph by repeatedly taking the smallest label among neighbours,
  checkpointing each round.
* ``customer_segments_kmeans`` runs Spark ML k-means and then exact Lloyd
  rounds until assignments stop changing, so every centre is the mean of its
  members and every customer sits at its nearest centre.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import money_or_zero
from cartwheel.operators.kpis import fixed, revenue_sum
from cartwheel.sources.storage import shared_dir


def baskets(sales: DataFrame) -> DataFrame:
    """One row per order with sales lines: ``items``, its distinct products in text order.

    Mining reads the baskets several times (count, FP-growth), so callers
    checkpoint them once.
    """
    return sales.where(F.col("products_id").isNotNull()).groupBy("order_id").agg(
        F.array_sort(F.collect_set("products_id")).alias("items"))


def _itemsets(b: DataFrame, min_count: float) -> tuple[DataFrame, F.Column]:
    """Itemsets in at least ``min_count`` of the baskets ``b``, and the basket count."""
    n = b.count()
    if n == 0:
        empty = b.sparkSession.createDataFrame([], "items array<string>, freq bigint")
        return empty, F.lit(0)
    # FP-growth keeps sets with freq >= ceil(minSupport * n); aim half a basket
    # low so rounding never drops a set at the threshold, then filter exactly.
    support = max(min_count - 0.5, 0.5) / n
    model = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=1.0).fit(b)
    sets = model.freqItemsets.where(F.col("freq") >= F.lit(min_count))
    return sets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq")), F.lit(n)


def product_pairs(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders."""
    items = fixed(sales.where(F.col("products_id").isNotNull()).select("order_id", "products_id").distinct())
    n = items.select("order_id").distinct().count()
    # A product in fewer orders than that is in no pair.
    common = items.groupBy("products_id").count().where(F.col("count") >= min_orders).select("products_id")
    left = items.join(common, "products_id")
    right = left.select("order_id", F.col("products_id").alias("product_b"))
    return left.withColumnRenamed("products_id", "product_a").join(right, "order_id").where(
        "product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders).withColumn("support", F.col("orders") / F.lit(n))


def frequent_itemsets(sales: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Product sets contained in at least ``min_support`` of all baskets."""
    b = fixed(baskets(sales))
    n = b.count()
    sets, total = _itemsets(b, math.ceil(min_support * n - 1e-9) if n else 1)
    return sets.select("items", F.col("freq").alias("orders"), (F.col("freq") / total).alias("support")).where(
        F.col("support") >= min_support)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertex`` and ``component``, the smallest vertex reachable from it, for every vertex on an edge.

    Every round a vertex takes the smallest label among its neighbours and then
    its label's own label, so a chain of n links settles in about log n rounds.
    Rounds go on until no label changes.
    """
    shared_dir(edges.sparkSession)
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).unionByName(
        edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("vertex"), F.least("a", "b").alias("component")).checkpoint()
    while True:
        offered = both.join(labels.withColumnRenamed("vertex", "b"), "b").groupBy(
            F.col("a").alias("vertex")).agg(F.min("component").alias("offer"))
        nearer = labels.join(offered, "vertex").select(
            "vertex", F.col("component").alias("old"), F.least("component", "offer").alias("component"))
        ahead = nearer.select(F.col("vertex").alias("component"), F.col("component").alias("next"))
        jumped = nearer.join(ahead, "component").select("vertex", "old", F.col("next").alias("component")).checkpoint()
        labels = jumped.drop("old")
        if jumped.where("component <> old").isEmpty():
            return labels


def product_affinity_components(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    pairs = product_pairs(sales, min_orders)
    comps = connected_components(pairs, "product_a", "product_b")
    return comps.withColumnRenamed("vertex", "products_id")


def _nearest(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """Assign each point to its nearest centre (lowest index on a tie)."""
    dists = [F.struct(((F.col("x") - cx) ** 2 + (F.col("y") - cy) ** 2).alias("d"), F.lit(i).alias("i"))
             for i, (cx, cy) in enumerate(centres)]
    return points.withColumn("segment", F.array_min(F.array(*dists))["i"])


def customer_segments_kmeans(sales: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """``k`` behaviour segments over x = ln(1 + revenue), y = ln(1 + distinct orders).

    Revenue below zero counts as zero so the logarithm is defined. Only the k
    centres (2k numbers) travel to the driver between rounds.
    """
    shared_dir(sales.sparkSession)
    per = sales.groupBy("customer_id").agg(
        money_or_zero(revenue_sum()).alias("revenue"), F.countDistinct("order_id").alias("orders"))
    points = per.select(
        "customer_id",
        F.log1p(F.greatest(F.col("revenue").cast("double"), F.lit(0.0))).alias("x"),
        F.log1p(F.col("orders").cast("double")).alias("y"),
    ).checkpoint()
    distinct = points.select("x", "y").distinct().limit(k).count()
    if distinct == 0:
        return points.select("customer_id", F.lit(0).alias("segment"), F.lit(None).cast("double").alias("cx"),
                             F.lit(None).cast("double").alias("cy"))
    kk = min(k, distinct)
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
    model = KMeans(k=kk, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(vec)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    assigned = _nearest(points, centres).checkpoint()
    while True:
        means = {r.segment: (r.cx, r.cy) for r in assigned.groupBy("segment").agg(
            F.avg("x").alias("cx"), F.avg("y").alias("cy")).collect()}
        if len(means) < kk:
            # Empty segments start again at the distinct points farthest from their centres.
            cen = F.element_at(F.array(*[F.array(F.lit(a), F.lit(b)) for a, b in centres]), F.col("segment") + 1)
            far = assigned.groupBy("x", "y").agg(F.max((F.col("x") - cen[0]) ** 2 + (F.col("y") - cen[1]) ** 2).alias("_d"))
            missing = [i for i in range(kk) if i not in means]
            spots = far.orderBy(F.col("_d").desc(), "x", "y").limit(len(missing)).collect()
            means |= {i: (spot.x, spot.y) for i, spot in zip(missing, spots)}
        new_centres = [means[i] for i in range(kk)]
        reassigned = _nearest(points, new_centres).checkpoint()
        moved = reassigned.join(assigned.select("customer_id", F.col("segment").alias("_old")), "customer_id").where(
            F.col("segment") != F.col("_old")).limit(1).count()
        assigned, centres = reassigned, new_centres
        if moved == 0 and len(means) == kk:
            break
    final = assigned.groupBy("segment").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"))
    return assigned.join(final, "segment").select("customer_id", F.col("segment").cast("int"), "cx", "cy")


# Reference SQL (DuckDB) for the pairs, used by the tests: a direct self-join
# of each order's distinct products.

PRODUCT_PAIRS_SQL = """
WITH sales AS (
  SELECT DISTINCT o.order_id, oi.products_id
  FROM shop_orders o
  JOIN shop_customers c ON o.customer_id = c.customer_id
  JOIN shop_order_items oi ON o.order_id = oi.order_id
  JOIN shop_products p ON oi.products_id = p.products_id),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM sales)
SELECT a.products_id AS product_a, b.products_id AS product_b, COUNT(*) AS orders,
       COUNT(*)::DOUBLE / ANY_VALUE(n.n) AS support
FROM sales a JOIN sales b ON a.order_id = b.order_id AND a.products_id < b.products_id, n
GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""
