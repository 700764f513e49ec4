"""Customer, product and period analytics over the sales lines.

Like ``kpis``, every function takes the sales lines of
``marts.sales_summary``; those needing an order's status or payment method
or a customer's state take sales lines widened with those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import day_of, line_value, month_of, money_or_zero, ratio
from cartwheel.operators.calendar import period_calendar
from cartwheel.operators.kpis import fixed, monthly_revenue, revenue_sum
from cartwheel.operators.marts import sales_sql
from cartwheel.operators.ordered import consecutive_gaps, running_total

DAY_SECONDS = 86400.0


def repeat_purchase_rate(sales: DataFrame) -> DataFrame:
    per = sales.groupBy("customer_id").agg(F.countDistinct("order_id").alias("_orders"))
    return per.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_orders") >= 2, 1)).alias("repeat_buyers"),
    ).withColumn("rate", ratio("repeat_buyers", F.when(F.col("buyers") != 0, F.col("buyers"))))


def revenue_by_state(sales_with_state: DataFrame) -> DataFrame:
    return sales_with_state.groupBy("state").agg(
        money_or_zero(revenue_sum()).alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("buyers"),
    )


def payment_method_mix(sales_with_payment: DataFrame) -> DataFrame:
    per = sales_with_payment.groupBy(month_of("order_date").alias("month"), "payment_method").agg(
        F.countDistinct("order_id").alias("orders"),
        money_or_zero(revenue_sum()).alias("revenue"),
    )
    # Rows are (month, method) pairs: a few per month.
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return per.withColumn("share", F.when(month_total != 0, ratio("revenue", month_total)))


def order_status_breakdown(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per stored status: orders, orders with lines, and the value of their lines."""
    per_order = order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(line_value()).alias("_value"))
    return (
        orders.select("order_id", "status").join(per_order, "order_id", "left")
        .groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("_lines") > 0, 1)).alias("orders_with_lines"),
            money_or_zero(F.sum("_value").cast("decimal(38,2)")).alias("revenue"),
        )
    )


def refund_rate_by_product(sales_with_status: DataFrame) -> DataFrame:
    refunded = F.lower(F.trim(F.col("status"))) == "refunded"
    return sales_with_status.groupBy("products_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(refunded, 1)).alias("refunded_lines"),
    ).withColumn("refund_rate", ratio("refunded_lines", "lines"))


def basket_size_distribution(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    per_order = order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    k = F.coalesce(F.col("_n"), F.lit(0)).cast("int")
    return orders.select("order_id").join(per_order, "order_id", "left").groupBy(
        k.alias("lines_per_order")).agg(F.count(F.lit(1)).alias("orders"))


def purchase_intervals(sales: DataFrame) -> DataFrame:
    """Per customer with two or more distinct orders: mean and longest gap between orders, in days."""
    orders = sales.where(F.col("order_date").isNotNull()).select("customer_id", "order_id", "order_date").distinct()
    gaps = consecutive_gaps(orders, "customer_id", "order_date", "_gap")
    span = F.timestamp_diff("MICROSECOND", F.min("order_date"), F.max("order_date")) / 1e6 / DAY_SECONDS
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        span.alias("_span"),
        (F.max("_gap") / DAY_SECONDS).alias("max_gap_days"),
    ).where(F.col("orders") >= 2).select(
        "customer_id", "orders", (F.col("_span") / (F.col("orders") - 1)).alias("mean_gap_days"), "max_gap_days")


def discount_impact(sales: DataFrame) -> DataFrame:
    gross = F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)")
    return sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("discount") > 0, 1)).alias("discounted_lines"),
        F.sum("discount").cast("decimal(38,2)").alias("discount_total"),
        gross.alias("gross"),
    ).withColumn("discount_rate", ratio("discount_total", F.when(F.col("gross") != 0, F.col("gross"))))


def customer_profile(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Every customer's profile with purchase history and favourite category."""
    history = sales.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        revenue_sum().alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    by_category = sales.where(F.col("category").isNotNull()).groupBy("customer_id", "category").agg(
        revenue_sum().alias("_rev"))
    # Largest revenue first, null revenue last, then the smallest category text.
    rank_key = F.struct(F.col("_rev").isNull(), -F.col("_rev"), F.col("category"))
    favourite = by_category.groupBy("customer_id").agg(F.min_by("category", rank_key).alias("top_category"))
    return (
        customers.select("customer_id", "name", "state", "signup_date")
        .join(history, "customer_id", "left")
        .join(favourite, "customer_id", "left")
        .select(
            "customer_id", "name", "state", "signup_date",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            money_or_zero(F.col("revenue")).alias("revenue"),
            "first_order", "last_order", "top_category",
        )
    )


def cumulative_daily_revenue(sales: DataFrame) -> DataFrame:
    daily = sales.groupBy(day_of("order_date").alias("day")).agg(revenue_sum().alias("revenue"))
    out = running_total(daily, [F.col("day").asc_nulls_last()], "revenue", "cumulative_revenue")
    return out.select("day", "revenue", F.col("cumulative_revenue").cast("decimal(38,2)"))


def _daily_series(sales: DataFrame) -> DataFrame:
    daily = fixed(sales.groupBy(day_of("order_date").alias("day")).agg(revenue_sum().alias("revenue")))
    calendar = period_calendar(daily, "day", "day", "1 day")
    return calendar.join(daily, "day", "left").select("day", money_or_zero(F.col("revenue")).alias("revenue"))


def moving_average_revenue(sales: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of daily revenue over this day and the ``days - 1`` before it.

    The series is one row per calendar day, so the window is over days, not data.
    """
    w = Window.orderBy("day").rowsBetween(-(days - 1), 0)
    return _daily_series(sales).select(
        "day", "revenue", ratio(F.sum("revenue").over(w), F.count(F.lit(1)).over(w)).alias("avg_7d"))


def year_over_year_monthly(sales: DataFrame) -> DataFrame:
    series = monthly_revenue(sales)
    before = series.select(F.add_months("month", 12).alias("month"), F.col("revenue").alias("revenue_year_before"))
    return series.join(before, "month", "left").select(
        "month", "revenue", "revenue_year_before",
        F.when(F.col("revenue_year_before") != 0,
               ratio(F.col("revenue") - F.col("revenue_year_before"), "revenue_year_before")).alias("yoy_growth"),
    )


def top_products_per_category(sales: DataFrame, n: int = 3, salts: int = 16) -> DataFrame:
    """The ``n`` highest-revenue products of each category, ranked 1..n.

    Ranking runs in two rounds: first within (category, salt) groups, a
    spread of each category over ``salts`` tasks, then over the at most
    ``n * salts`` survivors per category.
    """
    per = sales.groupBy("category", "products_id").agg(money_or_zero(revenue_sum()).alias("revenue"))
    order = [F.col("revenue").desc(), F.col("products_id").asc()]
    salt = F.pmod(F.xxhash64("products_id"), F.lit(salts))
    first = per.withColumn("_salt", salt).withColumn(
        "_r", F.row_number().over(Window.partitionBy("category", "_salt").orderBy(*order))
    ).where(F.col("_r") <= n)
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy("category").orderBy(*order)))
    return final.where(F.col("rank") <= n).select("category", F.col("rank").cast("int"), "products_id", "revenue")


def revenue_rollup(sales: DataFrame) -> DataFrame:
    """Revenue by (year, category), with year subtotals and a grand total."""
    rolled = sales.rollup(F.year("order_date").alias("year"), "category").agg(
        money_or_zero(revenue_sum()).alias("revenue"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "year_category").when(F.col("_g") == 1, "year").otherwise("total")
    return rolled.select(level.alias("level"), F.col("year").cast("int"), "category", "revenue")


# Reference SQL (DuckDB) over the warehouse tables, used by the tests.

_SALES = f"sales AS ({sales_sql()})"

REPEAT_PURCHASE_RATE_SQL = f"""WITH {_SALES},
per AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM sales GROUP BY 1)
SELECT COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CASE WHEN COUNT(*) > 0 THEN (COUNT(*) FILTER (WHERE n >= 2))::DOUBLE / COUNT(*) END AS rate
FROM per"""

REVENUE_BY_STATE_SQL = f"""WITH sales AS ({sales_sql(customer_columns=("state",))})
SELECT state, COALESCE(SUM(total_value), 0) AS revenue, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT customer_id) AS buyers
FROM sales GROUP BY state"""

PAYMENT_METHOD_MIX_SQL = f"""WITH sales AS ({sales_sql(order_columns=("payment_method",))}),
per AS (SELECT date_trunc('month', order_date)::DATE AS month, payment_method,
               COUNT(DISTINCT order_id) AS orders, COALESCE(SUM(total_value), 0) AS revenue
        FROM sales GROUP BY 1, 2)
SELECT month, payment_method, orders, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY month) <> 0
            THEN revenue::DOUBLE / (SUM(revenue) OVER (PARTITION BY month))::DOUBLE END AS share
FROM per"""

ORDER_STATUS_BREAKDOWN_SQL = """
WITH per AS (SELECT order_id, COUNT(*) AS n, SUM(quantity * unit_price - discount) AS v
             FROM shop_order_items GROUP BY 1)
SELECT o.status, COUNT(*) AS orders, COUNT(*) FILTER (WHERE per.n > 0) AS orders_with_lines,
       COALESCE(SUM(per.v), 0) AS revenue
FROM shop_orders o LEFT JOIN per ON o.order_id = per.order_id GROUP BY o.status"""

REFUND_RATE_BY_PRODUCT_SQL = f"""WITH sales AS ({sales_sql(order_columns=("status",))})
SELECT products_id, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'refunded') AS refunded_lines,
       (COUNT(*) FILTER (WHERE lower(trim(status)) = 'refunded'))::DOUBLE / COUNT(*) AS refund_rate
FROM sales GROUP BY products_id"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH per AS (SELECT order_id, COUNT(*) AS n FROM shop_order_items GROUP BY 1)
SELECT COALESCE(per.n, 0)::INT AS lines_per_order, COUNT(*) AS orders
FROM shop_orders o LEFT JOIN per ON o.order_id = per.order_id GROUP BY 1"""

PURCHASE_INTERVALS_SQL = f"""WITH {_SALES},
o AS (SELECT DISTINCT customer_id, order_id, order_date FROM sales WHERE order_date IS NOT NULL),
g AS (SELECT customer_id, order_date,
             epoch_us(order_date) - LAG(epoch_us(order_date)) OVER (PARTITION BY customer_id ORDER BY order_date)
               AS gap FROM o)
SELECT customer_id, COUNT(*) AS orders,
       (epoch_us(MAX(order_date)) - epoch_us(MIN(order_date))) / 1e6 / 86400.0 / (COUNT(*) - 1) AS mean_gap_days,
       MAX(gap) / 1e6 / 86400.0 AS max_gap_days
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2"""

DISCOUNT_IMPACT_SQL = f"""WITH {_SALES}
SELECT category, COUNT(*) AS lines, COUNT(*) FILTER (WHERE discount > 0) AS discounted_lines,
       SUM(discount) AS discount_total, SUM(quantity * unit_price) AS gross,
       CASE WHEN SUM(quantity * unit_price) <> 0
            THEN SUM(discount)::DOUBLE / SUM(quantity * unit_price)::DOUBLE END AS discount_rate
FROM sales GROUP BY category"""

CUSTOMER_PROFILE_SQL = f"""WITH {_SALES},
h AS (SELECT customer_id, COUNT(DISTINCT order_id) AS orders, SUM(total_value) AS revenue,
             MIN(order_date) AS first_order, MAX(order_date) AS last_order FROM sales GROUP BY 1),
bc AS (SELECT customer_id, category, SUM(total_value) AS rev FROM sales WHERE category IS NOT NULL GROUP BY 1, 2),
fav AS (SELECT customer_id, category AS top_category FROM bc
        QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY rev DESC NULLS LAST, category) = 1)
SELECT c.customer_id, c.name, c.state, c.signup_date, COALESCE(h.orders, 0) AS orders,
       COALESCE(h.revenue, 0) AS revenue, h.first_order, h.last_order, fav.top_category
FROM shop_customers c LEFT JOIN h ON c.customer_id = h.customer_id
LEFT JOIN fav ON c.customer_id = fav.customer_id"""

CUMULATIVE_DAILY_REVENUE_SQL = f"""WITH {_SALES},
d AS (SELECT order_date::DATE AS day, SUM(total_value) AS revenue FROM sales GROUP BY 1)
SELECT day, revenue,
       SUM(revenue) OVER (ORDER BY day NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_revenue
FROM d"""

MOVING_AVERAGE_REVENUE_SQL = f"""WITH {_SALES},
d AS (SELECT order_date::DATE AS day, SUM(total_value) AS revenue FROM sales WHERE order_date IS NOT NULL GROUP BY 1),
cal AS (SELECT gs::DATE AS day FROM generate_series(
          (SELECT MIN(day) FROM d)::TIMESTAMP, (SELECT MAX(day) FROM d)::TIMESTAMP, INTERVAL 1 DAY) t(gs)),
s AS (SELECT cal.day, COALESCE(d.revenue, 0) AS revenue FROM cal LEFT JOIN d USING (day))
SELECT day, revenue,
       (SUM(revenue) OVER w)::DOUBLE / (COUNT(*) OVER w) AS avg_7d
FROM s WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

YEAR_OVER_YEAR_MONTHLY_SQL = f"""WITH {_SALES},
m AS (SELECT date_trunc('month', order_date)::DATE AS month, SUM(total_value) AS revenue FROM sales GROUP BY 1),
cal AS (SELECT gs::DATE AS month FROM generate_series(
          (SELECT MIN(month) FROM m)::TIMESTAMP, (SELECT MAX(month) FROM m)::TIMESTAMP, INTERVAL 1 MONTH) t(gs)),
s AS (SELECT cal.month, COALESCE(m.revenue, 0) AS revenue FROM cal LEFT JOIN m USING (month))
SELECT s.month, s.revenue, p.revenue AS revenue_year_before,
       CASE WHEN p.revenue <> 0 THEN (s.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE END AS yoy_growth
FROM s LEFT JOIN s p ON p.month = (s.month - INTERVAL 12 MONTH)::DATE"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {_SALES},
per AS (SELECT category, products_id, COALESCE(SUM(total_value), 0) AS revenue FROM sales GROUP BY 1, 2)
SELECT category, rank::INT AS rank, products_id, revenue FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC, products_id) AS rank FROM per)
WHERE rank <= 3"""

REVENUE_ROLLUP_SQL = f"""WITH {_SALES},
y AS (SELECT year(order_date) AS y, category, total_value FROM sales)
SELECT CASE GROUPING(y, category) WHEN 0 THEN 'year_category' WHEN 1 THEN 'year' ELSE 'total' END AS level,
       y::INT AS year, category, COALESCE(SUM(total_value), 0) AS revenue
FROM y GROUP BY ROLLUP (y, category)"""
