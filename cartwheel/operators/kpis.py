"""Dashboard measures over the sales lines.

Every function takes ``sales``, the output of ``marts.sales_summary`` (all
order statuses), optionally widened with extra order or customer columns.
Definitions:

* revenue: the sum of non-null line values; 0.00 where a measure says so.
* a customer is *active* in a month if they have a sales line dated in it.
* period series (months, quarters, days) run gap-free from the first to the
  last sale; an empty period has revenue 0 and a lag is the previous period.
* ratios are doubles and null when the denominator is 0.

Aggregates run first; windows run only on the aggregated series, whose size
is the number of periods, or through ``ordered`` where the rows grow with the
data (products, customers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import month_of, money_or_zero, quarter_of, ratio
from cartwheel.operators.calendar import period_calendar
from cartwheel.operators.marts import SALE_MONTH, SALES_COLUMNS, sales_sql
from cartwheel.operators.ordered import counts_before, running_total
from cartwheel.sources.storage import shared_dir



def revenue_sum():
    """Sum of non-null line values, as ``decimal(38,2)``; null when there are none."""
    return F.sum("total_value").cast("decimal(38,2)")


def filter_period(sales: DataFrame, start: str = "2025-09-01 00:00:00",
                  end: str = "2026-01-01 00:00:00") -> DataFrame:
    """Sales lines with ``start <= order_date < end``; the filter reaches the scan.

    Of a sales summary stored by month, only the period's months are read.
    """
    first, last = (F.lit(day).cast("timestamp_ntz") for day in (start, end))
    if SALE_MONTH in sales.columns:
        sales = sales.where(F.col(SALE_MONTH).between(
            month_of(first), month_of(F.timestamp_add("MICROSECOND", F.lit(-1), last))))
    return sales.where((F.col("order_date") >= first) & (F.col("order_date") < last))


def total_revenue(sales: DataFrame) -> DataFrame:
    return sales.agg(money_or_zero(revenue_sum()).alias("revenue"))


def average_ticket(sales: DataFrame) -> DataFrame:
    """Revenue, distinct orders and revenue per order."""
    return sales.agg(
        money_or_zero(revenue_sum()).alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
    ).withColumn("average_ticket", ratio("revenue", "orders"))


def fixed(df: DataFrame) -> DataFrame:
    """Checkpoint a small aggregate so every later use reads it instead of re-running its plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def customer_months(sales: DataFrame) -> DataFrame:
    """One row per (customer_id, month) with sales lines: revenue, units and distinct orders.

    The one pass over the sales lines that every monthly customer measure
    shares; checkpointed, so the sales join runs once per measure. An order
    has one customer and one date, so distinct orders add up across customers.
    """
    return fixed(sales.groupBy("customer_id", month_of("order_date").alias("month")).agg(
        revenue_sum().alias("revenue"),
        F.sum("quantity").alias("units"),
        F.countDistinct("order_id").alias("orders"),
    ))


def _series(per: DataFrame, name: str, step: str, columns: dict[str, F.Column]) -> DataFrame:
    """``per`` (one row per period) on the gap-free calendar of its periods; missing periods get 0."""
    calendar = period_calendar(per, name, name, step)
    joined = calendar.join(per, name, "left")
    return joined.select(name, *[expr.alias(out) for out, expr in columns.items()])


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per month on the gap-free calendar (0 for an empty month), from one pass over the lines."""
    per = fixed(sales.groupBy(month_of("order_date").alias("month")).agg(revenue_sum().alias("revenue")))
    return _series(per, "month", "1 month", {"revenue": money_or_zero(F.col("revenue"))})


def _growth(series: DataFrame, name: str) -> DataFrame:
    # The series has one row per period: a small, bounded window.
    w = Window.orderBy(name)
    prev = F.lag("revenue").over(w)
    return series.select(
        name, "revenue", prev.alias("previous_revenue"),
    ).withColumn(
        "growth",
        F.when(F.col("previous_revenue") != 0,
               ratio(F.col("revenue") - F.col("previous_revenue"), "previous_revenue")),
    )


def monthly_growth(sales: DataFrame) -> DataFrame:
    return _growth(monthly_revenue(sales), "month")


def quarterly_growth(sales: DataFrame) -> DataFrame:
    per = fixed(sales.groupBy(quarter_of("order_date").alias("quarter")).agg(revenue_sum().alias("revenue")))
    return _growth(_series(per, "quarter", "3 months", {"revenue": money_or_zero(F.col("revenue"))}), "quarter")


def category_performance(sales: DataFrame) -> DataFrame:
    """Revenue, units, distinct orders and revenue share per category as stored."""
    per = sales.groupBy("category").agg(
        money_or_zero(revenue_sum()).alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.countDistinct("order_id").alias("orders"),
    )
    # One row per category: the total is a window over that small table.
    total = F.sum("revenue").over(Window.partitionBy())
    return per.withColumn("revenue_share", F.when(total != 0, ratio("revenue", total)))


def first_purchase(sales: DataFrame) -> DataFrame:
    """customer_id and the month of their earliest sales line."""
    return sales.groupBy("customer_id").agg(month_of(F.min("order_date")).alias("cohort_month"))


def active_months(sales: DataFrame) -> DataFrame:
    """Distinct (customer_id, month) pairs with a sales line."""
    return sales.select("customer_id", month_of("order_date").alias("month")).distinct()


def _cohorts(cm: DataFrame) -> DataFrame:
    return cm.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))


def _acquisition(cm: DataFrame) -> DataFrame:
    new = _cohorts(cm).groupBy(F.col("cohort_month").alias("month")).agg(F.count(F.lit(1)).alias("new_customers"))
    calendar = period_calendar(cm, "month", "month", "1 month")
    return calendar.join(new, "month", "left").select(
        "month", F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"))


def customer_acquisition(sales: DataFrame) -> DataFrame:
    return _acquisition(customer_months(sales))


def _retention_counts(cm: DataFrame) -> DataFrame:
    """month, active, previous_active, retained on the gap-free calendar."""
    act = cm.select("customer_id", "month")
    active = act.groupBy("month").agg(F.count(F.lit(1)).alias("active"))
    # Customers active in a month and in the one before: an equi-join of the
    # activity pairs with themselves shifted one month.
    shifted = act.select("customer_id", F.add_months("month", 1).alias("month"))
    retained = act.join(shifted, ["customer_id", "month"]).groupBy("month").agg(
        F.count(F.lit(1)).alias("retained"))
    calendar = period_calendar(cm, "month", "month", "1 month")
    series = (
        calendar.join(active, "month", "left").join(retained, "month", "left")
        .select("month", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
                F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"))
    )
    w = Window.orderBy("month")
    return series.withColumn("previous_active", F.coalesce(F.lag("active").over(w), F.lit(0)).cast("bigint"))


def customer_retention(sales: DataFrame) -> DataFrame:
    return _retention_counts(customer_months(sales)).select(
        "month", "active", "previous_active", "retained",
        ratio("retained", F.when(F.col("previous_active") != 0, F.col("previous_active"))).alias("retention_rate"),
    )


def customer_churn(sales: DataFrame) -> DataFrame:
    r = _retention_counts(customer_months(sales))
    churned = (F.col("previous_active") - F.col("retained")).cast("bigint")
    return r.select(
        "month", "previous_active", churned.alias("churned"),
        ratio(churned, F.when(F.col("previous_active") != 0, F.col("previous_active"))).alias("churn_rate"),
    )


def customer_value(sales: DataFrame) -> DataFrame:
    """Historical value per buying customer."""
    return sales.groupBy("customer_id").agg(
        money_or_zero(revenue_sum()).alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    ).select("customer_id", "revenue", "orders", ratio("revenue", "orders").alias("average_ticket"),
             "first_order", "last_order")


def _top_n(ranked: DataFrame, order_cols: list, n: int) -> DataFrame:
    """First ``n`` rows of ``ranked`` in order, numbered 1..n.

    ``orderBy().limit()`` plans as a top-k: each task keeps its own best n and
    only those meet in the final task, so the window below numbers at most n rows.
    """
    top = ranked.orderBy(*order_cols).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)))


def top_spenders(sales: DataFrame, n: int = 10) -> DataFrame:
    per = sales.groupBy("customer_id", "customer_name").agg(revenue_sum().alias("total_spent"))
    order = [F.col("total_spent").desc_nulls_first(), F.col("customer_id").asc(), F.col("customer_name").asc()]
    return _top_n(per, order, n).select("rank", "customer_id", "customer_name", "total_spent")


def top_products_by_revenue(sales: DataFrame, n: int = 10) -> DataFrame:
    per = sales.groupBy("products_id", "product_name").agg(revenue_sum().alias("revenue"))
    order = [F.col("revenue").desc_nulls_first(), F.col("products_id").asc(), F.col("product_name").asc()]
    return _top_n(per, order, n).select("rank", "products_id", "product_name", "revenue")


def abc_classification(sales: DataFrame, a: float = 0.80, b: float = 0.95) -> DataFrame:
    """ABC classes by cumulative revenue share, largest revenue first.

    A product is 'A' when the share accumulated before it is below ``a``, 'B'
    when below ``b``, else 'C'. Shares are compared exactly, in decimals:
    ``before < a * total``.
    """
    per = sales.groupBy("products_id").agg(money_or_zero(revenue_sum()).alias("revenue"))
    order = [F.col("revenue").desc(), F.col("products_id").asc()]
    cum = running_total(per, order, "revenue", "_through")
    # ``cum`` reads checkpointed slices, so its total is cheap to take again.
    with_total = cum.withColumn("_total", cum.agg(money_or_zero(F.sum("revenue"))).scalar())
    before = F.col("_through") - F.col("revenue")
    a_lit = F.lit(str(a)).cast("decimal(10,6)")
    b_lit = F.lit(str(b)).cast("decimal(10,6)")
    klass = (
        F.when(F.col("_total") == 0, F.lit("A"))
        .when(before < F.col("_total") * a_lit, F.lit("A"))
        .when(before < F.col("_total") * b_lit, F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return with_total.select(
        "products_id", "revenue",
        F.when(F.col("_total") != 0, ratio("_through", "_total")).alias("cumulative_share"),
        klass.alias("abc_class"),
    )


def category_trend(sales: DataFrame) -> DataFrame:
    return sales.groupBy(month_of("order_date").alias("month"), "category").agg(revenue_sum().alias("revenue"))


def items_sold(sales: DataFrame) -> DataFrame:
    per = fixed(sales.groupBy(month_of("order_date").alias("month")).agg(F.sum("quantity").alias("units")))
    return _series(per, "month", "1 month", {"units": F.coalesce("units", F.lit(0)).cast("bigint")})


def monthly_kpis(sales: DataFrame) -> DataFrame:
    """One dashboard row per month on the gap-free calendar, all from one pass over the lines."""
    cm = customer_months(sales)
    per = cm.groupBy("month").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
    )
    return (
        _retention_counts(cm).join(per, "month", "left").join(_acquisition(cm), "month", "left")
        .select(
            "month",
            money_or_zero(F.col("revenue")).alias("revenue"),
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
            ratio(money_or_zero(F.col("revenue")), F.when(F.col("orders") != 0, F.col("orders"))).alias("average_ticket"),
            "active", "new_customers", "retained",
            (F.col("previous_active") - F.col("retained")).cast("bigint").alias("churned"),
        )
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Per first-purchase month, how many of its customers are active k months later."""
    cm = customer_months(sales).where(F.col("month").isNotNull())
    cohorts = _cohorts(cm)
    act = cm.select("customer_id", "month").join(cohorts, "customer_id")
    offset = F.months_between("month", "cohort_month").cast("int")
    active = act.groupBy("cohort_month", offset.alias("month_offset")).agg(F.count(F.lit(1)).alias("active"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = cm.agg(F.max("month")).scalar()
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int"))).alias("month_offset"),
    )
    return grid.join(active, ["cohort_month", "month_offset"], "left").select(
        "cohort_month", "month_offset", "cohort_size",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        ratio(F.coalesce("active", F.lit(0)), "cohort_size").alias("rate"),
    )


def rfm_segments(sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 by rank among buying customers.

    With N buying customers, f_score = 1 + floor(5 * (customers with strictly
    smaller frequency) / N), m_score likewise on monetary, and r_score on
    strictly larger recency_days, so the most recent buyers score 5. A
    customer whose sales lines all lack an order date has null recency and
    r_score 1.
    """
    per = fixed(sales.groupBy("customer_id").agg(
        F.to_date(F.max("order_date")).alias("_last"),
        F.countDistinct("order_id").alias("frequency"),
        money_or_zero(revenue_sum()).alias("monetary"),
    ))
    ref = per.agg(F.date_add(F.max("_last"), 1)).scalar()
    n = per.agg(F.count(F.lit(1))).scalar()
    per = per.select("customer_id", F.datediff(ref, "_last").alias("recency_days"), "frequency", "monetary")
    ranked = counts_before(per, {
        "_f_below": F.col("frequency"), "_m_below": F.col("monetary"), "_r_above": -F.col("recency_days")})

    def score(c: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / n)).cast("int")

    out = ranked.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("_r_above").alias("r_score"), score("_f_below").alias("f_score"), score("_m_below").alias("m_score"),
    )
    return out.withColumn("segment", F.concat_ws("", "r_score", "f_score", "m_score"))


# Reference SQL (DuckDB) over the warehouse tables, used by the tests.



_SALES = f"sales AS ({sales_sql()})"
_MONTHS = """cal AS (
  SELECT gs::DATE AS month
  FROM generate_series(
    (SELECT date_trunc('month', MIN(order_date)) FROM sales),
    (SELECT date_trunc('month', MAX(order_date)) FROM sales),
    INTERVAL 1 MONTH) t(gs))"""
_RETENTION = f"""WITH {_SALES}, {_MONTHS},
act AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM sales),
a AS (SELECT month, COUNT(*) AS active FROM act GROUP BY 1),
r AS (SELECT a1.month, COUNT(*) AS retained FROM act a1 JOIN act a0
      ON a1.customer_id = a0.customer_id AND a0.month = (a1.month - INTERVAL 1 MONTH)::DATE GROUP BY 1),
s AS (SELECT cal.month, COALESCE(a.active, 0) AS active, COALESCE(r.retained, 0) AS retained
      FROM cal LEFT JOIN a USING (month) LEFT JOIN r USING (month)),
s2 AS (SELECT month, active, COALESCE(LAG(active) OVER (ORDER BY month), 0) AS previous_active, retained FROM s)"""

SALES_IN_PERIOD_SQL = f"""WITH {_SALES}
SELECT {', '.join(SALES_COLUMNS)} FROM sales
WHERE order_date >= TIMESTAMP '2025-09-01 00:00:00' AND order_date < TIMESTAMP '2026-01-01 00:00:00'"""

TOTAL_REVENUE_SQL = f"WITH {_SALES} SELECT COALESCE(SUM(total_value), 0) AS revenue FROM sales"

AVERAGE_TICKET_SQL = f"""WITH {_SALES}
SELECT COALESCE(SUM(total_value), 0) AS revenue, COUNT(DISTINCT order_id) AS orders,
       CASE WHEN COUNT(DISTINCT order_id) > 0
            THEN COALESCE(SUM(total_value), 0)::DOUBLE / COUNT(DISTINCT order_id) END AS average_ticket
FROM sales"""


def _growth_sql(unit: str, step: str) -> str:
    return f"""WITH {_SALES},
m AS (SELECT date_trunc('{unit}', order_date)::DATE AS {unit}, SUM(total_value) AS revenue FROM sales GROUP BY 1),
cal AS (SELECT gs::DATE AS {unit} FROM generate_series(
    (SELECT MIN({unit}) FROM m)::TIMESTAMP, (SELECT MAX({unit}) FROM m)::TIMESTAMP, INTERVAL {step}) t(gs)),
s AS (SELECT cal.{unit}, COALESCE(m.revenue, 0) AS revenue FROM cal LEFT JOIN m USING ({unit})),
l AS (SELECT {unit}, revenue, LAG(revenue) OVER (ORDER BY {unit}) AS previous_revenue FROM s)
SELECT {unit}, revenue, previous_revenue,
       CASE WHEN previous_revenue <> 0 THEN (revenue - previous_revenue)::DOUBLE / previous_revenue::DOUBLE END AS growth
FROM l"""


MONTHLY_GROWTH_SQL = _growth_sql("month", "1 MONTH")
QUARTERLY_GROWTH_SQL = _growth_sql("quarter", "3 MONTH")

CATEGORY_PERFORMANCE_SQL = f"""WITH {_SALES}, t AS (SELECT SUM(total_value) AS total FROM sales)
SELECT category, COALESCE(SUM(total_value), 0) AS revenue, COALESCE(SUM(quantity), 0)::BIGINT AS units,
       COUNT(DISTINCT order_id) AS orders,
       CASE WHEN ANY_VALUE(t.total) <> 0 THEN COALESCE(SUM(total_value), 0)::DOUBLE / ANY_VALUE(t.total)::DOUBLE END
         AS revenue_share
FROM sales, t GROUP BY category"""

CUSTOMER_ACQUISITION_SQL = f"""WITH {_SALES}, {_MONTHS},
f AS (SELECT customer_id, date_trunc('month', MIN(order_date))::DATE AS month FROM sales GROUP BY 1)
SELECT cal.month, COUNT(f.customer_id) AS new_customers FROM cal LEFT JOIN f USING (month) GROUP BY 1"""

CUSTOMER_RETENTION_SQL = f"""{_RETENTION}
SELECT month, active, previous_active, retained,
       CASE WHEN previous_active <> 0 THEN retained::DOUBLE / previous_active END AS retention_rate
FROM s2"""

CUSTOMER_CHURN_SQL = f"""{_RETENTION}
SELECT month, previous_active, previous_active - retained AS churned,
       CASE WHEN previous_active <> 0 THEN (previous_active - retained)::DOUBLE / previous_active END AS churn_rate
FROM s2"""

CUSTOMER_VALUE_SQL = f"""WITH {_SALES}
SELECT customer_id, COALESCE(SUM(total_value), 0) AS revenue, COUNT(DISTINCT order_id) AS orders,
       COALESCE(SUM(total_value), 0)::DOUBLE / COUNT(DISTINCT order_id) AS average_ticket,
       MIN(order_date) AS first_order, MAX(order_date) AS last_order
FROM sales GROUP BY customer_id"""

TOP_SPENDERS_SQL = f"""WITH {_SALES},
per AS (SELECT customer_id, customer_name, SUM(total_value) AS total_spent FROM sales GROUP BY 1, 2)
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY total_spent DESC NULLS FIRST, customer_id, customer_name)::INT AS rank,
         customer_id, customer_name, total_spent FROM per) WHERE rank <= 10"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""WITH {_SALES},
per AS (SELECT products_id, product_name, SUM(total_value) AS revenue FROM sales GROUP BY 1, 2)
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS FIRST, products_id, product_name)::INT AS rank,
         products_id, product_name, revenue FROM per) WHERE rank <= 10"""

ABC_CLASSIFICATION_SQL = f"""WITH {_SALES},
per AS (SELECT products_id, COALESCE(SUM(total_value), 0) AS revenue FROM sales GROUP BY 1),
c AS (SELECT products_id, revenue,
             SUM(revenue) OVER (ORDER BY revenue DESC, products_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS through,
             SUM(revenue) OVER () AS total FROM per)
SELECT products_id, revenue,
       CASE WHEN total <> 0 THEN through::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN total = 0 THEN 'A'
            WHEN through - revenue < total * 0.80 THEN 'A'
            WHEN through - revenue < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM c"""

CATEGORY_TREND_SQL = f"""WITH {_SALES}
SELECT date_trunc('month', order_date)::DATE AS month, category, SUM(total_value) AS revenue
FROM sales GROUP BY 1, 2"""

ITEMS_SOLD_SQL = f"""WITH {_SALES}, {_MONTHS},
m AS (SELECT date_trunc('month', order_date)::DATE AS month, SUM(quantity) AS units FROM sales GROUP BY 1)
SELECT cal.month, COALESCE(m.units, 0)::BIGINT AS units FROM cal LEFT JOIN m USING (month)"""

MONTHLY_KPIS_SQL = f"""{_RETENTION},
m AS (SELECT date_trunc('month', order_date)::DATE AS month, SUM(total_value) AS revenue,
             COUNT(DISTINCT order_id) AS orders, SUM(quantity) AS units FROM sales GROUP BY 1),
f AS (SELECT customer_id, date_trunc('month', MIN(order_date))::DATE AS month FROM sales GROUP BY 1),
n AS (SELECT month, COUNT(*) AS new_customers FROM f GROUP BY 1)
SELECT s2.month, COALESCE(m.revenue, 0) AS revenue, COALESCE(m.orders, 0) AS orders,
       COALESCE(m.units, 0)::BIGINT AS units,
       CASE WHEN COALESCE(m.orders, 0) > 0 THEN COALESCE(m.revenue, 0)::DOUBLE / m.orders END AS average_ticket,
       s2.active, COALESCE(n.new_customers, 0) AS new_customers, s2.retained,
       s2.previous_active - s2.retained AS churned
FROM s2 LEFT JOIN m USING (month) LEFT JOIN n USING (month)"""

COHORT_RETENTION_SQL = f"""WITH {_SALES},
f AS (SELECT customer_id, date_trunc('month', MIN(order_date))::DATE AS cohort_month FROM sales GROUP BY 1),
act AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM sales),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1),
last AS (SELECT date_trunc('month', MAX(order_date))::DATE AS m FROM sales),
grid AS (SELECT cohort_month, cohort_size,
                UNNEST(generate_series(0, datediff('month', cohort_month, (SELECT m FROM last)))) AS month_offset
         FROM sizes),
a AS (SELECT f.cohort_month, datediff('month', f.cohort_month, act.month) AS month_offset, COUNT(*) AS active
      FROM act JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_month, g.month_offset::INT AS month_offset, g.cohort_size, COALESCE(a.active, 0) AS active,
       COALESCE(a.active, 0)::DOUBLE / g.cohort_size AS rate
FROM grid g LEFT JOIN a USING (cohort_month, month_offset)"""

RFM_SEGMENTS_SQL = f"""WITH {_SALES},
ref AS (SELECT MAX(order_date)::DATE + 1 AS d FROM sales),
per AS (SELECT customer_id, ((SELECT d FROM ref) - MAX(order_date)::DATE)::INT AS recency_days,
               COUNT(DISTINCT order_id) AS frequency, COALESCE(SUM(total_value), 0) AS monetary
        FROM sales GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM per),
r AS (SELECT *, RANK() OVER (ORDER BY frequency) - 1 AS f_below, RANK() OVER (ORDER BY monetary) - 1 AS m_below,
             CASE WHEN recency_days IS NOT NULL
                  THEN RANK() OVER (ORDER BY recency_days DESC NULLS LAST) - 1 ELSE 0 END AS r_above FROM per),
s AS (SELECT customer_id, recency_days, frequency, monetary,
             (1 + floor(5 * r_above / n))::INT AS r_score, (1 + floor(5 * f_below / n))::INT AS f_score,
             (1 + floor(5 * m_below / n))::INT AS m_score FROM r, n)
SELECT *, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS segment FROM s"""
