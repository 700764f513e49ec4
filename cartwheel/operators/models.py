"""Predictions learned from purchase history with Spark ML.

Every model is trained on a window that ends where the scored window
begins, so it never sees the outcome it predicts:

* ``churn_prediction``: logistic regression on recency, frequency, spend and
  tenure, trained on history 90 days further back, scoring each customer's
  chance of buying in the 90 days after the cutoff;
* ``customer_value_prediction``: linear regression of the next 90 days' spend
  on recency, frequency, spend and recent spend, trained one window back,
  applied at the last sale;
* ``revenue_forecast``: linear regression of daily revenue on trend and
  weekday over the gap-free daily series, extended 30 days.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import day_of
from cartwheel.operators.analytics import _daily_series
from cartwheel.operators.kpis import fixed, revenue_sum

CHURN_FEATURES = ["recency", "frequency", "log_spend", "tenure", "recent_orders", "log_recent_spend"]
VALUE_FEATURES = ["recency", "frequency", "spend", "tenure", "recent_orders", "recent_spend"]


def order_history(sales: DataFrame) -> DataFrame:
    """One row per (customer_id, order_id): the order's day and value, checkpointed.

    Features, labels and the cutoff all come from this order-level table, so
    the sales lines are read once per model.
    """
    return fixed(sales.groupBy("customer_id", "order_id").agg(
        F.min(day_of("order_date")).alias("day"), revenue_sum().alias("value")))


def customer_features(orders: DataFrame, cutoff: F.Column, window_days: int = 90) -> DataFrame:
    """Per customer with orders before ``cutoff`` (a date): features from those orders only."""
    day = F.col("day")
    before = orders.where(day < cutoff)
    recent = day >= F.date_sub(cutoff, window_days)
    spend = F.coalesce(F.sum("value"), F.lit(0)).cast("double")
    recent_spend = F.coalesce(F.sum(F.when(recent, F.col("value"))), F.lit(0)).cast("double")
    feats = before.groupBy("customer_id").agg(
        F.datediff(cutoff, F.max(day)).cast("double").alias("recency"),
        F.countDistinct("order_id").cast("double").alias("frequency"),
        spend.alias("spend"),
        F.datediff(cutoff, F.min(day)).cast("double").alias("tenure"),
        F.countDistinct(F.when(recent, F.col("order_id"))).cast("double").alias("recent_orders"),
        recent_spend.alias("recent_spend"),
    )
    return feats.withColumn("log_spend", F.log1p(F.greatest("spend", F.lit(0.0)))).withColumn(
        "log_recent_spend", F.log1p(F.greatest("recent_spend", F.lit(0.0))))


def outcomes(orders: DataFrame, start: F.Column, days: int = 90) -> DataFrame:
    """Per customer buying in [start, start + days): whether they bought and how much."""
    inside = orders.where((F.col("day") >= start) & (F.col("day") < F.date_add(start, days)))
    return inside.groupBy("customer_id").agg(
        F.lit(1.0).alias("bought"), F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("future_spend"))


def _last_day(orders: DataFrame) -> F.Column:
    return orders.agg(F.max("day")).scalar()


def _labelled(orders: DataFrame, cutoff: F.Column, days: int) -> DataFrame:
    feats = customer_features(orders, cutoff, days)
    return feats.join(outcomes(orders, cutoff, days), "customer_id", "left").fillna(
        {"bought": 0.0, "future_spend": 0.0})


def _assembled(features: list[str], stages_extra: list):
    assemble = VectorAssembler(inputCols=features, outputCol="raw_features")
    scale = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    return [assemble, scale, *stages_extra]


def churn_prediction(sales: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Probability that each customer with sales before the cutoff buys in the horizon after it.

    Cutoff = latest sales date minus ``horizon_days``. The model is trained on
    customers as of ``cutoff - horizon_days``, labelled by whether they bought
    before the cutoff.
    """
    orders = order_history(sales)
    cutoff = F.date_sub(_last_day(orders), horizon_days)
    train = _labelled(orders, F.date_sub(cutoff, horizon_days), horizon_days).withColumnRenamed("bought", "label")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    model = Pipeline(stages=_assembled(CHURN_FEATURES, [lr])).fit(train)
    scored = model.transform(customer_features(orders, cutoff, horizon_days))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("probability"))


def customer_value_prediction(sales: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Predicted spend of each buying customer over the ``horizon_days`` after the last sale."""
    orders = order_history(sales)
    last = _last_day(orders)
    train = _labelled(orders, F.date_sub(F.date_add(last, 1), horizon_days), horizon_days).withColumnRenamed(
        "future_spend", "label")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=_assembled(VALUE_FEATURES, [lr])).fit(train)
    scored = model.transform(customer_features(orders, F.date_add(last, 1), horizon_days))
    return scored.select("customer_id", F.greatest("prediction", F.lit(0.0)).alias("predicted_spend"))


def revenue_forecast(sales: DataFrame, days: int = 30) -> DataFrame:
    """Daily revenue forecast for the ``days`` after the last sale: trend plus weekday effect."""
    series = _daily_series(sales).select("day", F.col("revenue").cast("double").alias("label"))
    start = series.agg(F.min("day")).scalar()
    last = series.agg(F.max("day")).scalar()
    future = series.sparkSession.range(1, days + 1).select(F.date_add(last, F.col("id").cast("int")).alias("day"))

    def shaped(df: DataFrame) -> DataFrame:
        return df.withColumn("t", F.datediff("day", start).cast("double")).withColumn(
            "weekday", (F.dayofweek("day") - 1).cast("double"))

    stages = [
        OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], dropLast=True),
        VectorAssembler(inputCols=["t", "weekday_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.0),
    ]
    model = Pipeline(stages=stages).fit(shaped(series))
    return model.transform(shaped(future)).select(
        "day", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue"))
