"""Order-dependent computations spread over many tasks.

A running total over a global order, or the gaps between consecutive rows of
one key, are usually written as a window. An unpartitioned window runs in a
single task, and a window partitioned by a key whose group holds a large
share of rows puts that share in one task too. These helpers instead range-
partition rows on the full ordering key, so each task holds one contiguous
slice of the order, do the window work inside each slice, and repair the
slice boundaries with a small per-slice table whose size is the number of
slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.sources.storage import shared_dir


def _slices(df: DataFrame, order_by: list[Column], slices: int | None) -> DataFrame:
    """Rows range-partitioned on ``order_by``, each tagged with its slice number.

    Range bounds come from a sample whose rows depend on shuffle fetch order,
    so the sliced rows are checkpointed: every later use sees the same slices,
    also after a lost executor.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(max(n, 1), *order_by).withColumn("_slice", F.spark_partition_id())
    shared_dir(spark)
    return sliced.checkpoint(eager=True)


def running_total(df: DataFrame, order_by: list[Column], value: str, out: str,
                  slices: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over every row up to and including this one.

    ``order_by`` must order rows totally (end it with a unique column). Null
    values add nothing; the total is null only when every value so far is.
    """
    sliced = _slices(df, order_by, slices)
    upto = Window.partitionBy("_slice").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    inside = sliced.withColumn("_inside", F.sum(value).over(upto))
    totals = sliced.groupBy("_slice").agg(F.sum(value).alias("_slice_total"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice: a bounded table, safe to broadcast.
    offsets = totals.select("_slice", F.sum("_slice_total").over(before).alias("_offset"))
    return (
        inside.join(F.broadcast(offsets), "_slice")
        .withColumn(
            out,
            F.when(F.col("_inside").isNull() & F.col("_offset").isNull(), F.lit(None))
            .otherwise(F.coalesce("_offset", F.lit(0)) + F.coalesce("_inside", F.lit(0))),
        )
        .drop("_slice", "_inside", "_offset")
    )


def counts_before(df: DataFrame, values: dict[str, Column], slices: int | None = None) -> DataFrame:
    """Add columns that count how many rows have a strictly smaller number, with one ordering for all of them.

    ``values`` maps each new column to the number it ranks, with at most two
    decimals; negate a number to count the strictly larger ones. Equal numbers
    share a count. Nulls compare with nothing: they are not counted for other
    rows, and a row with a null gets 0.
    """
    number = {out: value.cast("decimal(38,2)") for out, value in values.items()}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(out).alias("_column"), value.alias("_value")) for out, value in number.items()])).alias("_v"))
    counts = stacked.select("_v.*").where(F.col("_value").isNotNull()).groupBy("_column", "_value").agg(
        F.count(F.lit(1)).alias("_n"))
    upto = running_total(counts, [F.col("_column").asc(), F.col("_value").asc()], "_n", "_upto", slices)
    below = upto.select("_column", "_value", (F.col("_upto") - F.col("_n")).alias("_below"))
    # One row per ranked column: how many values of other columns come before its own.
    starts = below.groupBy("_column").agg(F.min("_below").alias("_start"))
    ranks = below.join(F.broadcast(starts), "_column")
    for out, value in number.items():
        mine = ranks.where(F.col("_column") == out).select(
            F.col("_value").alias("_key"), (F.col("_below") - F.col("_start")).alias(out))
        df = df.join(mine, value == F.col("_key"), "left").drop("_key").withColumn(out, F.coalesce(F.col(out), F.lit(0)))
    return df


def dense_index(df: DataFrame, key: str, out: str, slices: int | None = None) -> DataFrame:
    """Number the distinct values of ``key`` 0, 1, 2, ... in text order.

    Gives dense integer ids (for example for matrix factorisation) without a
    single-task window or collecting the values on the driver.
    """
    distinct = df.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_one", F.lit(1))
    numbered = running_total(distinct, [F.col(key).asc()], "_one", "_pos", slices)
    return numbered.select(key, (F.col("_pos") - 1).cast("int").alias(out))


def consecutive_gaps(df: DataFrame, group: str, order: str, gap: str, slices: int | None = None) -> DataFrame:
    """For each row, ``gap`` = ``order`` minus the previous row's ``order`` in
    the same group (null for a group's first row). ``order`` is a timestamp;
    gaps are in seconds as doubles with microsecond precision.

    A group may span slices; the first row of a group in a slice takes its
    predecessor from the last row of the same group in an earlier slice.
    """
    order_by = [F.col(group).asc(), F.col(order).asc()]
    sliced = _slices(df, order_by, slices)
    w = Window.partitionBy("_slice", group).orderBy(order)
    inside = sliced.withColumn("_prev", F.lag(order).over(w))
    ends = sliced.groupBy("_slice", group).agg(F.max(order).alias("_last"))
    # Rows: one per (slice, group) pair, at most slices + groups of them.
    per_group = Window.partitionBy(group).orderBy("_slice")
    carry = ends.select("_slice", group, F.lag("_last").over(per_group).alias("_carry"))
    joined = inside.join(carry, ["_slice", group])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    seconds = F.timestamp_diff("MICROSECOND", prev, F.col(order)) / 1e6
    return joined.withColumn(gap, seconds).drop("_slice", "_prev", "_carry")
