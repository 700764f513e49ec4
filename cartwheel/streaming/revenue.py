"""Daily revenue kept current while raw files are applied.

A file changes revenue by the sales lines that it ends and the ones that it
begins: a stored row counts until the first file that sets its key, and a
file's row until the next file that does. So one join of the rows that a batch
of files touches, before and after each file, gives what every file adds to
each order day, whichever of the four tables the files belong to.

The table keeps per day the number of sales lines, of lines with a value, and
their revenue; a day left without sales lines loses its row. Its versions also
hold the days that each file changed, as they stood after that file. They are
numbered in the order in which files are applied, name the table and the number
of its version, and are committed before the files themselves, so a replayed
batch finds its version and writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import day_of, line_value
from cartwheel.operators.kpis import fixed
from cartwheel.schemas import SPECS, TableSpec
from cartwheel.sources.versions import VersionedTable

SUMS = {"lines": "bigint", "valued": "bigint", "revenue": "decimal(38,2)"}
UPDATES = "file_name string, day date, revenue decimal(38,2)"
SPAN = ["from_file", "until_file"]
NEEDED = {
    "customers": ["customer_id"], "products": ["products_id"], "orders": ["order_id", "customer_id", "order_date"],
    "order_items": ["order_id", "products_id", "quantity", "unit_price", "discount"],
}


def _spans(before: DataFrame, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Every state of the rows that ``rows`` sets, with the files that begin and end it; null: before or after all."""
    others = [c for c in spec.columns if c != spec.key]
    arrived = rows.groupBy(spec.key, F.col("file_name").alias("from_file")).agg(
        F.max_by(F.struct(*others), "line_no").alias("_row"))
    in_order = Window.partitionBy(spec.key).orderBy("from_file")  # at most one row a file
    begun = arrived.withColumn("until_file", F.lead("from_file").over(in_order)).select(
        spec.key, *[F.col(f"_row.{c}").alias(c) for c in others], *SPAN)
    first = arrived.groupBy(spec.key).agg(F.min("from_file").alias("until_file"))
    ended = before.join(first, spec.key).withColumn("from_file", F.lit(None).cast("string"))
    return begun.unionByName(ended.select(*begun.columns))


def _sums(t: dict[str, DataFrame], spans: bool = False) -> DataFrame:
    """``SUMS`` of the sales lines per ``file_name`` and ``day``; with ``spans``, what each file adds to them."""
    part = {n: t[n].select(*columns, *[c for c in SPAN if c in t[n].columns]) for n, columns in NEEDED.items()}
    sales = part["order_items"].join(part["products"], "products_id").join(
        part["orders"].join(part["customers"], "customer_id"), "order_id")
    at = lambda file, sign: F.struct(file.cast("string").alias("file_name"), F.lit(sign).alias("sign"))
    changes = F.array(at(F.col("from_file"), 1), at(F.col("until_file"), -1)) if spans else F.array(at(F.lit(None), 1))
    lines = sales.select(day_of("order_date").alias("day"), line_value().alias("value"), F.inline(changes))
    if spans:
        lines = lines.where(F.col("file_name").isNotNull())
    return lines.groupBy("file_name", "day").agg(
        F.sum("sign").alias("lines"), F.sum(F.when(F.col("value").isNotNull(), F.col("sign")).otherwise(0)).alias("valued"),
        F.coalesce(F.sum(F.when(F.col("sign") > 0, F.col("value")).otherwise(-F.col("value"))), F.lit(0)).cast(
            SUMS["revenue"]).alias("revenue"))


def _revenue() -> F.Column:
    return F.when(F.col("valued") > 0, F.col("revenue")).alias("revenue")


class DailyRevenueKeeper:
    """Maintains ``daily_revenue`` at ``target`` from the current base tables.

    ``tables`` maps each base table name to a function returning its current
    (committed) rows. ``hook(name)`` gives the callback for that table's
    ingestion, which sees the table's new version before it is committed.
    """

    def __init__(self, spark: SparkSession, target: str, tables: dict[str, Callable[[], DataFrame]]):
        self.spark = spark
        self.tables = tables
        self.daily = VersionedTable(spark, target)

    def initialize(self) -> None:
        """Write the first version from the current tables, unless one exists."""
        if not self.daily.versions():
            self.daily.write("0", _sums({n: f() for n, f in self.tables.items()}).drop("file_name"))

    def current(self) -> DataFrame:
        return self.daily.latest().select("day", _revenue())

    def updates(self) -> DataFrame:
        """The days that each applied file changed, with their revenue after it; null if no sale has a value."""
        return self.daily.parts("updates", UPDATES)

    def hook(self, name: str):
        def on_applied(number: int, rows: DataFrame, before: DataFrame, after: DataFrame) -> None:
            """``rows`` without a ``file_name`` count as one file."""
            applied = self.daily.versions()
            label = f"{name}-{number:012d}"
            if any(v.endswith(f"-{label}") for v in applied):
                return
            if "file_name" not in rows.columns:
                rows = rows.withColumns({"file_name": F.lit(""), "line_no": F.lit(0)})
            t = {n: f() for n, f in self.tables.items()}
            t[name] = _spans(before, rows, SPECS[name])
            changes = fixed(_sums(t, spans=True).where("lines != 0 OR valued != 0 OR revenue != 0"))
            if changes.isEmpty():
                return
            base = self.daily.latest().withColumn("file_name", F.lit(None).cast("string"))
            days = base.unionByName(changes)  # one row per day, and one per file that changed it
            so_far = Window.partitionBy("day").orderBy(F.col("file_name").asc_nulls_first()).rowsBetween(
                Window.unboundedPreceding, 0)
            version = f"1-{len(applied):012d}-{label}"
            attempt = self.daily.new_attempt(version)
            days.withColumns({c: F.sum(c).over(so_far).cast(kind) for c, kind in SUMS.items()}).where(
                F.col("file_name").isNotNull()).select("file_name", "day", _revenue()).write.parquet(f"{attempt}/updates")
            days.groupBy("day").agg(*[F.sum(c).cast(kind).alias(c) for c, kind in SUMS.items()]).where(
                "lines > 0").write.parquet(f"{attempt}/table")
            self.daily.commit(version, attempt)

        return on_applied
