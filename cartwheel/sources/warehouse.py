"""The warehouse folder: four keyed base tables and four landing tables.

A warehouse root holds ``shop_<table>.parquet`` for the current state of each
base table and ``landing_<table>.parquet`` for the raw lines of arrived files
(``file_name``, ``line_no`` and every field as text, in file order). Tables are
read with their fixed schemas, so a column of the wrong type fails the read
instead of being guessed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schemas import SPECS, TableSpec


def stored_path(root: str, spec: TableSpec) -> str:
    return f"{root.rstrip('/')}/{spec.stored_name}.parquet"


def landing_path(root: str, spec: TableSpec) -> str:
    return f"{root.rstrip('/')}/{spec.landing_name}.parquet"


def scan_table(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Read a base table stored at ``location`` with its fixed schema."""
    return spark.read.schema(spec.schema).parquet(location)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    spec = SPECS[name]
    return scan_table(spark, stored_path(root, spec), spec)


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw lines of one landing table, fields bound by position.

    Whatever the stored header names, the n-th field becomes the spec's n-th
    file column.
    """
    spec = SPECS[name]
    df = spark.read.parquet(landing_path(root, spec))
    src = df.columns
    if src[:2] != ["file_name", "line_no"] or len(src) != len(spec.file_columns) + 2:
        raise ValueError(f"{spec.landing_name}: unexpected columns {src}")
    return df.select(
        F.col("file_name").cast("string"),
        F.col("line_no").cast("int"),
        *[F.col(f"`{s}`").cast("string").alias(t) for s, t in zip(src[2:], spec.file_columns)],
    )


@dataclass(frozen=True)
class Tables:
    """The four base tables of one warehouse state."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_warehouse(spark: SparkSession, root: str) -> Tables:
    return Tables(**{name: read_table(spark, root, name) for name in SPECS})


def read_landing_all(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_landing(spark, root, name) for name in SPECS}


def ensure_table(spark: SparkSession, spec: TableSpec, location: str) -> bool:
    """Create an empty typed table at ``location`` if none is there.

    Returns whether the table existed before. An existing table is never
    touched.
    """
    from cartwheel.sources.storage import table_exists

    existed = table_exists(spark, location)
    if not existed:
        spark.createDataFrame([], spec.schema).write.mode("ignore").parquet(location)
    return existed


__all__ = [
    "Tables", "ensure_table", "landing_path",
    "read_landing", "read_landing_all", "read_table", "read_warehouse", "scan_table", "stored_path",
]
