"""Generator jobs.

``gen_orders`` and ``gen_order_items`` generate rows for the customers,
orders and products of a warehouse root. ``gen_dataset`` generates a consistent set of
four tables, appends them parents first to a JDBC warehouse when given one,
and exports each as Parquet and CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import generate
from cartwheel.sources.files import export_csv, export_parquet
from cartwheel.sources.jdbc import append_jdbc
from cartwheel.sources.warehouse import read_table

DEFAULT_SEED = 42
DEFAULT_AS_OF = "2026-01-15 10:30:00"


def gen_orders(spark: SparkSession, root: str, n: int = 100, seed: int = DEFAULT_SEED,
               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return generate.gen_orders(read_table(spark, root, "customers"), seed, as_of, n)


def gen_order_items(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return generate.gen_order_items(read_table(spark, root, "orders"), read_table(spark, root, "products"), seed)


def gen_dataset(spark: SparkSession, out_dir: str, customers: int = 50, products: int = 20, orders: int = 100,
                seed: int = DEFAULT_SEED, as_of: str = DEFAULT_AS_OF, jdbc_url: str | None = None,
                jdbc_properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Generate four consistent tables, load them parents first, export them; return the Parquet exports."""
    tables: dict[str, DataFrame] = {}
    tables["customers"] = export_parquet(generate.gen_customers(spark, seed, as_of, customers), out_dir, "customers")
    tables["products"] = export_parquet(generate.gen_products(spark, seed, products), out_dir, "products")
    tables["orders"] = export_parquet(generate.gen_orders(tables["customers"], seed, as_of, orders), out_dir,
                                      "orders")
    tables["order_items"] = export_parquet(
        generate.gen_order_items(tables["orders"], tables["products"], seed), out_dir, "order_items")
    for name, df in tables.items():
        export_csv(df, out_dir, name)
        if jdbc_url:
            append_jdbc(df, jdbc_url, name, jdbc_properties)
    return tables


def gen_customers(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED,
                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Synthetic customers; as many as the warehouse stores unless ``n`` is given."""
    if n is None:
        n = read_table(spark, root, "customers").count()
    return generate.gen_customers(spark, seed, as_of, n)


def gen_products(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Synthetic products; as many as the warehouse stores unless ``n`` is given."""
    if n is None:
        n = read_table(spark, root, "products").count()
    return generate.gen_products(spark, seed, n)
