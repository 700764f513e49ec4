"""Warehouse loads: raw files into new versions of the base tables.

``load_warehouse`` runs the table loads parents first, so each child checks
its references against the parent as it stands after the parent's own load.
Every load writes

* the upserted table as a new version ``<out>/shop_<table>.parquet``;
* the files it rejected, ``<out>/_reports/rejected_files/<table>``;
* the invalid lines (quarantine), ``<out>/_reports/quarantine/<table>``.

The stored tables are only read, never changed, so a failed job leaves the
warehouse as it was and a rerun starts from the same state. ``out`` is itself
a warehouse root; it must be a new folder, since a load never replaces data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.parsing import PATTERNS
from cartwheel.operators.load import (
    LinePlan,
    LoadPlan,
    changed_values,
    dated_versions,
    plan_load,
    plan_valid_lines,
    record_versions,
)
from cartwheel.operators.marts import sales_as_ordered
from cartwheel.schemas import LOAD_ORDER, SPECS
from cartwheel.sources.files import read_raw_files
from cartwheel.sources.storage import fresh_location
from cartwheel.sources.warehouse import (
    ensure_table,
    read_landing_all,
    read_warehouse,
    scan_table,
    stored_path,
)

REPORT_COLUMNS = ["table_name", "files_accepted", "files_rejected", "lines_applied", "rows_before", "rows_after"]


@dataclass
class TableLoad:
    """What one table's load wrote."""

    name: str
    table: DataFrame        # the new version, read back
    rejected: DataFrame     # rejected files, read back
    quarantine: DataFrame   # invalid lines, read back
    report: DataFrame       # one row of REPORT_COLUMNS


def load_table(spark: SparkSession, name: str, stored: DataFrame, lines: DataFrame,
               parents: dict[str, DataFrame], out_root: str) -> TableLoad:
    """Load one table's raw lines onto ``stored`` and write the results below ``out_root``."""
    spec = SPECS[name]
    parent_keys = {col: parents[parent].select(SPECS[parent].key) for col, parent in spec.parents.items()}
    plan = plan_load(stored, lines, spec, parent_keys, fix=lambda df: df.checkpoint())

    location = stored_path(out_root, spec)
    plan.table.write.mode("errorifexists").parquet(location)
    table = scan_table(spark, location, spec)

    reports = f"{out_root.rstrip('/')}/_reports"
    plan.rejected().write.mode("errorifexists").parquet(f"{reports}/rejected_files/{name}")
    plan.violations().write.mode("errorifexists").parquet(f"{reports}/quarantine/{name}")
    rejected = spark.read.parquet(f"{reports}/rejected_files/{name}")
    quarantine = spark.read.parquet(f"{reports}/quarantine/{name}")

    good = F.col("bad_lines") == 0
    report = plan.verdicts.agg(
        F.count(F.when(good, 1)).alias("files_accepted"),
        F.count(F.when(~good, 1)).alias("files_rejected"),
        F.coalesce(F.sum(F.when(good, F.col("lines"))), F.lit(0)).cast("bigint").alias("lines_applied"),
    ).select(
        F.lit(name).alias("table_name"), "files_accepted", "files_rejected", "lines_applied",
        stored.agg(F.count(F.lit(1))).scalar().alias("rows_before"),
        table.agg(F.count(F.lit(1))).scalar().alias("rows_after"),
    )
    return TableLoad(name=name, table=table, rejected=rejected, quarantine=quarantine, report=report)


def load_warehouse(spark: SparkSession, stored: dict[str, DataFrame], landing: dict[str, DataFrame],
                   out_root: str, names: tuple[str, ...] = LOAD_ORDER) -> dict[str, TableLoad]:
    """Load ``names`` in parent-first order; a parent not loaded is used as stored.

    An exception in a parent's load stops the run before its children.
    """
    current = dict(stored)
    done: dict[str, TableLoad] = {}
    for name in LOAD_ORDER:
        if name not in names:
            continue
        parents = {p: current[p] for p in SPECS[name].parents.values()}
        done[name] = load_table(spark, name, current[name], landing[name], parents, out_root)
        current[name] = done[name].table
    return done


def load_from_files(spark: SparkSession, raw_root: str, stored_root: str, out_root: str,
                    names: tuple[str, ...] = LOAD_ORDER, pattern: str = "*.csv") -> dict[str, TableLoad]:
    """Load raw CSV files below ``<raw_root>/<table>/`` onto the tables at ``stored_root``.

    Files are read with a fixed all-text schema, fields bound by position and
    lines numbered within each file; the rules are those of ``load_warehouse``.
    """
    t = read_warehouse(spark, stored_root)
    stored = {n: t[n] for n in SPECS}
    landing = {n: read_raw_files(spark, raw_root, n, pattern) for n in names}
    return load_warehouse(spark, stored, landing, out_root, names)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _run(spark: SparkSession, root: str, names: tuple[str, ...]) -> dict[str, TableLoad]:
    t = read_warehouse(spark, root)
    stored = {n: t[n] for n in SPECS}
    return load_warehouse(spark, stored, read_landing_all(spark, root), fresh_location(spark, "warehouse"), names)


# Jobs over a warehouse root holding both stored and landing tables ---------

def load_customers(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, ("customers",))["customers"].table


def load_products(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, ("products",))["products"].table


def load_orders(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, ("customers", "orders"))["orders"].table


def load_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, LOAD_ORDER)["order_items"].table


def load_all(spark: SparkSession, root: str) -> DataFrame:
    """Load all four tables parents first; one report row per table."""
    done = _run(spark, root, LOAD_ORDER)
    return _union([done[n].report for n in LOAD_ORDER]).select(*REPORT_COLUMNS)


def _check_all(spark: SparkSession, root: str) -> tuple[dict[str, TableLoad], LoadPlan]:
    """Load the parent tables, and check the order lines against them without writing a new table."""
    t = read_warehouse(spark, root)
    stored, landing = {n: t[n] for n in SPECS}, read_landing_all(spark, root)
    done = load_warehouse(spark, stored, landing, fresh_location(spark, "warehouse"), LOAD_ORDER[:-1])
    name = LOAD_ORDER[-1]
    parents = {col: done[p].table.select(SPECS[p].key) for col, p in SPECS[name].parents.items()}
    return done, plan_load(stored[name], landing[name], SPECS[name], parents, fix=lambda df: df.checkpoint())


def rejected_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of all four tables that a load rejects."""
    done, lines = _check_all(spark, root)
    return _union([d.rejected for d in done.values()] + [lines.rejected()])


def landing_violations(spark: SparkSession, root: str) -> DataFrame:
    """Invalid raw lines of all four tables."""
    done, lines = _check_all(spark, root)
    return _union([d.quarantine for d in done.values()] + [lines.violations()])


def load_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every value that loading the raw files changes, for copies that follow the warehouse."""
    stored = read_warehouse(spark, root)
    done = _run(spark, root, LOAD_ORDER)
    return _union([changed_values(stored[n], done[n].table, SPECS[n]) for n in LOAD_ORDER])


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer's record, with the files that began and ended it."""
    plan = plan_load(read_warehouse(spark, root).customers, read_landing_all(spark, root)["customers"],
                     SPECS["customers"], fix=lambda df: df.checkpoint())
    return record_versions(read_warehouse(spark, root).customers, plan)


def load_lines(spark: SparkSession, stored: dict[str, DataFrame], landing: dict[str, DataFrame],
               out_root: str) -> dict[str, LinePlan]:
    """Load every valid line of all four tables, parents first, and set the invalid ones aside.

    The tables are written as new versions at ``out_root``, each table's invalid
    lines to ``<out_root>/_reports/invalid_lines/<table>``. Returned plans read
    what was written. The stored tables stay as they are, so loading the same
    files again gives the same tables and the same quarantine.
    """
    done: dict[str, LinePlan] = {}
    for name in LOAD_ORDER:
        spec = SPECS[name]
        parents = {col: done[parent].table.select(SPECS[parent].key) for col, parent in spec.parents.items()}
        plan = plan_valid_lines(stored[name], landing[name], spec, parents, fix=lambda df: df.checkpoint())
        location = stored_path(out_root, spec)
        plan.table.write.mode("errorifexists").parquet(location)
        plan.quarantined().write.mode("errorifexists").parquet(f"{out_root.rstrip('/')}/_reports/invalid_lines/{name}")
        plan.table = scan_table(spark, location, spec)
        done[name] = plan
    return done


def _load_lines(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], dict[str, LinePlan]]:
    t = read_warehouse(spark, root)
    stored = {n: t[n] for n in SPECS}
    return stored, load_lines(spark, stored, read_landing_all(spark, root), fresh_location(spark, "warehouse"))


def load_valid_lines(spark: SparkSession, root: str) -> DataFrame:
    """The order lines after a load in which an invalid line keeps only itself out, not its whole file."""
    return _load_lines(spark, root)[1]["order_items"].table


def sales_at_order_time(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines with the customer's place and the product's category and list price when the order was made."""
    stored, done = _load_lines(spark, root)
    versions = lambda name, columns: dated_versions(stored[name], done[name].valid, SPECS[name].key, columns)
    return sales_as_ordered(done["orders"].table, done["order_items"].table, versions("customers", ["state", "city"]),
                            versions("products", ["category", "price"]))


def ensure_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create each missing base table at ``root`` empty and typed; report what existed."""
    rows = []
    for name in LOAD_ORDER:
        spec = SPECS[name]
        location = stored_path(root, spec)
        existed = ensure_table(spark, spec, location)
        count = scan_table(spark, location, spec).agg(F.count(F.lit(1)).alias("row_count"))
        rows.append(count.select(F.lit(name).alias("table_name"), F.lit(existed).alias("existed"), "row_count"))
    return _union(rows)


__all__ = [
    "TableLoad", "customer_history", "ensure_tables", "load_changes", "landing_violations", "load_all", "load_customers", "load_order_items",
    "load_from_files", "load_lines", "load_orders", "load_products", "load_table", "load_valid_lines", "load_warehouse",
    "rejected_files", "sales_at_order_time",
]


# Reference SQL (DuckDB) for the loads, used by the tests. Each table's CTEs
# follow the same rules as the Spark load: validate every line, reject files
# with an invalid line, keep the last accepted line per key, upsert.



_DUCK_TYPES = {"date": "DATE", "timestamp": "TIMESTAMP", "integer": "INTEGER", "money": "DECIMAL(18,2)"}


def _duck_parse(col: str, kind: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '{PATTERNS[kind]}') "
            f"THEN try_cast(trim({col}) AS {_DUCK_TYPES[kind]}) END")


def _table_ctes(name: str, by_line: bool = False) -> str:
    spec = SPECS[name]
    p = name
    to_file = {t: f for f, t in spec.file_to_table().items()}
    short = " OR ".join(f"{f} IS NULL" for f in spec.file_columns)
    bad_type = " OR ".join(
        f"({to_file[c]} IS NOT NULL AND ({_duck_parse(to_file[c], k)}) IS NULL)" for c, k in spec.typed.items()
    ) or "FALSE"
    bad_ref = " OR ".join(
        f"({to_file[c]} IS NOT NULL AND ({f"{to_file[c]} = '' OR " if c in spec.filled else ''}NOT EXISTS "
        f"(SELECT 1 FROM {par}_after x WHERE x.{SPECS[par].key} = l.{to_file[c]})))"
        for c, par in spec.parents.items()
    ) or "FALSE"
    values = ", ".join(
        (f"({_duck_parse(to_file[c], spec.typed[c])}) AS {c}" if c in spec.typed else f"{to_file[c]} AS {c}")
        for c in spec.columns
    )
    accepted = "_kind IS NULL" if by_line else f"file_name IN (SELECT file_name FROM {p}_files WHERE bad_lines = 0)"
    return f"""{p}_lines AS (
  SELECT l.*, CASE WHEN {short} THEN 'fields' WHEN {bad_type} THEN 'type'
                  WHEN {bad_ref} THEN 'reference' END AS _kind
  FROM landing_{name} l),
{p}_files AS (
  SELECT file_name, COUNT(*) AS lines, COUNT(_kind) AS bad_lines,
         MIN(line_no) FILTER (WHERE _kind IS NOT NULL) AS first_bad_line,
         arg_min(_kind, line_no) FILTER (WHERE _kind IS NOT NULL) AS reason
  FROM {p}_lines GROUP BY file_name),
{p}_last AS (
  SELECT * FROM {p}_lines
  WHERE {accepted}
  QUALIFY ROW_NUMBER() OVER (PARTITION BY {to_file[spec.key]} ORDER BY file_name DESC, line_no DESC) = 1),
{p}_new AS (SELECT {values} FROM {p}_last),
{p}_after AS (
  SELECT s.* FROM shop_{name} s ANTI JOIN {p}_new n ON s.{spec.key} = n.{spec.key}
  UNION ALL SELECT * FROM {p}_new)"""


def _chain(upto: str, by_line: bool = False) -> str:
    names = LOAD_ORDER[: LOAD_ORDER.index(upto) + 1]
    return "WITH " + ",\n".join(_table_ctes(n, by_line) for n in names)


def _violation_selects(name: str) -> str:
    spec = SPECS[name]
    to_file = {t: f for f, t in spec.file_to_table().items()}
    first_missing = "COALESCE(" + ", ".join(
        f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in spec.file_columns) + ")"
    parts = [f"SELECT '{name}' AS table_name, file_name, line_no, {first_missing} AS column_name, "
             f"NULL::VARCHAR AS value FROM {name}_lines WHERE _kind = 'fields'"]
    for c, k in spec.typed.items():
        f = to_file[c]
        parts.append(f"SELECT '{name}', file_name, line_no, '{f}', {f} FROM {name}_lines "
                     f"WHERE _kind = 'type' AND ({_duck_parse(f, k)}) IS NULL")
    for c, par in spec.parents.items():
        f = to_file[c]
        parts.append(f"SELECT '{name}', file_name, line_no, '{f}', {f} FROM {name}_lines l "
                     f"WHERE _kind = 'reference' AND ({f"{f} = '' OR " if c in spec.filled else ''}NOT EXISTS "
                     f"(SELECT 1 FROM {par}_after x WHERE x.{SPECS[par].key} = l.{f}))")
    return "\nUNION ALL ".join(parts)


LOAD_CUSTOMERS_SQL = _chain("customers") + "\nSELECT * FROM customers_after"
LOAD_PRODUCTS_SQL = _chain("products") + "\nSELECT * FROM products_after"
LOAD_ORDERS_SQL = _chain("orders") + "\nSELECT * FROM orders_after"
LOAD_ORDER_ITEMS_SQL = _chain("order_items") + "\nSELECT * FROM order_items_after"

LOAD_VALID_LINES_SQL = _chain("order_items", by_line=True) + "\nSELECT * FROM order_items_after"

LOAD_ALL_SQL = _chain("order_items") + "\n" + "\nUNION ALL ".join(
    f"""SELECT '{n}' AS table_name,
       (SELECT COUNT(*) FROM {n}_files WHERE bad_lines = 0) AS files_accepted,
       (SELECT COUNT(*) FROM {n}_files WHERE bad_lines > 0) AS files_rejected,
       (SELECT COALESCE(SUM(lines), 0) FROM {n}_files WHERE bad_lines = 0)::BIGINT AS lines_applied,
       (SELECT COUNT(*) FROM shop_{n}) AS rows_before,
       (SELECT COUNT(*) FROM {n}_after) AS rows_after"""
    for n in LOAD_ORDER
)

REJECTED_FILES_SQL = _chain("order_items") + "\n" + "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, file_name, first_bad_line::INT AS first_bad_line, bad_lines, reason "
    f"FROM {n}_files WHERE bad_lines > 0"
    for n in LOAD_ORDER
)

LANDING_VIOLATIONS_SQL = _chain("order_items") + "\nSELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(
    _violation_selects(n) for n in LOAD_ORDER) + "\n)"
