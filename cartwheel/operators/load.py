"""Upserting raw files into keyed tables.

A load applies raw files in ``file_name`` order and lines in ``line_no``
order. A file with any invalid line is rejected whole and changes nothing.
Per key, the last accepted line replaces every non-key column; stored rows
whose key no accepted line carries stay as they are, and nothing is deleted.

All steps are set operations:

* ``keep_last``: ``max_by`` over (file_name, line_no) per key, a partial
  aggregate, so a key repeated on many lines is reduced on every executor;
* ``upsert``: stored rows without a new version (left anti join on the key)
  plus the new versions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.validate import file_verdicts, validate, violations
from cartwheel.schemas import TableSpec


def coerce_types(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw lines renamed and typed to the table's schema (invalid values become null).

    Expects the ``_v_<column>`` values added by ``validate``.
    """
    cols = []
    for fcol, tcol in spec.file_to_table().items():
        if tcol in spec.typed:
            cols.append(F.col(f"_v_{tcol}").cast(spec.schema[tcol].dataType).alias(tcol))
        else:
            cols.append(F.col(fcol).cast(spec.schema[tcol].dataType).alias(tcol))
    return lines.select("file_name", "line_no", *cols)


def keep_last(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The row with the greatest (file_name, line_no) per key."""
    others = [c for c in columns if c != key]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*others), F.struct("file_name", "line_no")).alias("_row")
    )
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``target`` whose key is not in ``batch``, plus all of ``batch``."""
    kept = target.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Keys that are null or occur more than once, with their row counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(
        F.col(key).isNull() | (F.col("rows") > 1)
    )


def foreign_key_violations(child: DataFrame, parent: DataFrame, column: str, parent_key: str) -> DataFrame:
    """Child rows whose non-null ``column`` has no parent row (exact text)."""
    # Child rows meet only the references without a parent, so a parent with many children costs nothing.
    references = child.select(column).where(F.col(column).isNotNull()).distinct()
    missing = references.join(parent.select(F.col(parent_key).alias(column)), column, "left_anti")
    return child.join(missing, column, "left_semi")


@dataclass
class LoadPlan:
    """The lazy results of loading one set of raw files onto one table."""

    spec: TableSpec
    checked: DataFrame      # raw lines with check results
    verdicts: DataFrame     # one row per file: lines, bad_lines, first_bad_line, reason
    changes: DataFrame      # the last accepted row per key, typed
    table: DataFrame        # the upserted table

    def rejected(self) -> DataFrame:
        return self.verdicts.where(F.col("bad_lines") > 0).select(
            F.lit(self.spec.name).alias("table_name"), "file_name",
            F.col("first_bad_line").cast("int").alias("first_bad_line"),
            F.col("bad_lines").cast("bigint").alias("bad_lines"), "reason",
        )

    def violations(self) -> DataFrame:
        return violations(self.checked, self.spec.name)


def plan_load(stored: DataFrame, lines: DataFrame, spec: TableSpec,
              parent_keys: dict[str, DataFrame] | None = None,
              fix: Callable[[DataFrame], DataFrame] | None = None) -> LoadPlan:
    """Check ``lines`` and compute the upserted table, lazily.

    ``fix`` is applied to the checked lines before they are used, for example
    ``DataFrame.checkpoint`` so the checks run once for the table, the report
    and the quarantine.
    """
    checked = validate(lines, spec, parent_keys)
    if fix is not None:
        checked = fix(checked)
    verdicts = file_verdicts(checked)
    good_files = verdicts.where(F.col("bad_lines") == 0).select("file_name")
    accepted = checked.join(good_files, "file_name", "left_semi")
    latest = keep_last(coerce_types(accepted, spec), spec.key, spec.columns)
    table = upsert(stored.select(*spec.columns), latest, spec.key)
    return LoadPlan(spec=spec, checked=checked, verdicts=verdicts, changes=latest, table=table)


@dataclass
class LinePlan:
    """The lazy results of loading a table's valid lines and setting the others aside."""

    spec: TableSpec
    checked: DataFrame      # raw lines with check results
    valid: DataFrame        # valid lines, typed, with their file_name and line_no
    table: DataFrame        # the upserted table

    def quarantined(self) -> DataFrame:
        """Each invalid line once, with its table and all raw fields as they came."""
        return self.checked.where(F.col("_kind").isNotNull()).select(
            F.lit(self.spec.name).alias("table_name"), "file_name", "line_no", *self.spec.file_columns).distinct()


def plan_valid_lines(stored: DataFrame, lines: DataFrame, spec: TableSpec,
                     parent_keys: dict[str, DataFrame] | None = None,
                     fix: Callable[[DataFrame], DataFrame] | None = None) -> LinePlan:
    """Like ``plan_load``, but an invalid line keeps only itself out, not its file."""
    checked = validate(lines, spec, parent_keys)
    if fix is not None:
        checked = fix(checked)
    valid = coerce_types(checked.where(F.col("_kind").isNull()), spec)
    table = upsert(stored.select(*spec.columns), keep_last(valid, spec.key, spec.columns), spec.key)
    return LinePlan(spec, checked, valid, table)


def file_date() -> Column:
    """The date of a raw file: the folder in its name that is one."""
    return F.regexp_extract("file_name", r"/(\d{4}-\d{2}-\d{2})/", 1).try_cast("date")


def dated_versions(stored: DataFrame, valid: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key`` and ``versions``, an array of ``start`` and ``columns`` in order of time, one row per key.

    A stored row has no start. A line's values hold from the date of its file;
    of one date's lines the last counts.
    """
    arrived = valid.groupBy(key, file_date().alias("start")).agg(
        F.max_by(F.struct(*columns), F.struct("file_name", "line_no")).alias("row"))
    first = stored.select(key, F.lit(None).cast("date").alias("start"), F.struct(*columns).alias("row"))
    return first.unionByName(arrived).where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("start", F.col("row")))).alias("versions"))


def version_at(versions: Column, day: Column) -> Column:
    """The version that held on ``day``: the last begun by then, else the first; without a day, the last of all."""
    begun = F.filter(versions, lambda v: day.isNull() | v["start"].isNull() | (v["start"] <= day))
    return F.coalesce(F.try_element_at(begun, F.lit(-1)), F.get(versions, 0))["row"]


def _as_text(column: str, spec: TableSpec) -> Column:
    """A value as text; timestamps always have six digits after the second."""
    if spec.typed.get(column) == "timestamp":
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(column).cast("string")


def changed_values(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per non-key value that differs between two versions of a keyed table.

    A key that ``before`` lacks is an insert, with a row for every column.
    """
    columns = [c for c in spec.columns if c != spec.key]

    def values(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(spec.key).alias(f"{name}_key"), F.struct(
            *[_as_text(c, spec).alias(c) for c in columns]).alias(name))

    pairs = values(after, "new").join(values(before, "old"), F.col("new_key").eqNullSafe(F.col("old_key")), "left")
    inserted = F.col("old").isNull()
    changes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"),
                                 F.col(f"new.{c}").alias("new_value")) for c in columns])
    return pairs.select("new_key", inserted.alias("_inserted"), F.explode(changes).alias("_c")).where(
        F.col("_inserted") | ~F.col("_c.old_value").eqNullSafe(F.col("_c.new_value"))
    ).select(
        F.lit(spec.name).alias("table_name"), F.col("new_key").alias("row_key"), "_c.column_name",
        F.when(F.col("_inserted"), "insert").otherwise("update").alias("change"), "_c.old_value", "_c.new_value")


def record_versions(stored: DataFrame, plan: LoadPlan) -> DataFrame:
    """Every version of each row, from the stored one through the last accepted line of every file.

    ``from_file`` is null for the stored version and ``until_file`` for the
    newest. A file that repeats a row's values makes no version. A key has at
    most one version a file, so its window stays small.
    """
    spec = plan.spec
    others = [c for c in spec.columns if c != spec.key]
    good = plan.verdicts.where(F.col("bad_lines") == 0).select("file_name")
    accepted = coerce_types(plan.checked.join(good, "file_name", "left_semi"), spec)
    arrived = accepted.groupBy(spec.key, F.col("file_name").alias("from_file")).agg(
        F.max_by(F.struct(*others), F.col("line_no")).alias("_row"))
    first = stored.select(spec.key, F.lit(None).cast("string").alias("from_file"), F.struct(*others).alias("_row"))
    in_order = Window.partitionBy(spec.key).orderBy(F.col("from_file").asc_nulls_first())
    kept = first.unionByName(arrived).withColumn("_before", F.lag("_row").over(in_order)).where(
        F.col("_before").isNull() | ~F.col("_row").eqNullSafe(F.col("_before")))
    return kept.withColumn("until_file", F.lead("from_file").over(in_order)).select(
        spec.key, "from_file", "until_file", *[F.col(f"_row.{c}").alias(c) for c in others])
