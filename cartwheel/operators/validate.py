"""Line-level checks of raw files.

Every raw line is checked, including lines a later line overwrites. A line
is invalid when

* ``fields``: a field is missing (null: the line had too few fields), or the
  line had too many (``_extra_fields`` from a CSV scan);
* ``type``: a typed field does not parse (see ``functions.parsing``);
* ``reference``: a reference has no parent row. Parents match by exact text;
  a reference in the table's ``filled`` columns must not be ``''`` either.

A line's kind is the first that applies, in that order. Reference checks
join the lines with the distinct references that have no parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.parsing import parse_field
from cartwheel.schemas import TableSpec

FAILURE_FIELDS = "struct<column_name:string,value:string>"


def _failure(name: str, value) -> F.Column:
    return F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value"))


def validate(lines: DataFrame, spec: TableSpec, parent_keys: dict[str, DataFrame] | None = None) -> DataFrame:
    """Raw lines with their typed values and check results.

    ``parent_keys`` maps a reference column (table naming, e.g. ``products_id``)
    to a one-column DataFrame of the parent's keys. Adds, per line:

    * ``_v_<column>`` for each typed column: the parsed value;
    * ``_kind``: null for a valid line, else ``'fields'``, ``'type'`` or ``'reference'``;
    * ``_failures``: array of (column_name, value) for the failing columns of
      that kind: the first missing field, each unparsable typed field, or each
      unmatched reference. Column names are the file's.
    """
    to_file = {t: f for f, t in spec.file_to_table().items()}
    df = lines
    has_extra = "_extra_fields" in lines.columns

    for col, parent in (parent_keys or {}).items():
        fcol = to_file[col]
        # Lines meet only the references that have no parent, which are few, so a parent that many lines
        # refer to does not gather them in one task.
        refs = lines.select(F.col(fcol).alias(f"_no_{col}")).where(F.col(fcol).isNotNull()).distinct()
        missing = refs.join(parent, F.col(f"_no_{col}") == parent[parent.columns[0]], "left_anti")
        df = df.join(missing, F.col(fcol) == F.col(f"_no_{col}"), "left")

    first_missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.file_columns])
    short = first_missing.isNotNull()
    if has_extra:
        short = short | F.coalesce(F.col("_extra_fields"), F.lit(False))
        first_missing = F.coalesce(first_missing, F.when(F.col("_extra_fields"), F.lit("_extra_fields")))

    parsed = {c: parse_field(F.col(to_file[c]), kind) for c, kind in spec.typed.items()}
    type_bad = {c: F.col(to_file[c]).isNotNull() & parsed[c].isNull() for c in spec.typed}
    ref_bad = {
        c: F.col(to_file[c]).isNotNull() & (
            F.col(f"_no_{c}").isNotNull() | (F.col(to_file[c]) == "" if c in spec.filled else F.lit(False)))
        for c in (parent_keys or {})
    }
    any_type = F.lit(False)
    for cond in type_bad.values():
        any_type = any_type | cond
    any_ref = F.lit(False)
    for cond in ref_bad.values():
        any_ref = any_ref | cond

    kind = (
        F.when(short, F.lit("fields"))
        .when(any_type, F.lit("type"))
        .when(any_ref, F.lit("reference"))
    )
    empty = F.array().cast(f"array<{FAILURE_FIELDS}>")

    def listed(conds: dict[str, F.Column]) -> F.Column:
        if not conds:
            return empty
        items = F.array(*[F.when(cond, _failure(to_file[c], F.col(to_file[c]))) for c, cond in conds.items()])
        return F.filter(items, lambda x: x.isNotNull())

    failures = (
        F.when(short, F.array(_failure("", F.lit(None)).withField("column_name", first_missing)))
        .when(any_type, listed(type_bad))
        .when(any_ref, listed(ref_bad))
        .otherwise(empty)
    )
    out = df.select(
        *lines.columns,
        *[parsed[c].alias(f"_v_{c}") for c in spec.typed],
        kind.alias("_kind"),
        failures.alias("_failures"),
    )
    return out


def violations(checked: DataFrame, table_name: str) -> DataFrame:
    """One row per failing (file_name, line_no, column) of checked lines."""
    return checked.where(F.col("_kind").isNotNull()).select(
        F.lit(table_name).alias("table_name"), "file_name", "line_no",
        F.explode("_failures").alias("_f"),
    ).select("table_name", "file_name", "line_no", "_f.column_name", "_f.value").distinct()


def file_verdicts(checked: DataFrame) -> DataFrame:
    """One row per file: lines, bad_lines, first_bad_line and the reason of that line.

    A partial aggregate per file, so a file holding a large share of all lines
    is summed on every executor before one row per file meets.
    """
    bad = F.col("_kind").isNotNull()
    return checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(bad.cast("long")).alias("bad_lines"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
        F.min_by(F.col("_kind"), F.when(bad, F.col("line_no"))).alias("reason"),
    )
