"""Gap-free calendars for period series.

A series of months or days runs from the period of the first sale to that of
the last, so a lag means the previous period and an empty period counts as
zero. The calendar is one row per period, derived from the data's bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_calendar(df: DataFrame, period_col: str, out: str, step: str) -> DataFrame:
    """Every period from min(``period_col``) to max(``period_col``), one row each.

    ``step`` is an interval such as ``'1 month'``, ``'3 months'`` or ``'1 day'``.
    No rows when ``df`` is empty.
    """
    bounds = df.agg(F.min(period_col).alias("_lo"), F.max(period_col).alias("_hi"))
    return bounds.select(
        F.explode(F.sequence("_lo", "_hi", F.expr(f"interval {step}"))).alias(out)
    )
