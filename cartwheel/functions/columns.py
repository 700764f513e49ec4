"""Money, calendar and ratio expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_value(quantity: str | Column = "quantity",
               unit_price: str | Column = "unit_price",
               discount: str | Column = "discount") -> Column:
    """Value of one order line: ``quantity * unit_price - discount``.

    The discount is an amount taken once per line, not a rate and not per
    unit. Decimal arithmetic keeps the result exact (``decimal(30,2)`` for the
    warehouse types) and any null operand gives null.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    d = F.col(discount) if isinstance(discount, str) else discount
    return q * p - d


def day_of(ts: str | Column) -> Column:
    """Calendar date of a zone-less timestamp; 23:59:59.999999 stays on its day."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def month_of(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(day_of(ts), "month")


def quarter_of(ts: str | Column) -> Column:
    """First day of the timestamp's calendar quarter, as a date."""
    return F.trunc(day_of(ts), "quarter")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def money_or_zero(c: Column) -> Column:
    """A decimal sum that is 0.00 instead of null when there was nothing to add."""
    return F.coalesce(c, F.lit(0).cast("decimal(38,2)"))
