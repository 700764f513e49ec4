"""Strict parsing of raw text fields.

Raw fields are text. A typed field is valid when, after trimming spaces, it
matches its pattern and names a real calendar value or fits its type:

* date: ``yyyy-MM-dd``
* timestamp: ``yyyy-MM-dd HH:mm:ss`` with an optional ``.`` and 1 to 6 digits
* integer: optional ``-`` and digits, within 32 bits
* money: optional ``-``, digits, optional ``.`` and 1 or 2 digits

Spark's casts are lenient (``'2025-10'`` casts to a date and ``'1.005'`` rounds
to ``1.01``), so each cast runs behind a pattern guard; ``try_cast`` then
rejects impossible calendar values and overflow. An empty field fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text for each kind of typed field, checked after trimming spaces.
# The patterns match the whole text; they are anchored below for Spark.
PATTERNS = {
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
    "integer": r"-?[0-9]+",
    "money": r"-?[0-9]+(\.[0-9]{1,2})?",
}

SPARK_TYPES = {
    "date": "date",
    "timestamp": "timestamp_ntz",
    "integer": "int",
    "money": "decimal(18,2)",
}


def parse_field(raw: Column, kind: str) -> Column:
    """The typed value of a raw field, or null when it does not parse."""
    text = F.trim(raw)
    return F.when(text.rlike(rf"\A(?:{PATTERNS[kind]})\z"), text.try_cast(SPARK_TYPES[kind]))


def parses(raw: Column, kind: str) -> Column:
    """True when a non-null raw field parses as ``kind``; null fields give false."""
    return F.coalesce(parse_field(raw, kind).isNotNull(), F.lit(False))
