"""Joins with tables that are small as a rule, though nothing bounds them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sent_if_small(table: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """A stored table, sent to every task if it has at most ``max_rows``, else joined by shuffling."""
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table
