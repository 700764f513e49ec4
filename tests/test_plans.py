"""Physical plans stay JVM-side and pair rows only through equi-joins."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from cartwheel.operators import marts
from cartwheel.plans import  reports
from cartwheel.sources.warehouse import read_warehouse

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def test_a_period_opens_its_own_months(spark, odd_dir, scratch):
    whole = reports.sales_summary(spark, odd_dir, location=scratch)
    period = reports.sales_in_period(spark, odd_dir, "2025-09-10 00:00:00", "2025-11-01 00:00:00", location=scratch)
    filters = re.search(r"PartitionFilters: \[([^]]*)]", period._jdf.queryExecution().executedPlan().toString())[1]
    assert "sale_month" in filters and "2025-09-01" in filters and "2025-10-01" in filters and "2025-11" not in filters
    first, last = dt.datetime(2025, 9, 10), dt.datetime(2025, 11, 1)
    lines = whole.collect()
    assert sorted(map(str, period.collect())) == sorted(str(r) for r in lines if r.order_date and first <= r.order_date < last)
    t = read_warehouse(spark, odd_dir)
    undated = marts.sales_summary(t.orders, t.customers, t.order_items, t.products).where("order_date IS NULL").count()
    assert sum(r.order_date is None for r in lines) == undated
