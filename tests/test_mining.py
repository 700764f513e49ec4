"""Mining, models and approximate queries against brute force or held-out checks."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import approx, mining, models
from cartwheel.plans import analytics as analytics_jobs
from cartwheel.plans import models as jobs
from cartwheel.plans.reports import sales_lines
from cartwheel.sources.warehouse import read_table
from tests.oracle import compare


@pytest.fixture(scope="module")
def baskets_small(spark, sf_small):
    rows = mining.baskets(sales_lines(spark, sf_small)).collect()
    return [tuple(r.items) for r in rows]


def test_product_pairs_match_self_join(spark, sf_small):
    assert compare(jobs.product_pairs(spark, sf_small), mining.PRODUCT_PAIRS_SQL, sf_small) is None


def test_frequent_itemsets_match_brute_force(spark, sf_small, baskets_small):
    counts = Counter()
    for items in baskets_small:
        for k in range(1, len(items) + 1):
            counts.update(itertools.combinations(items, k))
    n = len(baskets_small)
    want = {s: c for s, c in counts.items() if c / n >= 0.002}
    got = {tuple(r.items): (r.orders, r.support) for r in jobs.frequent_itemsets(spark, sf_small).collect()}
    assert set(got) == set(want)
    for s, (orders, support) in got.items():
        assert orders == want[s] and math.isclose(support, want[s] / n)


def test_components_match_union_find(spark, sf_small):
    pairs = [(r.product_a, r.product_b) for r in jobs.product_pairs(spark, sf_small).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    want = {v: min(members) for members in groups.values() for v in members}
    got = {r.products_id: r.component for r in jobs.product_affinity_components(spark, sf_small).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    edges = spark.createDataFrame([(f"v{i:03d}", f"v{i + 1:03d}") for i in range(30)] + [("x1", "x2")],
                                  "src string, dst string")
    got = {r.vertex: r.component for r in mining.connected_components(edges).collect()}
    assert {got[f"v{i:03d}"] for i in range(31)} == {"v000"} and got["x2"] == "x1"


def test_kmeans_is_a_fixed_point(spark, sf_small):
    seg = jobs.customer_segments_kmeans(spark, sf_small)
    sales = sales_lines(spark, sf_small)
    per = {r.customer_id: (math.log1p(max(float(r.revenue or 0), 0.0)), math.log1p(r.orders)) for r in
           sales.groupBy("customer_id").agg(F.sum("total_value").alias("revenue"),
                                             F.countDistinct("order_id").alias("orders")).collect()}
    rows = seg.collect()
    assert {r.customer_id for r in rows} == set(per)
    centres = {r.segment: (r.cx, r.cy) for r in rows}
    assert len(centres) == 5
    for s, (cx, cy) in centres.items():
        members = [per[r.customer_id] for r in rows if r.segment == s]
        assert math.isclose(cx, sum(p[0] for p in members) / len(members), abs_tol=1e-9)
        assert math.isclose(cy, sum(p[1] for p in members) / len(members), abs_tol=1e-9)
    for r in rows:
        x, y = per[r.customer_id]
        own = (x - r.cx) ** 2 + (y - r.cy) ** 2
        assert all(own <= (x - cx) ** 2 + (y - cy) ** 2 + 1e-6 for cx, cy in centres.values())


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_churn_scores_rank_buyers_above_non_buyers(spark, sf_small):
    sales = sales_lines(spark, sf_small)
    last = sales.agg(F.max(F.to_date("order_date"))).first()[0]
    cutoff = last - __import__("datetime").timedelta(days=90)
    days = sales.select("customer_id", F.to_date("order_date").alias("d")).collect()
    before = {r.customer_id for r in days if r.d is not None and r.d < cutoff}
    after = {r.customer_id for r in days if r.d is not None and r.d >= cutoff}
    got = {r.customer_id: r.probability for r in jobs.churn_prediction(spark, sf_small).collect()}
    assert set(got) == before
    assert all(0.0 <= p <= 1.0 for p in got.values())
    assert _auc([(p, c in after) for c, p in got.items()]) >= 0.65


def test_value_prediction_beats_a_flat_guess_on_held_out_window(spark, sf_small):
    sales = sales_lines(spark, sf_small)
    last = sales.agg(F.max(F.to_date("order_date"))).first()[0]
    held_out_start = last - __import__("datetime").timedelta(days=89)
    history = sales.where(F.to_date("order_date") < F.lit(held_out_start))
    pred = {r.customer_id: r.predicted_spend for r in models.customer_value_prediction(history).collect()}
    actual = {r.customer_id: float(r.s) for r in sales.where(F.to_date("order_date") >= F.lit(held_out_start))
              .groupBy("customer_id").agg(F.sum("total_value").alias("s")).collect()}
    ys = [actual.get(c, 0.0) for c in pred]
    flat = sum(ys) / len(ys)
    err_model = sum(abs(pred[c] - actual.get(c, 0.0)) for c in pred)
    err_flat = sum(abs(flat - y) for y in ys)
    assert all(v >= 0 for v in pred.values()) and err_model < err_flat


def test_revenue_forecast_covers_the_next_thirty_days(spark, sf_small):
    rows = jobs.revenue_forecast(spark, sf_small).orderBy("day").collect()
    last = sales_lines(spark, sf_small).agg(F.max(F.to_date("order_date"))).first()[0]
    assert [r.day for r in rows] == [last + __import__("datetime").timedelta(days=i) for i in range(1, 31)]
    assert all(r.forecast_revenue is not None and r.forecast_revenue >= 0 for r in rows)


def test_recommendations_are_new_products(spark, sf_small):
    recs = jobs.product_recommendations(spark, sf_small).collect()
    sales = sales_lines(spark, sf_small).select("customer_id", "products_id").distinct().collect()
    bought = {(r.customer_id, r.products_id) for r in sales}
    known = {p for _, p in bought}
    assert not any((r.customer_id, r.products_id) in bought for r in recs)
    per = {}
    for r in recs:
        per.setdefault(r.customer_id, []).append(r)
    for c in {c for c, _ in bought}:
        mine = sorted(per.get(c, []), key=lambda r: r.rank)
        assert len(mine) == min(10, len(known - {p for cc, p in bought if cc == c}))
        assert [r.rank for r in mine] == list(range(1, len(mine) + 1))
        assert all(a.score >= b.score for a, b in zip(mine, mine[1:]))


def test_approx_distinct_buyers_within_five_percent(spark, sf_small):
    got = {r.month: r.buyers for r in analytics_jobs.approx_distinct_buyers_by_month(spark, sf_small).collect()}
    sales = sales_lines(spark, sf_small)
    exact = {r.month: r.n for r in sales.groupBy(F.trunc(F.to_date("order_date"), "month").alias("month")).agg(
        F.countDistinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quantiles_rank_within_one_percent(spark, sf_small):
    sales = sales_lines(spark, sf_small)
    values = {}
    for r in sales.select("category", "total_value").collect():
        if r.total_value is not None:
            values.setdefault(r.category, []).append(r.total_value)
    for r in analytics_jobs.approx_line_value_quantiles(spark, sf_small).collect():
        vs = sorted(values.get(r.category, []))
        if not vs:
            assert r.median_value is None and r.p90_value is None
            continue
        for q, v in ((0.5, r.median_value), (0.9, r.p90_value)):
            lo = sum(x < v for x in vs) / len(vs)
            hi = sum(x <= v for x in vs) / len(vs)
            assert lo - 0.01 <= q <= hi + 0.01


def test_heavy_products_bounds(spark, sf_small):
    items = read_table(spark, sf_small, "order_items")
    total = items.count()
    share = {r.products_id: r.n / total for r in items.groupBy("products_id").agg(F.count("*").alias("n")).collect()}
    got = {r.products_id: r.share for r in approx.approx_heavy_products(items).collect()}
    assert {p for p, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[p] >= 0.005 and abs(s - share[p]) <= 0.001 for p, s in got.items())


@pytest.mark.parametrize("slices", [1, 3, 8])
def test_running_helpers_match_brute_force(spark, slices):
    from cartwheel.operators.ordered import consecutive_gaps, counts_before, running_total
    import datetime as dt
    rows = [(f"k{i % 5}", i, (i * 37) % 11 if i % 7 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, i int, v int")
    got = {r.i: r.acc for r in running_total(df, [F.col("i").asc()], "v", "acc", slices).collect()}
    acc, want = None, {}
    for _, i, v in sorted(rows, key=lambda r: r[1]):
        acc = v if acc is None and v is not None else (acc + v if v is not None else acc)
        want[i] = acc
    assert got == want
    ranks = {r.i: r for r in counts_before(df, {"below": F.col("v"), "above": -F.col("v")}, slices).collect()}
    vals = [r[2] for r in rows if r[2] is not None]
    assert len(ranks) == len(rows)
    assert all(ranks[i].below == (sum(x < v for x in vals) if v is not None else 0) for _, i, v in rows)
    assert all(ranks[i].above == (sum(x > v for x in vals) if v is not None else 0) for _, i, v in rows)
    base = dt.datetime(2025, 1, 1)
    ts = spark.createDataFrame([(f"c{i % 3}", base + dt.timedelta(hours=i * i)) for i in range(40)],
                               "c string, t timestamp_ntz")
    gaps = {(r.c, r.t): r.gap for r in consecutive_gaps(ts, "c", "t", "gap", slices).collect()}
    for c in ("c0", "c1", "c2"):
        times = sorted(t for (cc, t) in gaps if cc == c)
        assert gaps[(c, times[0])] is None
        assert all(gaps[(c, b)] == (b - a).total_seconds() for a, b in zip(times, times[1:]))


def test_components_of_a_long_chain(spark):
    edges = spark.range(150).selectExpr("id as src", "id + 1 as dst")
    found = mining.connected_components(edges)
    assert found.count() == 151 and found.where("component <> 0").isEmpty()


def test_pairs_of_large_baskets(spark):
    sales = spark.range(5).crossJoin(spark.range(30).withColumnRenamed("id", "p")).selectExpr(
        "cast(id as string) as order_id", "lpad(p, 2, '0') as products_id")
    assert mining.product_pairs(sales).where("orders = 5 and support = 1").count() == 435
