"""Recommendations against every pair scored in plain Python, and against later purchases."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.recommend import product_recommendations
from cartwheel.plans.reports import sales_lines


def _by_customer(recs):
    found = defaultdict(list)
    for r in sorted(recs.collect(), key=lambda r: (r.customer_id, r["rank"])):
        found[r.customer_id].append((r.products_id, r.score))
    return found


@pytest.mark.parametrize("prior", [0.5, 50.0])
def test_matches_all_pairs(spark, sf_tiny, prior):
    sales = sales_lines(spark, sf_tiny)
    rows = sales.select("customer_id", "products_id", F.coalesce("category", F.lit("")).alias("category")).collect()
    category = {r.products_id: r.category for r in rows}
    sold, in_category = Counter(r.products_id for r in rows), Counter(r.category for r in rows)
    own, lines = Counter((r.customer_id, r.category) for r in rows), Counter(r.customer_id for r in rows)
    bought = {(r.customer_id, r.products_id) for r in rows}
    got = _by_customer(product_recommendations(sales, n=4, prior_lines=prior))
    for c in lines:
        def chance(p):
            of_category = (prior * in_category[category[p]] / len(rows) + own[c, category[p]]) / (prior + lines[c])
            return of_category * sold[p] / in_category[category[p]]

        want = sorted((chance(p) for p in sold if (c, p) not in bought), reverse=True)[:4]
        assert [s for _, s in got[c]] == pytest.approx(want)
        assert [chance(p) for p, _ in got[c]] == pytest.approx(want)
        assert not any((c, p) in bought for p, _ in got[c])


def test_no_sales_give_no_rows(spark, sf_tiny):
    assert product_recommendations(sales_lines(spark, sf_tiny).where(F.lit(False))).count() == 0


def test_later_purchases_are_met_as_often_as_by_best_sellers(spark, sf_small):
    sales = sales_lines(spark, sf_small)
    cutoff = sales.agg(F.max("order_date")).first()[0] - dt.timedelta(days=120)
    before = sales.where(F.col("order_date") < F.lit(cutoff))
    later = {(r.customer_id, r.products_id)
             for r in sales.where(F.col("order_date") >= F.lit(cutoff)).select("customer_id", "products_id").collect()}

    def hits(prior):
        found = _by_customer(product_recommendations(before, prior_lines=prior))
        return sum((c, p) in later for c, offers in found.items() for p, _ in offers)

    # With so many lines spread as everyone's are, only plain sales count.
    assert hits(50.0) >= 0.98 * hits(1e12) > 0
