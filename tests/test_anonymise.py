"""The anonymised copy: same sales, new ids, no rare places."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections import Counter

import pytest

from cartwheel.operators import anonymise
from cartwheel.sources.warehouse import read_warehouse

SECRET = "made up for this test"


def test_ids_are_keyed_digests_in_all_tables(spark, odd_dir):
    old = read_warehouse(spark, odd_dir)
    new = anonymise.anonymised(old, SECRET)

    def digest(value):
        return value if value is None else hmac.new(SECRET.encode(), value.encode(), hashlib.sha256).hexdigest()

    for table, ids in (("customers", ["customer_id"]), ("orders", ["order_id", "customer_id"]),
                       ("order_items", ["order_item_id", "order_id"])):
        want = Counter(tuple(digest(v) for v in r) for r in old[table].select(*ids).collect())
        assert Counter(tuple(r) for r in new[table].select(*ids).collect()) == want
    assert new.customers.columns == ["customer_id", "signup_month", "state", "city"]


def test_plans_do_not_show_the_secret(spark, odd_dir):
    new = anonymise.anonymised(read_warehouse(spark, odd_dir), SECRET)
    plan = new.orders._jdf.queryExecution().toString()
    inner = bytes(b ^ 0x36 for b in SECRET.encode()).hex()
    assert SECRET not in plan and inner not in plan.lower()


def test_an_empty_secret_is_refused(spark):
    with pytest.raises(ValueError):
        anonymise.secret_ids(spark, "")


def test_rare_places_are_hidden_step_by_step(spark):
    # Made-up customers: with k = 2, each group shows another step.
    may, june = dt.date(2025, 5, 1), dt.date(2025, 6, 1)
    rows = [
        ("a", may, "SP", "Santos"), ("b", may, "SP", "Santos"),        # share all three
        ("c", may, "SP", "Campinas"), ("d", may, "SP", None),          # share month and state
        ("e", may, "RJ", "Rio"), ("f", june, "RJ", "Rio"),             # share the state
        ("g", june, "SP", "Santos"),                                   # the only one left in SP
        ("h", None, None, None), ("i", None, None, None),              # nulls share
    ]
    people = spark.createDataFrame(rows, "customer_id string, signup_month date, state string, city string")
    got = {r.customer_id: tuple(r)[1:] for r in anonymise.hide_rare_places(people, 2).collect()}
    assert got == {
        "a": (may, "SP", "Santos"), "b": (may, "SP", "Santos"),
        "c": (may, "SP", None), "d": (may, "SP", None),
        "e": (None, "RJ", None), "f": (None, "RJ", None),
        "g": (None, None, None),
        "h": (None, None, None), "i": (None, None, None),
    }
