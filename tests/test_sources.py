"""Raw reads at the fixed key, key checks, dataset generation into JDBC, session settings."""

from __future__ import annotations

from cartwheel.operators.load import foreign_key_violations
from cartwheel.session import scale_settings, shuffle_partitions


def test_foreign_key_violations(spark):
    child = spark.createDataFrame([("o1", "c1"), ("o2", "c9"), ("o3", None), ("o4", "")], "order_id string, customer_id string")
    parent = spark.createDataFrame([("c1",), ("c2",)], "customer_id string")
    got = sorted(r.order_id for r in foreign_key_violations(child, parent, "customer_id", "customer_id").collect())
    assert got == ["o2", "o4"]


def test_scale_settings():
    s = scale_settings(input_bytes=10 * 1024**4)
    assert s["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(s["spark.sql.shuffle.partitions"]) == shuffle_partitions(10 * 1024**4) == 40960
    assert "spark.sql.shuffle.partitions" not in scale_settings()
