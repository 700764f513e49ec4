"""Spark settings the jobs are designed for.

``scale_settings`` returns the configuration for a cluster reading a
warehouse of ``input_bytes``: adaptive execution with skew-join splitting
(a product or account holding a large share of lines is split across tasks
at join time), shuffle partitions sized so each holds about
``partition_bytes``, file splits of the same size, and the RocksDB state
store for streaming state that grows with distinct keys.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

DEFAULT_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions(input_bytes: int, partition_bytes: int = DEFAULT_PARTITION_BYTES, minimum: int = 8) -> int:
    """Enough shuffle partitions for ``input_bytes`` at about ``partition_bytes`` each."""
    return max(minimum, math.ceil(input_bytes / partition_bytes))


def scale_settings(input_bytes: int | None = None, partition_bytes: int = DEFAULT_PARTITION_BYTES) -> dict[str, str]:
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes // 2),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if input_bytes is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions(input_bytes, partition_bytes))
    return settings


def build_session(app_name: str = "cartwheel", master: str | None = None, input_bytes: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with ``scale_settings``; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**scale_settings(input_bytes), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
