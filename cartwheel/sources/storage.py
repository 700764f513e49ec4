"""Locations for tables a job writes.

Jobs write intermediate and result tables below the folder the cluster names
in ``spark.checkpoint.dir``, which must be shared storage (HDFS, S3, ...)
visible to every executor. Only a local-mode session without that setting
gets a private temporary folder, as in tests. Writes never replace existing
data: new tables go to new folders, and tables that change are versioned
(``sources.versions``).
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from configuration when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwheel-checkpoints-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    return sc.getCheckpointDir()


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/cartwheel/{label}-{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, location: str) -> bool:
    """True when ``location`` holds a readable Parquet table."""
    try:
        spark.read.parquet(location).schema
        return True
    except AnalysisException:
        return False


def read_stored(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location)


def remove_made(spark: SparkSession, folders: list[str]) -> None:
    """Remove folders that the calling job has made in this run and that nothing reads any more."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(conf).delete(path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, a query's shuffle files are removed when it ends, not at some later garbage collection."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def version_stamp() -> str:
    """A version id that sorts after every earlier one from this clock."""
    return f"{time.time_ns():020d}"


def materialize(df: DataFrame, location: str, refresh: bool = False,
                partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store a query result as a versioned table at ``location``; return the stored table.

    Without ``refresh`` a table that has a version is left exactly as it is,
    which is how a mart built once stays fixed across daily runs;
    ``refresh=True`` commits a new version, which readers then see.
    """
    from cartwheel.sources.versions import VersionedTable

    table = VersionedTable(df.sparkSession, location)
    if not refresh and table.latest_commit() is not None:
        return table.latest()
    return table.write(version_stamp(), df, partition_by=partition_by)
