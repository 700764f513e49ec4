"""Routing invalid raw lines to quarantine as files arrive.

Each micro-batch is validated against the parent tables as they stand. Its
invalid lines are appended to a versioned table, with a version for each file
that names it; a replayed batch or file is found there and writes nothing, so
the quarantine never holds a line twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators.validate import validate, violations
from cartwheel.schemas import SPECS
from cartwheel.sources.versions import VersionedTable
from cartwheel.streaming.ingest import batch_version, read_arrivals

QUARANTINE_COLUMNS = ["file_name", "line_no", "column_name", "value"]


def start_quarantine(spark: SparkSession, table: str, landing_dir: str, checkpoint: str, target: str,
                     parent_tables: dict[str, Callable[[], DataFrame]],
                     available_now: bool = True) -> StreamingQuery:
    spec = SPECS[table]
    store = VersionedTable(spark, target)

    def each(batch: DataFrame, batch_id: int) -> None:
        files = store.unapplied(batch)
        if not files:
            return
        batch = batch.where(F.col("file_name").isin(files))
        parents = {col: parent_tables[p]().select(SPECS[p].key) for col, p in spec.parents.items()}
        bad = violations(validate(batch, spec, parents), table).select(*QUARANTINE_COLUMNS)
        attempt = store.new_attempt(batch_version(len(store.versions())))
        bad.write.mode("errorifexists").parquet(f"{attempt}/table")
        store.commit_files(attempt, files, last_change=files[-1])

    writer = read_arrivals(spark, spec, landing_dir).writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def quarantined(spark: SparkSession, target: str) -> DataFrame:
    """Every quarantined line so far."""
    return VersionedTable(spark, target).parts(
        "table", "file_name string, line_no int, column_name string, value string").select(*QUARANTINE_COLUMNS)
