"""Tables kept as immutable versions.

A versioned table at ``root`` never replaces or deletes data. Each write goes
to a new attempt folder ``<root>/attempts/<version>-<uuid>/`` (parts such as
``table``, ``rejected``, ``quarantine``), and only then a one-row commit
entry is written to ``<root>/_commits/<version>-<uuid>``. Readers see
committed versions only, newest by version id, so a write that failed half
way is invisible and a retried write simply commits another attempt. When a
version id is committed already (a replayed stream batch), ``commit`` keeps
the first attempt and the replay writes nothing.

This is how marts are refreshed, exports replaced and stream batches
applied without removing any file: old versions stay until a retention job
of the operator's choosing removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


COMMIT_SCHEMA = "version string, attempt string, has_table boolean, files array<string>"


@dataclass(frozen=True)
class Commit:
    version: str
    attempt: str      # folder of the committed attempt
    has_table: bool   # a full table in <attempt>/table
    files: tuple[str, ...] = ()  # raw files that the version applied


class VersionedTable:
    """A table stored as committed versions below ``root``.

    ``initial`` names a plain table read as the state before the first
    version; ``schema`` fixes the table's types. The commit log is read once
    and then kept current in memory, since one process writes it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None,
                 initial: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.initial = initial
        self._log: dict[str, Commit] | None = None

    def _commits(self) -> dict[str, Commit]:
        if self._log is None:
            self._log = {}
            try:
                rows = (self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                        .parquet(f"{self.root}/_commits").collect())
            except AnalysisException:
                rows = []
            for r in sorted(rows, key=lambda r: (r.version, r.attempt)):
                self._log.setdefault(r.version, Commit(r.version, r.attempt, bool(r.has_table), tuple(r.files or ())))
        return self._log

    def versions(self) -> list[str]:
        """Committed version ids, oldest first."""
        return sorted(self._commits())

    def commits(self) -> list[Commit]:
        return [c for _, c in sorted(self._commits().items())]

    def committed(self, version: str) -> Commit | None:
        return self._commits().get(version)

    def unapplied(self, lines: DataFrame) -> list[str]:
        """Names of the raw files in ``lines`` that no committed version has applied."""
        applied = {f for c in self._commits().values() for f in c.files}
        return sorted({r.file_name for r in lines.select("file_name").distinct().collect()} - applied)

    def latest_commit(self, before: str | None = None, with_table: bool = True) -> Commit | None:
        found = [c for v, c in sorted(self._commits().items())
                 if (before is None or v < before) and (c.has_table or not with_table)]
        return found[-1] if found else None

    def read(self, attempt: str, part: str = "table") -> DataFrame:
        reader = self.spark.read
        if self.schema is not None and part == "table":
            reader = reader.schema(self.schema)
        return reader.parquet(f"{attempt}/{part}")

    def latest(self, before: str | None = None) -> DataFrame:
        """The newest committed table (before version ``before``), else the initial table, else empty."""
        c = self.latest_commit(before)
        if c is not None:
            return self.read(c.attempt)
        return self.initial_table()

    def initial_table(self) -> DataFrame:
        """The state before the first version: the initial table, else an empty one."""
        if self.initial is not None:
            reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
            return reader.parquet(self.initial)
        if self.schema is None:
            raise ValueError(f"{self.root} has no committed version")
        return self.spark.createDataFrame([], self.schema)

    def new_attempt(self, version: str) -> str:
        """A new, unused attempt folder for ``version``."""
        return f"{self.root}/attempts/{version}-{uuid.uuid4().hex}"

    def commit(self, version: str, attempt: str, has_table: bool = True,
               files: list[str] | tuple[str, ...] = ()) -> Commit:
        """Record ``attempt`` as ``version``; an already committed version keeps its first attempt."""
        existing = self.committed(version)
        if existing is not None:
            return existing
        entry = self.spark.range(1, numPartitions=1).select(
            F.lit(version).alias("version"), F.lit(attempt).alias("attempt"), F.lit(has_table).alias("has_table"),
            F.array(*[F.lit(f) for f in files]).cast("array<string>").alias("files"))
        entry.write.mode("errorifexists").parquet(f"{self.root}/_commits/{version}-{uuid.uuid4().hex}")
        commit = Commit(version, attempt, has_table, tuple(files))
        self._commits()[version] = commit
        return commit

    def commit_files(self, attempt: str, files: list[str], last_change: str | None = None) -> None:
        """Record the next versions, one for each of ``files`` in order, all in one write.

        They share ``attempt``, whose full table is the version of the file ``last_change``.
        """
        first = len(self._commits())
        new = [Commit(f"{first + i:012d}", attempt, f == last_change, (f,)) for i, f in enumerate(files)]
        rows = [(c.version, c.attempt, c.has_table, list(c.files)) for c in new]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/_commits/{new[0].version}-{uuid.uuid4().hex}")
        self._commits().update({c.version: c for c in new})

    def write(self, version: str, df: DataFrame, files: list[str] | tuple[str, ...] = (),
              partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as ``version`` (unless committed already) and return the committed table."""
        existing = self.committed(version)
        if existing is None:
            attempt = self.new_attempt(version)
            df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{attempt}/table")
            existing = self.commit(version, attempt, files=files)
        return self.read(existing.attempt)

    def parts(self, part: str, schema: str) -> DataFrame:
        """One part of every committed version, unioned (for example all rejected-file reports)."""
        paths = dict.fromkeys(f"{c.attempt}/{part}" for _, c in sorted(self._commits().items()))
        frames = []
        for p in paths:
            try:
                frames.append(self.spark.read.parquet(p))
            except AnalysisException:
                continue
        if not frames:
            return self.spark.createDataFrame([], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
