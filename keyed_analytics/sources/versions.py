"""Versioned keyed stores: a base table plus delta tables, each commit one version.

A store lives in one folder. Every version's rows are written to their own sub-folder and
then recorded in a small commit log (``<root>/commits``, one Parquet folder per
``EPOCH_VERSIONS`` versions); a version exists only once its commit row does, so a job
stopped part way leaves no half-visible version. Every attempt writes a new folder, and writing a
version that is already committed does nothing, so a repeated job can't damage the store.

A *base* holds one row per key. A *delta* holds changed keys only; reading a version merges
the newest base at or below it with the deltas after that base, keeping for each key the
row whose ordering is greatest. Writing a delta therefore costs the size of the change, not
of the table, and ``compact`` writes a new base when deltas pile up.

A store has one writer at a time (one job or one streaming query); version numbers come
from that writer (a round number, a micro-batch id), which is what makes a re-run rewrite
the same version instead of adding a new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_analytics.operators.merge import latest_by_key

COMMIT_SCHEMA = "version bigint, kind string, path string"

# Versions per commit-log folder. Readers list the last folder, and earlier ones only until
# they meet a base, so finding the current version does not slow down as a long-running
# stream commits more and more versions.
EPOCH_VERSIONS = 256


@dataclass
class DeltaStore:
    """A keyed store under ``root``; ``order`` picks the surviving row of a key."""

    root: str
    keys: Sequence[str]
    order: Sequence[str | Column]
    fmt: str = "parquet"
    #: An integer key column, such as a salt, that bases are partitioned and clustered by.
    partition_by: str | None = None

    @property
    def commit_path(self) -> str:
        return f"{self.root}/commits"

    def epoch_path(self, epoch: int) -> str:
        return f"{self.commit_path}/epoch-{epoch:010d}"

    def data_path(self, kind: str, version: int) -> str:
        """A folder of its own for each attempt, so that no attempt touches what another has committed."""
        return f"{self.root}/{kind}-{version:012d}-{uuid.uuid4().hex[:12]}"

    # ---- reading the commit log --------------------------------------------------------

    def _epoch_log(self, spark: SparkSession, epoch: int) -> DataFrame | None:
        try:
            return spark.read.schema(COMMIT_SCHEMA).parquet(self.epoch_path(epoch))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _last_epoch(self, spark: SparkSession) -> int | None:
        """The highest commit-log folder. Folders run from 0 without gaps, so doubling and
        then bisecting existence checks finds it in a logarithmic number of probes."""
        if self._epoch_log(spark, 0) is None:
            return None
        low, high = 0, 1
        while self._epoch_log(spark, high) is not None:
            low, high = high, high * 2
        while high - low > 1:
            middle = (low + high) // 2
            if self._epoch_log(spark, middle) is None:
                high = middle
            else:
                low = middle
        return low

    @staticmethod
    def _rows(log: DataFrame) -> list[tuple[int, str, str]]:
        rows = log.dropDuplicates(["version"]).orderBy("version").collect()
        return [(r["version"], r["kind"], r["path"]) for r in rows]

    def commits(self, spark: SparkSession) -> list[tuple[int, str, str]]:
        """Every committed version as ``(version, kind, path)``, ascending."""
        if self._last_epoch(spark) is None:
            return []
        log = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(self.commit_path)
        return self._rows(log)

    def _commits_for(self, spark: SparkSession, version: int | None) -> list[tuple[int, str, str]]:
        """The commits needed to read ``version`` (default: the last one): the newest base at
        or below it and the deltas after that base, read epoch by epoch from the newest."""
        last = self._last_epoch(spark)
        if last is None:
            return []
        epoch = last if version is None else min(last, version // EPOCH_VERSIONS)
        gathered: list[tuple[int, str, str]] = []
        while epoch >= 0:
            rows = [c for c in self._rows(self._epoch_log(spark, epoch)) if version is None or c[0] <= version]
            gathered = rows + gathered
            if any(kind == "base" for _, kind, _ in rows):
                break
            epoch -= 1
        return gathered

    def last_version(self, spark: SparkSession) -> int | None:
        epoch = self._last_epoch(spark)
        while epoch is not None and epoch >= 0:
            rows = self._rows(self._epoch_log(spark, epoch))
            if rows:
                return rows[-1][0]
            epoch -= 1
        return None

    # ---- committing --------------------------------------------------------------------

    def _commit(self, spark: SparkSession, version: int, kind: str, path: str) -> None:
        self.commit_many(spark, [(version, kind, path)])

    def commit_many(self, spark: SparkSession, entries: Sequence[tuple[int, str, str]]) -> None:
        """Record several ``(version, kind, path)`` commits; entries of one commit-log folder
        are written together and become visible together. Skipped folders get an empty
        marker so that the folders stay gap-free."""
        if not entries:
            return
        last = self._last_epoch(spark)
        by_epoch: dict[int, list[tuple[int, str, str]]] = {}
        for entry in entries:
            by_epoch.setdefault(entry[0] // EPOCH_VERSIONS, []).append(entry)
        for epoch in range(0 if last is None else last + 1, max(by_epoch)):
            if epoch not in by_epoch:
                spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").parquet(self.epoch_path(epoch))
        for epoch in sorted(by_epoch):
            rows = spark.range(1).select(F.explode(F.array(*[
                F.struct(F.lit(v).cast("bigint").alias("version"), F.lit(k).alias("kind"), F.lit(p).alias("path"))
                for v, k, p in by_epoch[epoch]])).alias("c")).select("c.*")
            rows.write.mode("append").parquet(self.epoch_path(epoch))

    def is_committed(self, spark: SparkSession, version: int) -> bool:
        log = self._epoch_log(spark, version // EPOCH_VERSIONS)
        return log is not None and not log.where(F.col("version") == version).isEmpty()

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        if self.is_committed(df.sparkSession, version):
            return
        path = self.data_path(kind, version)
        if kind == "base" and self.partition_by:
            others = [k for k in self.keys if k != self.partition_by]
            clustered = df.hint("rebalance", self.partition_by).sortWithinPartitions(self.partition_by, *others)
            clustered.write.format(self.fmt).partitionBy(self.partition_by).save(path)
        else:
            df.write.format(self.fmt).save(path)
        self._commit(df.sparkSession, version, kind, path)

    def write_base(self, df: DataFrame, version: int, reduced: bool = True) -> None:
        """Commit ``df`` as the full store at ``version``.

        ``reduced`` says ``df`` already holds one row per key; otherwise it is reduced first.
        """
        self._write(df if reduced else latest_by_key(df, self.keys, self.order), "base", version)

    def write_delta(self, df: DataFrame, version: int) -> None:
        """Commit the changes in ``df`` as ``version``; they are reduced to one row per key."""
        self._write(latest_by_key(df, self.keys, self.order), "delta", version)

    def commit_delta_path(self, spark: SparkSession, path: str, version: int) -> None:
        """Commit already written change rows (in the store's layout) at ``path`` as ``version``."""
        self._commit(spark, version, "delta", path)

    def commit_delta_paths(self, spark: SparkSession, deltas: Sequence[tuple[int, str]]) -> None:
        """Commit several already written deltas ``(version, path)`` with one write."""
        self.commit_many(spark, [(v, "delta", p) for v, p in deltas])

    def read(self, spark: SparkSession, version: int | None = None, merged: bool = True) -> DataFrame:
        """The store as of ``version`` (default: the last committed one); every row stored for it if not ``merged``."""
        done = self._commits_for(spark, version)
        if not done:
            raise ValueError(f"no committed version in {self.root}")
        bases = [i for i, c in enumerate(done) if c[1] == "base"]
        start = bases[-1] if bases else 0
        deltas = [path for _, kind, path in done[start:] if kind != "base"]
        parts = [spark.read.format(self.fmt).load(deltas)] if deltas else []
        if bases:
            base = spark.read.format(self.fmt).load(done[start][2])
            if self.partition_by:  # stored last, and read as an int
                base = base.select(self.partition_by, *[c for c in base.columns if c != self.partition_by]) \
                    .withColumn(self.partition_by, F.col(self.partition_by).cast("bigint"))
            parts.append(base)
        rows = reduce(DataFrame.unionByName, parts)
        return latest_by_key(rows, self.keys, self.order) if deltas and merged else rows

    def compact(self, spark: SparkSession, version: int) -> None:
        """Write the current store as a new base at ``version``."""
        current = self.read(spark)
        self.write_base(current, version)
