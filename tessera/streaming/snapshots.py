"""Snapshots of a table of which each batch rewrites only the parts it changes.

Rows are dealt into buckets by a hash of their key.  A batch writes the buckets
that hold a changed row to ``<root>/rows/batch_id=<n>``, and to
``<root>/versions/batch_id=<n>`` the batch that wrote each bucket last.
Buckets that no batch has written yet are read from the starting table.

A batch writes its own folders only, so a batch that is replayed after a
failure overwrites exactly what it wrote before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import apply_changes
from tessera.streaming.files import read_if_written

BUCKET = "snapshot_bucket"


@dataclass(frozen=True)
class Snapshots:
    spark: SparkSession
    root: str
    start: DataFrame
    key: str
    buckets: int = 16

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def versions(self, before: int | None = None) -> dict[int, int]:
        """The batch that wrote each bucket last, as of the last batch or the last one before ``before``."""
        written = read_if_written(self.spark, f"{self.root}/versions")
        if written is None:
            return {}
        if before is not None:
            written = written.where(F.col("batch_id") < before)
        # Later batches never name an earlier version, so the largest is the last.
        return {r.bucket: r.version for r in written.groupBy("bucket").agg(F.max("version").alias("version")).collect()}

    def read(self, versions: dict[int, int], buckets: set[int] | None = None) -> DataFrame:
        """The rows of the given buckets, or of all."""
        wanted = set(range(self.buckets)) if buckets is None else buckets
        paths = [f"{self.root}/rows/batch_id={versions[b]}/{BUCKET}={b}" for b in sorted(wanted & versions.keys())]
        missing = sorted(wanted - versions.keys())
        unwritten = self.start if len(missing) == self.buckets else self.start.where(self._bucket().isin(missing))
        if not paths:
            return unwritten
        rows = self.spark.read.schema(self.start.schema).parquet(*paths)
        return rows.unionByName(unwritten) if missing else rows

    def latest(self) -> DataFrame:
        return self.read(self.versions())

    def write(self, batch_id: int, versions: dict[int, int], changes: DataFrame, column: str, new_column: str) -> None:
        """Sets ``column`` of the changed keys to ``new_column``; ``changes`` has one row per key that the table holds."""
        changes = changes.cache()
        touched = {r[0] for r in changes.select(self._bucket()).distinct().collect()}
        if touched:
            rows = apply_changes(self.read(versions, touched), changes, self.key, column, new_column)
            (rows.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET)
             .write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.root}/rows/batch_id={batch_id}"))
        changes.unpersist()
        now = versions | dict.fromkeys(touched, batch_id)
        (self.spark.createDataFrame(sorted(now.items()), "bucket int, version long").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/versions/batch_id={batch_id}"))
