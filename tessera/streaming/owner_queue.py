"""Streaming drain of the owner-change queue.

Owner-change files are read as a file stream.  Each micro-batch routes and
classifies its files' changes, applies the applied ones to the latest
location snapshot, and writes

* ``<out>/acct_location`` - the new location snapshot, of which only the parts
  that hold a changed location are rewritten;
* ``<out>/change_log/batch_id=<n>``  - every change with its outcome and
  update steps;
* ``<out>/outcome_counts/batch_id=<n>`` - changes per file and outcome.

A batch only ever writes its own ``batch_id`` folders, so a batch replayed
after a failure overwrites exactly what it wrote before and the result is
the same.  The checkpoint makes a restart skip files already taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import queue as Q
from tessera.sources.sheets import QUEUE_FOLDER
from tessera.streaming.files import file_stream, lines_of, run_until_empty
from tessera.streaming.snapshots import Snapshots


def location_snapshots(spark: SparkSession, locations: DataFrame, out_dir: str, buckets: int = 16) -> Snapshots:
    """The snapshots that draining to ``out_dir`` writes, starting from ``locations``."""
    return Snapshots(spark, f"{out_dir.rstrip('/')}/acct_location", locations, "location_id", buckets)


def drain_owner_queue(spark: SparkSession, queue_dir: str, locations: DataFrame, crm_user: DataFrame, out_dir: str,
                      checkpoint_dir: str, archive_dir: str | None = None,
                      max_files_per_trigger: int | None = None, buckets: int = 16) -> DataFrame:
    """Apply every waiting queue file and return the latest location snapshot.

    The snapshot is kept in ``buckets`` parts; the number must stay the same for an ``out_dir``.
    """
    base = out_dir.rstrip("/")
    snapshots = location_snapshots(spark, locations, out_dir, buckets)

    def handle(files: DataFrame, batch_id: int) -> None:
        lines = lines_of(files, QUEUE_FOLDER)
        versions = snapshots.versions(before=batch_id)
        outcomes = Q.classify_change_outcomes(lines, snapshots.read(versions), crm_user).cache()
        steps = Q.expand_reset_changes(outcomes, crm_user)
        snapshots.write(batch_id, versions, Q.final_owners(steps), "owner_id", "owner_id")
        log = outcomes.join(steps.select("file_name", "line_no", "step", F.col("owner_id").alias("step_owner_id")),
                            ["file_name", "line_no"], "left")
        log.write.mode("overwrite").parquet(f"{base}/change_log/batch_id={batch_id}")
        Q.outcome_counts(outcomes).write.mode("overwrite").parquet(f"{base}/outcome_counts/batch_id={batch_id}")
        outcomes.unpersist()

    run_until_empty(file_stream(spark, queue_dir, archive_dir, max_files_per_trigger), handle, checkpoint_dir)
    return snapshots.latest()
