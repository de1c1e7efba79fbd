"""Streaming intake of request sheets.

Request sheets are read as a file stream.  Each micro-batch parses its
sheets, runs the alignment batch against the latest state, and writes

* ``<out>/state/<table>/batch_id=<n>`` - new postal map, territory and
  skill map snapshots, read by batch n + 1 (batch 0 reads the initial tables);
* ``<out>/audit/batch_id=<n>`` - every request of the batch with the run
  stamp of the run that took it;
* the queued owner changes, as CSV files in the queue folder for the owner
  queue stream;
* rejects and territory-owner changes under ``<out>/batches/batch_id=<n>``.

Each batch writes only its own folders, so a replayed batch overwrites its
earlier output, and the checkpoint makes a restart skip files already taken.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import requests as RQ
from tessera.sources.sheets import REQUEST_FOLDER, split_request_sheet
from tessera.sources.tables import Tables
from tessera.streaming.files import file_stream, lines_of, read_if_written, run_until_empty

STATE_TABLES = ("postal_map", "territory", "skill_map")


def ingest_request_files(spark: SparkSession, requests_dir: str, tables_folder: str, out_dir: str, queue_dir: str,
                         checkpoint_dir: str, archive_dir: str | None = None,
                         max_files_per_trigger: int | None = None, locations: DataFrame | None = None) -> DataFrame:
    """Run the alignment batch on every waiting sheet; return the audit log.

    ``locations`` takes the place of the folder's location table.
    """
    base = out_dir.rstrip("/")
    initial = Tables(spark, tables_folder)

    def state(name: str, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return initial[name]
        return spark.read.parquet(f"{base}/state/{name}/batch_id={batch_id - 1}")

    stamp = datetime.now(timezone.utc).strftime("%Y-%m-%d_%H-%M-%S")

    def handle(files: DataFrame, batch_id: int) -> None:
        lines = lines_of(files, REQUEST_FOLDER)
        reqs = split_request_sheet(lines).cache()
        batch = RQ.AlignmentBatch(reqs, state("territory", batch_id), initial.crm_user, state("postal_map", batch_id),
                                  state("skill_map", batch_id), initial.erp_link,
                                  initial.acct_location if locations is None else locations)
        new_tables = {"postal_map": batch.new_postal_map(), "territory": batch.new_territory(),
                      "skill_map": batch.final_skill_map()}
        for name, df in new_tables.items():
            df.write.mode("overwrite").parquet(f"{base}/state/{name}/batch_id={batch_id}")
        RQ.all_rejects(batch).write.mode("overwrite").parquet(f"{base}/batches/batch_id={batch_id}/rejects")
        batch.managers().write.mode("overwrite").parquet(f"{base}/batches/batch_id={batch_id}/territory_owner_changes")
        (batch.owner_changes().write.mode("overwrite").option("header", True)
         .csv(f"{queue_dir.rstrip('/')}/batch_id={batch_id}"))
        (reqs.drop("arrived_at").withColumn("run_stamp", F.lit(stamp))
         .write.mode("overwrite").parquet(f"{base}/audit/batch_id={batch_id}"))
        batch.release()
        reqs.unpersist()

    run_until_empty(file_stream(spark, requests_dir, archive_dir, max_files_per_trigger), handle, checkpoint_dir)
    audit = read_if_written(spark, f"{base}/audit")
    if audit is not None:
        return audit.drop("batch_id")
    return spark.createDataFrame([], "kind string, file_name string, line_no int, territory string, employee string, "
                                     "skills string, except_skills string, zip string, town string, run_stamp string")
