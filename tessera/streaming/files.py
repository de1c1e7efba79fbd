"""File-stream helpers shared by the request and queue streams."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def file_stream(spark: SparkSession, folder: str, archive_dir: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole files of ``folder`` as a stream: (file_name, arrived_at, content).

    Files are taken oldest first (by modification time, which is when they
    arrived).  The text source has a fixed schema, so nothing is inferred.
    With ``archive_dir`` taken files are moved there after their batch
    commits; otherwise the checkpoint alone keeps them from being read again.
    Files count whatever their age and subfolder: one may arrive long after
    newer ones, and the alignment batch queues its changes in subfolders.
    """
    reader = spark.readStream.format("text").option("wholetext", True).option("latestFirst", False)
    reader = reader.option("maxFileAge", "36500d").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(folder).select(F.col("_metadata.file_name").alias("file_name"),
                                      F.col("_metadata.file_modification_time").alias("arrived_at"),
                                      F.col("value").alias("content"))


def lines_of(files: DataFrame, folder_name: str) -> DataFrame:
    """One row per line of each file, numbered from 0 (the header)."""
    return files.select(F.lit(folder_name).alias("folder"), "file_name",
                        F.posexplode(F.split(F.regexp_replace("content", r"\r?\n$", ""), r"\r?\n"))
                        .alias("line_no", "line"), "arrived_at") \
        .select("folder", "file_name", F.col("line_no").cast("int").alias("line_no"), "line", "arrived_at")


def run_until_empty(stream: DataFrame, handler, checkpoint_dir: str) -> None:
    """Process every waiting file in micro-batches, then stop.

    Spark looks up a batch's files in a job with one task per file, and starting
    a task takes far longer than looking up a file.  So a few tasks per core do
    it while the stream runs."""
    spark = stream.sparkSession
    own = spark.conf.get(LISTING_TASKS, None)
    spark.conf.set(LISTING_TASKS, str(spark.sparkContext.defaultParallelism * 2))
    try:
        q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
        q.awaitTermination()
    finally:
        if own is None:
            spark.conf.unset(LISTING_TASKS)
        else:
            spark.conf.set(LISTING_TASKS, own)


def read_if_written(spark: SparkSession, root: str) -> DataFrame | None:
    """The Parquet table under ``root``, or None if nothing was ever written there."""
    try:
        return spark.read.parquet(root)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
