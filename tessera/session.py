"""Spark session helpers.

Jobs never create their own session on a cluster; they take the one they are
given and read the shared checkpoint folder from ``spark.checkpoint.dir``.
``local_session`` exists for tests and the command line and is the only place
that fills that setting in, and only when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins whose small side measures under this size at run time become
    # broadcast joins; bigger sides stay shuffle joins.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tessera",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE on).

    ``spark.checkpoint.dir`` is set to ``checkpoint_dir``, or to a new
    temporary folder, because a local run has no shared folder of its own.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("TESSERA_DRIVER_MEMORY", "8g"))
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.checkpoint.dir", checkpoint_dir or tempfile.mkdtemp(prefix="tessera-ckpt-"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor must be able to reach it; it holds checkpoints and the
    intermediate tables that cut long lineages.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise ``df`` with a reliable checkpoint so later stages and
    retries after a lost executor restart from stored data, not the full plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
