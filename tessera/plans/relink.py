"""Which source account each migrated account came from, and which source accounts never arrived.

A migrated account names its source record in ``legacy_id``.  Where that text
is lost or damaged, the record is looked for: first by the same text without
white space around it, then by name and city.  Only accounts that a rule
leaves open go on to the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.postal import trimmed
from tessera.sources.tables import Tables

EXACT, TRIMMED, MATCHED, AMBIGUOUS, UNKNOWN = "exact", "trimmed", "matched", "ambiguous", "unknown"
MISSING, MIGRATED, REPEATED = "missing", "migrated", "repeated"


def _plain(column: str) -> Column:
    return F.lower(trimmed(column))


def source_links(source: DataFrame, target: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(acct_id, legacy_id, method, src_id): every target row with the source record it belongs to, if any is found.

    ``keep`` names further columns of the target to return.
    """
    ids = source.select("src_id").distinct().withColumn("_id", F.col("src_id").cast("string"))
    # Trimmed text that is a source id covers exact ids too, so one join settles both.
    named = (target.select("acct_id", "legacy_id", _plain("account_name").alias("_name"), _plain("billing_city").alias("_city"),
                           trimmed("legacy_id").alias("_id"), *keep).join(ids, "_id", "left"))
    method = F.when(F.col("legacy_id") == F.col("_id"), EXACT).otherwise(TRIMMED)
    found = named.where("src_id is not null").select("acct_id", "legacy_id", method.alias("method"), "src_id", *keep)

    # The smallest and the largest id of a name and city are the same if only one record has them.
    places = (source.groupBy(_plain("account_name").alias("_name"), _plain("city").alias("_city"))
              .agg(F.min("src_id").alias("low"), F.max("src_id").alias("high")))
    lost = named.where("src_id is null").drop("src_id").join(places, ["_name", "_city"], "left")
    method = F.when(F.col("low").isNull(), UNKNOWN).when(F.col("low") == F.col("high"), MATCHED).otherwise(AMBIGUOUS)
    return found.unionByName(lost.select("acct_id", "legacy_id", method.alias("method"), F.expr("if(low = high, low, null)").alias("src_id"), *keep))


def repair_legacy_ids(source: DataFrame, target: DataFrame) -> DataFrame:
    """The links of target rows whose ``legacy_id`` isn't exactly a source id."""
    return source_links(source, target).where(F.col("method") != EXACT)


def migration_coverage(source: DataFrame, links: DataFrame) -> DataFrame:
    """One row per source record: whether it arrived once, repeatedly or never, and as which accounts."""
    arrived = (links.where("src_id is not null").groupBy("src_id")
               .agg(F.sort_array(F.collect_list("acct_id")).alias("acct_ids"), F.bool_or(F.col("method") != EXACT).alias("relinked")))
    n = F.coalesce(F.size("acct_ids"), F.lit(0))
    return (source.select("src_id").distinct().join(arrived, "src_id", "left")
            .select("src_id", F.when(n <= 0, MISSING).when(n == 1, MIGRATED).otherwise(REPEATED).alias("status"),
                    F.coalesce("acct_ids", F.array().cast("array<string>")).alias("acct_ids"), F.coalesce("relinked", F.lit(False)).alias("relinked")))


def write_coverage(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Writes the coverage of the source records, the repaired links and the target rows without a source record."""
    t, base = Tables(spark, folder), out_dir.rstrip("/")
    paths = {name: f"{base}/{name}" for name in ("source_links", "migration_coverage", "repaired_links", "accounts_without_source")}
    source_links(t.legacy_account, t.migrated_account).write.parquet(paths["source_links"])
    links = spark.read.parquet(paths["source_links"])
    migration_coverage(t.legacy_account, links).write.parquet(paths["migration_coverage"])
    links.where((F.col("method") != EXACT) & F.col("src_id").isNotNull()).write.parquet(paths["repaired_links"])
    links.where("src_id is null").write.parquet(paths["accounts_without_source"])
    return paths


def repair_legacy_ids_at(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return repair_legacy_ids(t.legacy_account, t.migrated_account)


def migration_coverage_at(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return migration_coverage(t.legacy_account, source_links(t.legacy_account, t.migrated_account))
