"""Repair of a migration: the changes that leave every source account in the CRM exactly once, with its mapped values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import apply_inserts, first_true
from tessera.plans.reconcile import differs, field_pairs, recode_values
from tessera.plans.relink import source_links
from tessera.sources.tables import Tables

#: Fields of a CRM account that the migration fills.
ACCOUNT_FIELDS = ("account_name", "account_status", "industry", "rating", "phone_number", "billing_street", "billing_city",
                  "billing_postal_code", "annual_revenue", "employees", "description")
INSERT, UPDATE, DELETE = "insert", "update", "delete"


def migration_fixes(field_mapping: DataFrame, source: DataFrame, target: DataFrame) -> DataFrame:
    """One row per account to insert, update or delete, with its fields after the change.

    Of several accounts made from one source record, the one loaded first
    stays.  Accounts without a source record are left alone.
    """
    pairs = {p.tgt_col: p for p in field_pairs(field_mapping, source, target) if p.src_col and p.tgt_col in ACCOUNT_FIELDS}
    records = recode_values(field_mapping, source).dropDuplicates(["src_id"]).select(
        "src_id", *[F.col(p.src_col).alias(f"new_{field}") for field, p in pairs.items()])
    linked = source_links(source, target, ["loaded_at", *ACCOUNT_FIELDS]).where("src_id is not null")
    first = linked.groupBy("src_id").agg(F.min(F.struct("loaded_at", "acct_id")).alias("first")).select("src_id", F.col("first.acct_id").alias("kept_id"))
    both = records.join(first, "src_id", "left").join(linked, "src_id", "left")

    missing, surplus = F.col("acct_id").isNull(), F.col("acct_id") != F.col("kept_id")
    wrong = {field: differs(p, F.col(f"new_{field}"), F.col(field)) for field, p in pairs.items()}
    stale = ~F.col("legacy_id").eqNullSafe(F.col("src_id").cast("string"))
    for mismatch in wrong.values():
        stale = stale | mismatch
    action = first_true((missing, INSERT), (surplus, DELETE), (stale, UPDATE))

    def after(field: str):
        value = F.col(field)
        if field in pairs:
            new = F.col(f"new_{field}").try_cast(target.schema[field].dataType)
            value = F.when(missing | wrong[field], new).otherwise(value)
        return F.when(F.col("action") != DELETE, value).alias(field)

    return both.withColumn("action", action).where("action is not null").select("src_id", "acct_id", "action", *[after(f) for f in ACCOUNT_FIELDS])


def apply_fixes(target: DataFrame, fixes: DataFrame) -> DataFrame:
    """The accounts after the changes.  New ones get an id made from their source id, and no owner yet."""
    named = fixes.withColumn("legacy_id", F.col("src_id").cast("string"))
    changes = named.where("acct_id is not null").select("acct_id", "action", *[F.col(c).alias(f"_{c}") for c in ("legacy_id", *ACCOUNT_FIELDS)])
    kept = target.join(changes, "acct_id", "left").where(F.coalesce(F.col("action") != DELETE, F.lit(True))).select(
        *[F.when(F.col("action") == UPDATE, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if f"_{c}" in changes.columns else c for c in target.columns])
    made = named.where(F.col("action") == INSERT).withColumn("loaded_at", F.current_timestamp()).drop("acct_id")
    return apply_inserts(kept, made, ["legacy_id"], "acct_id", "001")


def write_fixes(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Writes the changes, the new account snapshot and the accounts without a source record."""
    t, base = Tables(spark, folder), out_dir.rstrip("/")
    paths = {"fixes": f"{base}/migration_fixes", "snapshot": f"{base}/migrated_account.parquet", "without_source": f"{base}/accounts_without_source"}
    migration_fixes(t.field_mapping, t.legacy_account, t.migrated_account).write.parquet(paths["fixes"])
    apply_fixes(t.migrated_account, spark.read.parquet(paths["fixes"])).write.parquet(paths["snapshot"])
    source_links(t.legacy_account, t.migrated_account).where("src_id is null").write.parquet(paths["without_source"])
    return paths


def migration_fixes_at(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return migration_fixes(t.field_mapping, t.legacy_account, t.migrated_account)
