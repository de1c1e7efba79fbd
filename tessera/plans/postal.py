"""Canonical postal codes of every stored code, for cleanup and matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.postal import normalize_zip, zip_base, zip_well_formed
from tessera.sources.tables import Tables

# (table, id column) whose postal_code values are normalised.
POSTAL_SOURCES = (("postal_map", "mapping_id"), ("acct_location", "location_id"), ("erp_link", "link_id"))


def normalize_postal_codes(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per stored code: source, record_id, raw, zip5, base_zip, well_formed."""
    parts = []
    for table, id_col in POSTAL_SOURCES:
        df = frames[table]
        parts.append(df.select(F.lit(table).alias("source"), F.col(id_col).alias("record_id"),
                               F.col("postal_code").alias("raw")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "record_id", "raw",
                      normalize_zip("raw").alias("zip5"),
                      zip_base("raw").alias("base_zip"),
                      zip_well_formed("raw").alias("well_formed"))


def normalize_postal_codes_at(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return normalize_postal_codes({name: t[name] for name, _ in POSTAL_SOURCES})
