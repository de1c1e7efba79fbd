"""Migration reconciliation against reference SQL and hand-worked cases."""

from __future__ import annotations

from rowcompare import assert_same_rows
from pyspark.sql import functions as F

from tessera.plans import reconcile as M
from tessera.plans import reference_sql
from tessera.sources.tables import SCHEMAS, Tables


def test_mapping_scope_matches_sql(spark, sf01, duck01):
    assert_same_rows(M.mapping_scope_at(spark, sf01), duck01, reference_sql("mapping_scope"))


def test_picklist_rules_matches_sql(spark, sf01, duck01):
    assert_same_rows(M.picklist_rules_at(spark, sf01), duck01, reference_sql("picklist_rules"))


def test_loaded_since_matches_sql(spark, sf01, duck01):
    assert_same_rows(M.loaded_since_at(spark, sf01), duck01, reference_sql("loaded_since"))


def test_reconciliation_matches_sql(spark, sf01, duck01):
    assert_same_rows(M.migration_reconciliation_at(spark, sf01), duck01, reference_sql("migration_reconciliation"))


def test_missing_and_comparable(spark, sf01):
    missing = {(r.src_field, r.tgt_field): r.missing_in for r in M.missing_fields_at(spark, sf01).collect()}
    assert missing[("fax", "fax_number")] == "target"
    assert missing[("region_code", "sales_region")] == "both"
    comp = M.comparable_pairs_at(spark, sf01).collect()
    keys = [r for r in comp if r.is_key]
    assert [(r.src_field, r.tgt_field) for r in keys] == [("src_id", "legacy_id")]
    assert {r.src_field for r in comp if r.numeric} == {"annual_revenue", "employee_count"}


def test_recode_does_not_chain(spark):
    fm = spark.createDataFrame(
        [("Legacy", "f", "picklist", None, "Y", "KEEP", "Account", "f", None, None,
          [("a", "b"), ("b", "c"), (None, "z")])], SCHEMAS["field_mapping"])
    src = spark.createDataFrame([(1, "a"), (2, None), (3, "q")], "src_id bigint, f string")
    got = [r.f for r in M.recode_values(fm, src).orderBy("src_id").collect()]
    assert got == ["b", "z", "q"]


def test_mismatch_rules(spark):
    fm = spark.createDataFrame(
        [("L", "src_id", None, None, "Y", "KEEP", "Account", "legacy_id", None, None, None),
         ("L", "t", None, None, "Y", "KEEP", "Account", "t", None, None, None),
         ("L", "n", None, None, "Y", "KEEP", "Account", "n", None, None, None),
         ("L", "c", None, None, "Y", "KEEP", "Account", "c", None, None, None)], SCHEMAS["field_mapping"])
    src = spark.createDataFrame([(1, None, 1, "a")], "src_id bigint, t string, n bigint, c string")
    tgt = spark.createDataFrame([("X", "1", "", 1.0, "A", None)],
                                "acct_id string, legacy_id string, t string, n double, c string, loaded_at timestamp")
    tgt = tgt.withColumn("loaded_at", F.current_timestamp())
    pairs = M.field_pairs(fm, src, tgt)
    mism = M.field_mismatches(M.compare_side_by_side(fm, src, tgt, pairs=pairs), pairs).collect()
    assert [(r.src_field, r.src_value, r.tgt_value) for r in mism] == [("c", "a", "A")]


def test_self_reconciliation_is_clean(spark, sf01):
    t = Tables(spark, sf01)
    src = t.legacy_account
    tgt = (src.select(F.concat(F.lit("A"), F.col("src_id").cast("string")).alias("acct_id"),
                      F.col("src_id").cast("string").alias("legacy_id"), "*")
           .withColumn("loaded_at", F.current_timestamp()))
    rows = [(c, c) for c in src.columns]
    fm = spark.createDataFrame([("L", s, None, None, "Y", "KEEP", "Account", t_, None, None, None)
                                for s, t_ in rows if s != "src_id"] +
                               [("L", "src_id", None, None, "Y", "KEEP", "Account", "legacy_id", None, None, None)],
                               SCHEMAS["field_mapping"])
    pairs = M.field_pairs(fm, src, tgt)
    assert M.field_mismatches(M.compare_side_by_side(fm, src, tgt, pairs=pairs), pairs).count() == 0


def test_summary_ranks_pairs_by_mismatches(spark):
    cells = [("b", "x")] * 3 + [("a", "y")] * 3 + [("c", "z")] * 5 + [("d", "w")]
    found = M.mismatch_summary(spark.createDataFrame(cells, "src_field string, tgt_field string"), 3).collect()
    assert sorted((r["rank"], r.src_field, r.tgt_field, r.mismatches) for r in found) == [(1, "c", "z", 5), (2, "a", "y", 3), (3, "b", "x", 3)]
