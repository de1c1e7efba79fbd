"""National-account delisting."""

from __future__ import annotations

from rowcompare import assert_same_rows
from pyspark.sql import functions as F

from tessera.plans import delisting as DL
from tessera.plans import reference_sql
from tessera.plans import territory as TR


def test_select_matches_sql(spark, sf01, duck01):
    assert_same_rows(DL.select_delisted_at(spark, sf01), duck01, reference_sql("select_delisted"))


def test_batch_matches_sql(spark, sf01, duck01):
    assert_same_rows(DL.delisting_batch_at(spark, sf01), duck01, reference_sql("delisting_batch"))


def test_reclassification_is_idempotent(spark, sf01):
    d = DL.Delisting(spark, sf01)
    recl = d.reclassified()
    assert recl.count() > 0
    new_links = DL.apply_reclassification(d.t.erp_link, recl)
    assert new_links.count() == d.t.erp_link.count()
    again = DL.reclassify_delisted(DL.select_delisted(new_links, d.t.acct_location, d.params, d.manager))
    assert again.count() == 0


def test_removed_members_belong_to_manager(spark, sf01):
    d = DL.Delisting(spark, sf01)
    removed = d.removed_members()
    assert removed.where(F.col("user_id") != d.manager).count() == 0
    accounts = d.selected().select("account_id").distinct()
    assert removed.join(accounts, "account_id", "left_anti").count() == 0


def test_realignment_after_delisting_is_subset_of_territories(spark, sf01):
    d = DL.Delisting(spark, sf01)
    out = d.realignment()
    terr = d.reps().select("territory_id").where("territory_id IS NOT NULL").distinct()
    assert out.join(terr, "territory_id", "left_anti").count() == 0
    assert out.where(F.col("old_owner_id") == F.col("new_owner_id")).count() == 0
