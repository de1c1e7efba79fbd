"""Links of migrated accounts to their source records, and what never arrived."""

from __future__ import annotations

import pytest
from rowcompare import assert_same_rows, duck_for

from tessera.plans import reference_sql, relink
from tessera.sources.tables import Tables


@pytest.mark.parametrize("name", ["repair_legacy_ids", "migration_coverage"])
def test_links_match_sql(spark, sf01, odd, name):
    for folder in (sf01, odd):
        assert_same_rows(getattr(relink, f"{name}_at")(spark, folder), duck_for(folder), reference_sql(name))


@pytest.fixture(scope="module")
def accounts(spark):
    # Made-up accounts; record 2 was extracted twice, and records 4 and 5 share name and city.
    source = spark.createDataFrame([(1, "Acme", "Bonn"), (2, "Bolt ", "Rome"), (2, "Bolt ", "Rome"), (3, "Cove", "Oslo"),
                                    (4, "Dune", "Lima"), (5, " dune", "LIMA"), (6, "Echo", "Kyiv")],
                                   "src_id long, account_name string, city string")
    target = spark.createDataFrame(
        [("A1", "1", "Other", "Other"), ("A2", " 1\n", "Acme", "Bonn"), ("A3", None, "bolt", " ROME"), ("A4", "", "DUNE", "Lima"),
         ("A5", "03", "Cove", "Oslo"), ("A6", "77", "Nobody", "Nowhere"), ("A7", None, None, "Bonn"), ("A8", "3", "Echo", "Kyiv")],
        "acct_id string, legacy_id string, account_name string, billing_city string")
    return source, target


def test_every_method(accounts):
    source, target = accounts
    found = {r.acct_id: (r.method, r.src_id) for r in relink.repair_legacy_ids(source, target).collect()}
    assert found == {"A2": ("trimmed", 1), "A3": ("matched", 2), "A4": ("ambiguous", None), "A5": ("matched", 3),
                     "A6": ("unknown", None), "A7": ("unknown", None)}


def test_second_repair_finds_nothing(accounts):
    source, target = accounts
    links = relink.source_links(source, target).selectExpr("acct_id", "coalesce(string(src_id), legacy_id) as legacy_id")
    repaired = target.drop("legacy_id").join(links, "acct_id")
    assert {r.method for r in relink.repair_legacy_ids(source, repaired).collect()} == {"ambiguous", "unknown"}


def test_coverage_keeps_records_that_never_arrived(accounts):
    source, target = accounts
    found = {r.src_id: (r.status, r.acct_ids, r.relinked) for r in relink.migration_coverage(source, relink.source_links(source, target)).collect()}
    assert found == {1: ("repeated", ["A1", "A2"], True), 2: ("migrated", ["A3"], True), 3: ("repeated", ["A5", "A8"], True),
                     4: ("missing", [], False), 5: ("missing", [], False), 6: ("missing", [], False)}


def test_written_reports_hold_every_account_once(spark, sf001, tmp_path):
    paths = relink.write_coverage(spark, sf001, str(tmp_path / "out"))
    covered = spark.read.parquet(paths["migration_coverage"]).selectExpr("explode(acct_ids) as acct_id")
    left = spark.read.parquet(paths["accounts_without_source"]).select("acct_id")
    every = Tables(spark, sf001).migrated_account.select("acct_id")
    listed = covered.unionByName(left)
    assert listed.exceptAll(every).isEmpty() and every.exceptAll(listed).isEmpty()
