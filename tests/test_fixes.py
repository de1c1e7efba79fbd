"""Migration repair: hand-made cases, and nothing left to repair after the changes."""

from __future__ import annotations

from datetime import datetime

import pytest

from tessera.plans import fixes
from tessera.sources.tables import SCHEMAS, Tables


@pytest.fixture(scope="module")
def mapping(spark, odd):
    return Tables(spark, odd).field_mapping


def test_each_change(spark, mapping):
    # Made-up accounts.
    def legacy(src_id, name, revenue=None):
        return (src_id, name, "", None, None, None, None, "Bonn", None, revenue, 5, None, None, datetime(2020, 1, 1))

    def migrated(acct_id, legacy_id, name, day, revenue=None, employees=5.0):
        return (acct_id, legacy_id, name, "", None, None, None, None, "Bonn", None, revenue, employees, None, "U1", datetime(2025, 1, day))

    source = spark.createDataFrame([legacy(1, "A"), legacy(2, "B", 7.0), legacy(2, "B", 7.0), legacy(3, "C"), legacy(4, "D"), legacy(5, "E")],
                                   SCHEMAS["legacy_account"])
    target = spark.createDataFrame([
        migrated("a1", "1", "A", 1), migrated("b2", "2", "B", 5, 7.0), migrated("b1", " 2", "b", 3, 6.0), migrated("c1", None, "c ", 1),
        migrated("e1", "5", "E", 1, None, None), migrated("x1", "99", "X", 1)], SCHEMAS["migrated_account"])
    found = fixes.migration_fixes(mapping, source, target).collect()
    assert {(r.src_id, r.acct_id): (r.action, r.account_name, r.billing_city, r.annual_revenue, r.employees) for r in found} == {
        (2, "b1"): ("update", "B", "Bonn", 7.0, 5.0), (2, "b2"): ("delete", None, None, None, None), (3, "c1"): ("update", "C", "Bonn", None, 5.0),
        (4, None): ("insert", "D", "Bonn", None, 5.0), (5, "e1"): ("update", "E", "Bonn", None, 5.0)}
    assert {r.account_status for r in found if r.action == "update"} == {""}


def test_nothing_is_left_to_repair(spark, sf01, odd, tmp_path):
    for name, folder in (("sf01", sf01), ("odd", odd)):
        t = Tables(spark, folder)
        paths = fixes.write_fixes(spark, folder, str(tmp_path / name))
        assert {r.action for r in spark.read.parquet(paths["fixes"]).select("action").distinct().collect()} == {"insert", "update", "delete"}
        after = spark.read.parquet(paths["snapshot"])
        assert fixes.migration_fixes(t.field_mapping, t.legacy_account, after).isEmpty()
        assert after.count() == t.legacy_account.select("src_id").distinct().count() + spark.read.parquet(paths["without_source"]).count()
        assert after.select("acct_id").distinct().count() == after.count()
