"""Territory eligibility and owner routing, against reference SQL and hand-made cases."""

from __future__ import annotations

from datetime import datetime

from rowcompare import assert_same_rows
from pyspark.sql import functions as F

from tessera.plans import reference_sql
from tessera.plans import territory as T
from tessera.sources.tables import SCHEMAS, Tables


def test_territory_locations_matches_sql(spark, sf01, duck01):
    assert_same_rows(T.territory_locations_at(spark, sf01), duck01, reference_sql("territory_locations"))


def test_changed_rows_equal_changes(spark, sf01):
    all_rows = T.realign_all_owners_at(spark, sf01).where("changed") \
        .select("location_id", "territory_id", "skill_code", "old_owner_id", "new_owner_id")
    changes = T.realign_territory_owners_at(spark, sf01)
    assert all_rows.exceptAll(changes).count() == 0 and changes.exceptAll(all_rows).count() == 0


def test_applying_changes_leaves_nothing_to_change(spark, sf01):
    t = Tables(spark, sf01)
    changes = T.realign_territory_owners(t.postal_map, t.erp_link, t.acct_location, t.skill_map)
    assert changes.count() > 0
    applied = T.apply_owner_changes(t.acct_location, changes)
    assert applied.count() == t.acct_location.count()
    again = T.realign_territory_owners(t.postal_map, t.erp_link, applied, t.skill_map)
    assert again.count() == 0
    twice = T.apply_owner_changes(applied, changes)
    assert twice.exceptAll(applied).count() == 0


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_only_commercial_links_inside_the_territory_count(spark):
    ts = datetime(2024, 1, 1)
    postal = _frame(spark, "postal_map", [("M1", "00501 ", "T1", "Security", ts)])
    links = _frame(spark, "erp_link", [
        ("K1", "L1", "A", "E1", "00501-1234", "Commercial", None, "x", ts),
        ("K2", "L1", "A", "E2", "99999", "National Account", None, "x", ts),   # outside: ignored
        ("K3", "L2", "A", "E3", "00501", "Commercial", None, "x", ts),
        ("K4", "L2", "A", "E4", "00501", "National Account", None, "x", ts),
        ("K5", "L3", "A", "E5", "00501", None, None, "x", ts),                 # null type fails
        ("K6", "L4", "A", "E6", "00501", "Commercial", None, "x", ts),
        ("K7", "L5", "A", "E7", "00501", "commercial", None, "x", ts),         # case-sensitive
    ])
    locs = _frame(spark, "acct_location", [
        ("L1", "n", "00501", "U1", "Banking", None, "A", ts),
        ("L2", "n", "00501", "U1", "Banking", None, "A", ts),
        ("L3", "n", "00501", "U1", "Banking", None, "A", ts),
        ("L4", "n", "00501", None, "Banking", None, "A", ts),
        ("L5", "n", "00501", "U1", "Banking", None, "A", ts),
    ])
    got = T.territory_locations(postal, links, locs).collect()
    assert [(r.location_id, r.n_links) for r in got] == [("L1", 1)]


def test_routing_by_vertical(spark):
    ts = datetime(2024, 1, 1)
    postal = _frame(spark, "postal_map", [("M1", "00501", "T1", "Security", ts)])
    links = _frame(spark, "erp_link", [
        (f"K{i}", f"L{i}", "A", "E", "00501", "Commercial", None, "x", ts) for i in (1, 2, 3)])
    locs = _frame(spark, "acct_location", [
        ("L1", "n", "00501", "R", "Banking", None, "A", ts),
        ("L2", "n", "00501", "B", "Banking", None, "A", ts),
        ("L3", "n", "00501", "B", None, None, "A", ts),
    ])
    skills = _frame(spark, "skill_map", [
        ("S1", "T1", "K6", 6, "Banking", "B", "Account Location;Lead", "Active", ts),
        ("S2", "T1", "K9", 9, "Rep", "R", "account location", "Active", ts),
        ("S3", "T1", "K9", 9, "Rep", "X", "Lead", "Active", datetime(2025, 1, 1)),  # wrong scope
    ])
    changes = T.realign_territory_owners(postal, links, locs, skills).orderBy("location_id").collect()
    assert [(r.location_id, r.new_owner_id) for r in changes] == [("L1", "B"), ("L3", "R")]
    every = T.realign_all_owners(postal, links, locs, skills).where(F.col("location_id") == "L2").first()
    assert every.new_owner_id == "B" and every.changed is False


def test_unrouted_locations_match_sql(spark, sf01, duck01):
    assert_same_rows(T.unrouted_locations_at(spark, sf01), duck01, reference_sql("unrouted_locations"))


def test_every_location_is_routed_or_explained(spark, odd):
    unrouted = T.unrouted_locations_at(spark, odd).select("location_id")
    listed = unrouted.unionByName(T.realign_all_owners_at(spark, odd).select("location_id"))
    every = Tables(spark, odd).acct_location.select("location_id")
    assert listed.exceptAll(every).isEmpty() and every.exceptAll(listed).isEmpty()


def test_first_failing_rule_is_given(spark):
    ts = datetime(2024, 1, 1)
    # Made-up locations, one per reason; L6 is routed.
    postal = _frame(spark, "postal_map", [("M1", " 00501", "T1", "Security", ts), ("M2", "0050", "T2", "Fire", ts), ("M3", "777", None, None, ts)])
    skills = _frame(spark, "skill_map", [("S1", "T1", "K9", 9, "Rep", "R", "Account Location", "Active", ts)])
    links = _frame(spark, "erp_link", [(f"K{i}", loc, "A", "E", code, kind, None, "x", ts) for i, (loc, code, kind) in enumerate([
        ("L1", "00501", "Commercial"), ("L3", "77799", "Commercial"), ("L3", None, "Commercial"), ("L4", "00501", "Commercial"),
        ("L4", "00501-9", None), ("L5", "00509", "Commercial"), ("L6", "00501", "Commercial"), (None, "00501", "Commercial")])])
    locs = _frame(spark, "acct_location", [(f"L{i}", "n", None, "U" if i > 1 else None, None, None, "A", ts) for i in range(1, 7)])
    found = {r.location_id: (r.reason, r.territory_ids) for r in T.unrouted_locations(postal, links, locs, skills).collect()}
    assert found == {"L1": ("no owner", ["T1", "T2"]), "L2": ("no link", []), "L3": ("no territory", []),
                     "L4": ("not commercial", ["T1", "T2"]), "L5": ("no skill owner", ["T2"])}
