"""Request sheets: parsing, skill expansion, rejects, zip moves and the batch laws."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tessera.plans import requests as RQ
from tessera.sources.sheets import split_request_sheet
from tessera.sources.tables import SCHEMAS, Tables

HEADER = "territory,employee,skills,except_skills,code,skill_set,skill_set_id,,zip,town"
TS = datetime(2024, 1, 1)


def _inbox(spark, files):
    rows = []
    for fi, (name, lines) in enumerate(files):
        arrived = datetime(2024, 1, 1 + fi)
        rows.append(("requests", name, 0, HEADER, arrived))
        rows += [("requests", name, i + 1, line, arrived) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["inbox_line"])


def _territories(spark):
    rows = [("T1", "0001-CC01", "0001", "Account Location;Lead", "Security", "M0"),
            ("T2", "0001-CC02", "0001", "Account Location;Lead", "Security", None),
            ("T3", "0002-CC01", "0002", "Account Location;Lead", "Fire", "M0")]
    return spark.createDataFrame([r + (None,) * 7 + (TS,) for r in rows], SCHEMAS["territory"])


def _users(spark):
    return spark.createDataFrame([(u, u, None, None, None, True, "Acme") for u in ("E1", "E2", "E3")],
                                 SCHEMAS["crm_user"])


def test_split_keeps_both_kinds_and_quotes(spark):
    inbox = _inbox(spark, [("a.csv", [' 0001-cc01 ,E1,"1,2",,1,Resale,S1,,501,0001-CC02',
                                      ",,,,2,Alt,S2,,,",
                                      ",,,,,,,,00777,0001-CC01"])])
    rows = split_request_sheet(inbox).orderBy("kind", "line_no").collect()
    assert [(r.kind, r.line_no) for r in rows] == [("skill", 1), ("zip", 1), ("zip", 3)]
    assert rows[0].territory == "0001-cc01" and rows[0].skills == "1,2" and rows[0].zip is None
    assert rows[1].zip == "501" and rows[1].town == "0001-CC02"


def test_skill_expansion_cases(spark):
    inbox = _inbox(spark, [("a.csv", [
        "0001-CC01,E1,ALL,,,,,,,",
        '0001-CC01,E1,all,"1,2",,,,,,',
        '0001-CC01,E1,ALL,"1,x",,,,,,',
        '0001-CC01,E1,"1,2",1,,,,,,',
        "0001-CC01,E2,10,,,,,,,",
        '0001-CC01,E1,"1,10",,,,,,,',
        "9999-CC01,E1,ALL,,,,,,,",
        "0001-CC01,NOBODY,ALL,,,,,,,",
    ])])
    t = _territories(spark)
    skills = RQ.skill_requests(split_request_sheet(inbox), t, _users(spark))
    codes = {}
    for r in RQ.expand_skill_requests(skills).collect():
        codes.setdefault(r.line_no, set()).add(r.skill_code)
    assert codes == {1: set(range(1, 10)), 2: set(range(3, 10)), 3: set(range(1, 10)), 4: {1, 2}}
    rejects = {r.line_no: r.reason for r in RQ.request_rejects(skills, RQ.zip_requests(
        split_request_sheet(inbox), spark.createDataFrame([], SCHEMAS["postal_map"]), t)).collect()}
    assert rejects == {6: "bad skill code", 7: "unknown territory", 8: "unknown employee"}
    managers = RQ.reassign_managers(skills, t).collect()
    assert [(m.territory_id, m.new_owner_id, m.changed) for m in managers] == [("T1", "E2", True)]


def test_last_zip_request_wins_and_unknown_zips_reject(spark):
    inbox = _inbox(spark, [("a.csv", [",,,,,,,,501,0001-CC02"]), ("b.csv", [",,,,,,,,00501,0001-CC01",
                                                                           ",,,,,,,,99999,0001-CC01"])])
    t = _territories(spark)
    postal = spark.createDataFrame([("P1", "00501 ", "T1", "Security", TS)], SCHEMAS["postal_map"])
    zips = RQ.zip_requests(split_request_sheet(inbox), postal, t)
    assert RQ.plan_zip_moves(zips, postal, t).count() == 0
    assert [r.zip for r in zips.where("reason IS NOT NULL").collect()] == ["99999"]


def test_zip_move_to_new_territory(spark):
    inbox = _inbox(spark, [("a.csv", [",,,,,,,,501,0001-CC07"])])
    t = _territories(spark)
    postal = spark.createDataFrame([("P1", "00501", "T1", "Security", TS)], SCHEMAS["postal_map"])
    reqs = split_request_sheet(inbox)
    moves = RQ.plan_zip_moves(RQ.zip_requests(reqs, postal, t), postal, t)
    created = RQ.create_missing_territories(moves, t)
    row = created.first()
    assert row.name == "0001-CC07" and row.template_id == "T1" and row.global_region == "NA"
    assert row.territory_id not in {"T1", "T2", "T3"}
    skill_map = spark.createDataFrame([(f"S{c}", "T1", f"K{c}", c, f"skill {c}", "E1", "Account Location",
                                        "Active", TS) for c in range(1, 10)], SCHEMAS["skill_map"])
    assert RQ.seed_territory_skills(created, skill_map).count() == 9
    moved = RQ.apply_zip_moves(postal, moves, created)
    assert moved.first().territory_id == row.territory_id


def test_batch_laws(spark, sf01):
    t = Tables(spark, sf01)
    batch = RQ.AlignmentBatch.from_tables(t)
    new_skills = batch.new_skill_map().checkpoint(eager=True)
    assert RQ.backfill_skills(batch.skills(), new_skills).count() == 0
    again = RQ.reassign_skills(batch.expanded(), new_skills)
    assert again.where(F.size("old_owner_ids") > 1).count() == 0
    assert again.where(F.col("old_owner_ids")[0] != F.col("new_owner_id")).count() == 0
    new_postal = batch.new_postal_map().checkpoint(eager=True)
    assert new_postal.count() == t.postal_map.count()
    replanned = RQ.plan_zip_moves(RQ.zip_requests(batch.requests, new_postal, t.territory), new_postal, t.territory)
    assert replanned.where(F.col("to_territory_id").isNotNull()).count() == 0
    changes = batch.owner_changes().checkpoint(eager=True)
    assert changes.count() > 0
    locations = t.acct_location.alias("a").join(
        changes.alias("c"), "location_id", "left").select(
        *[F.coalesce("c.owner_id", "a.owner_id").alias(c) if c == "owner_id" else F.col(f"a.{c}")
          for c in t.acct_location.columns]).checkpoint(eager=True)
    second = RQ.AlignmentBatch(batch.requests, batch.new_territory().checkpoint(eager=True), t.crm_user,
                               new_postal, batch.final_skill_map().checkpoint(eager=True), t.erp_link, locations)
    assert second.owner_changes().count() == 0


def test_realigned_territories_need_location_skills(spark, sf01):
    batch = RQ.AlignmentBatch.from_tables(Tables(spark, sf01))
    touched = batch.expanded().where(F.col("skill_code").between(6, 9)).select("territory_id").distinct()
    assert batch.to_realign().exceptAll(touched).count() == 0
    out = batch.requested_realignment()
    assert out.join(batch.to_realign(), "territory_id", "left_anti").count() == 0


def test_every_request_is_answered(spark, sf01, odd):
    for folder in (sf01, odd):
        t = Tables(spark, folder)
        b = RQ.AlignmentBatch.from_tables(t)
        skills, zips = b.skills().collect(), b.zips().collect()
        refused = {r.name: r.reason for r in RQ.territory_rejects(b.moves(), b.created()).collect()}
        # Plain replay: every later request takes over what it asks for.
        asks, holder = {}, {}
        for kind, r in sorted([("skill", r) for r in skills] + [("zip", r) for r in zips], key=lambda x: (x[1].arrived_at, x[1].file_name, x[1].line_no)):
            key = (kind, r.file_name, r.line_no)
            if kind == "zip":
                asks[key] = [("zip", r.zip5)]
            else:
                asks[key] = [] if r.reason else [("manager", r.territory_id)] if r.is_manager else [(r.territory_id, c) for c in r.codes]
            holder |= dict.fromkeys(asks[key], key)
        want = set()
        for kind, r in [("skill", r) for r in skills] + [("zip", r) for r in zips]:
            key = (kind, r.file_name, r.line_no)
            asked, held = len(asks[key]), sum(holder[a] == key for a in asks[key])
            reason = r.reason or (refused.get(r.town) if kind == "zip" and held else None)
            outcome = "rejected" if reason else "applied" if held == asked else "partly applied" if held else "overruled"
            want.add((*key, outcome, reason, *((None, None) if reason else (asked, held))))
        rows = [tuple(r) for r in RQ.request_outcomes_at(spark, folder).collect()]
        assert set(rows) == want and len(rows) == len(want)
        held = sum(r[6] or 0 for r in rows if r[0] == "skill")
        assert held == b.reassigned().count() + b.managers().count()
