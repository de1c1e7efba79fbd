"""Inputs that once were lost or broke a job: late files, subfolders, extra columns, empty cells, adjacent numbers."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from tessera.functions.postal import normalize_zip, zip_well_formed
from tessera.plans import reconcile, requests, territory
from tessera.sources.tables import SCHEMAS, read_table
from tessera.streaming.owner_queue import drain_owner_queue

TS = datetime(2024, 1, 1)


def test_queue_takes_late_files_and_subfolders(spark, tmp_path):
    queue = tmp_path / "queue"
    (queue / "batch_id=0").mkdir(parents=True)
    locations = spark.createDataFrame([(f"L{i}", "n", None, "U0", None, None, "A", TS) for i in range(4)], SCHEMAS["acct_location"])
    users = spark.createDataFrame([(u, "Integration Placeholder" if u == "P" else "u", None, None, None, True, None)
                                   for u in ("P", "U0", "U1", "U2", "U3")], SCHEMAS["crm_user"])

    def drop(name, line, when):
        (queue / name).write_text(f"0,1\n{line}\n")
        os.utime(queue / name, (when, when))

    def owners():
        found = drain_owner_queue(spark, str(queue), locations, users, str(tmp_path / "out"), str(tmp_path / "chk"))
        return {r.location_id: r.owner_id for r in found.collect()}

    drop("assoc_loc_new.csv", "L1,U1", 1_700_000_000)
    drop("batch_id=0/assoc_loc_sub.csv", "L2,U2", 1_700_000_000)
    assert owners() == {"L0": "U0", "L1": "U1", "L2": "U2", "L3": "U0"}
    drop("assoc_loc_late.csv", "L3,U3", 1_700_000_000 - 30 * 86_400)
    assert owners()["L3"] == "U3"


def test_loader_keeps_undeclared_columns(spark, tmp_path):
    role = spark.createDataFrame([(1, "a", "b", "kept")], "seq long, child string, parent string, region string")
    role.write.parquet(str(tmp_path / "role_edge.parquet"))
    assert read_table(spark, str(tmp_path), "role_edge").first().region == "kept"


def test_missing_fields_follow_the_extracts(spark):
    mapping = spark.createDataFrame([("phone", "phone_number", "Account", "KEEP"), ("region", "region", "Account", "keep ")],
                                    "src_field string, tgt_field string, tgt_object string, action string")
    source = spark.createDataFrame([(1, "x")], "src_id long, region string")
    target = spark.createDataFrame([("1", "y", "z")], "legacy_id string, phone_number string, region string")
    missing = reconcile.missing_fields(mapping, source, target).collect()
    assert [tuple(r) for r in missing] == [("phone", "phone_number", "source")]
    assert [r.src_field for r in reconcile.comparable_pairs(mapping, source, target).collect()] == ["region"]


def test_request_without_skills_is_rejected(spark):
    # Made-up requests; the first has an empty skills cell.
    sheet = spark.createDataFrame([("skill", "s.csv", line, "T", "U", skills, None, TS) for line, skills in ((1, None), (2, "9"))],
                                  "kind string, file_name string, line_no int, territory string, employee string, skills string, "
                                  "except_skills string, arrived_at timestamp")
    known = requests.skill_requests(sheet, spark.createDataFrame([("T1", "T")], "territory_id string, name string"),
                                    spark.createDataFrame([("U",)], "user_id string"))
    assert [(r.line_no, r.reason) for r in known.orderBy("line_no").collect()] == [(1, "bad skill code"), (2, None)]


def test_postal_codes_lose_all_white_space(spark):
    row = spark.createDataFrame([("\t417\n",), ("00417 \r\n",)], "v string").select(
        normalize_zip("v").alias("z"), zip_well_formed("v").alias("ok")).collect()
    assert [r.z for r in row] == ["00417", "00417"] and row[1].ok


def test_overlap_report_needs_no_owner(spark):
    eligible = spark.createDataFrame([("T2", "L1"), ("T1", "L1"), ("T1", "L2")], "territory_id string, location_id string")
    assert [tuple(r) for r in territory.multi_territory_locations(eligible).collect()] == [("L1", ["T1", "T2"])]


def test_new_ids_keep_the_whole_hash(spark):
    assert spark.range(1).select(F.length(requests.new_id("a2T", F.lit("x"))).alias("n")).first().n == 67
