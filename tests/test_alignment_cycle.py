"""The daily cycle: results, restarts after every job, and snapshots that rewrite only what changed."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from tessera.sources.tables import SCHEMAS
from tessera.streaming.alignment_cycle import STEPS, AlignmentCycle
from tessera.streaming.snapshots import Snapshots

TS = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Made-up tables: territory T1 with locations L0 to L3, whose territory rep is U1.
    folder = tmp_path_factory.mktemp("tables")
    rows = {
        "territory": [("T1", "0057-CC01", "0057", "Account Location;Lead", "Security", "U1", *[None] * 7, TS)],
        "postal_map": [("M1", "00501", "T1", "Security", TS)],
        "skill_map": [(f"S{c}", "T1", f"K{c}", c, f"skill {c}", "U1", "Account Location;Lead", "Active", TS) for c in range(1, 10)],
        "acct_location": [(f"L{i}", "n", "00501", "U1", None, None, "A", TS) for i in range(5)],
        "erp_link": [(f"E{i}", f"L{i}", "A", "x", "00501", "Commercial", None, "x", TS) for i in range(4)],
        "crm_user": [(u, "Integration Placeholder" if u == "P" else u, None, None, None, True, None) for u in ("P", "U1", "U2", "U3")],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def drop(folder, name, *lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n")
    os.utime(folder / name, (1_700_000_000, 1_700_000_000))


def cycle_in(spark, tables, folder):
    return AlignmentCycle(spark, tables, str(folder / "requests"), str(folder / "queue"), str(folder / "work"))


def owners(df):
    return {r.location_id: r.owner_id for r in df.collect()}


def waiting_files(folder):
    drop(folder / "queue", "assoc_loc_a.csv", "0,1", "L0,U3", "L4,U3", "L1,nobody")
    drop(folder / "requests", "align_request_1.csv", "territory,employee,skills,except_skills,code,skill_set,skill_set_id,,zip,town",
         "0057-CC01,U2,9,,,,,,,")


#: The request makes U2 the rep of the territory, which L0 to L3 lie in; the waiting file moved L0 and L4.
AFTER = {"L0": "U2", "L1": "U2", "L2": "U2", "L3": "U2", "L4": "U3"}


def test_request_wins_over_waiting_file(spark, tables, tmp_path):
    waiting_files(tmp_path)
    cycle = cycle_in(spark, tables, tmp_path)
    assert owners(cycle.run()) == AFTER
    log = spark.read.parquet(str(tmp_path / "work" / "locations" / "change_log"))
    assert log.where("outcome = 'malformed'").count() == 1 and log.where("outcome = 'applied'").count() == 6
    # With no new files, a second cycle changes nothing.
    assert owners(cycle.run()) == AFTER and cycle.finished() == 2 * len(STEPS)
    drop(tmp_path / "queue", "assoc_loc_b.csv", "0,1", "L2,U3")
    assert owners(cycle.run()) == AFTER | {"L2": "U3"}


@pytest.mark.parametrize(("steps", "recorded"), [(1, True), (2, False)])
def test_stopped_cycle_goes_on(spark, tables, tmp_path, monkeypatch, steps, recorded):
    """Stops after a job, before or after its end is recorded."""
    waiting_files(tmp_path)
    run_step, done = AlignmentCycle.run_step, []

    def stopping(self, step):
        if recorded and len(done) == steps:
            raise InterruptedError
        run_step(self, step)
        done.append(step)
        if not recorded and len(done) == steps:
            raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(AlignmentCycle, "run_step", stopping)
        cycle_in(spark, tables, tmp_path).run()
    cycle = cycle_in(spark, tables, tmp_path)
    assert cycle.finished() == steps - (not recorded)
    assert owners(cycle.run()) == AFTER and cycle.finished() == len(STEPS)
    log = spark.read.parquet(str(tmp_path / "work" / "locations" / "change_log"))
    assert log.where("outcome = 'applied'").count() == 6


def test_one_change_rewrites_one_bucket(spark, tmp_path):
    start = spark.createDataFrame([(f"L{i}", "start") for i in range(200)], "location_id string, owner_id string")
    snapshots = Snapshots(spark, str(tmp_path / "table"), start, "location_id", buckets=8)

    def change(batch_id, *keys):
        changes = spark.createDataFrame([(k, f"B{batch_id}") for k in keys], "location_id string, owner_id string")
        snapshots.write(batch_id, snapshots.versions(before=batch_id), changes, "owner_id", "owner_id")

    change(0, *[f"L{i}" for i in range(100)])
    change(1, "L7")
    assert list(snapshots.versions().values()).count(1) == 1
    assert len(list((tmp_path / "table" / "rows" / "batch_id=1").glob("snapshot_bucket=*"))) == 1
    want = {f"L{i}": "B0" if i < 100 else "start" for i in range(200)}
    assert owners(snapshots.latest()) == want | {"L7": "B1"}
    change(1, "L8")  # a replay of batch 1 with another row leaves nothing of the first try
    assert owners(snapshots.latest()) == want | {"L8": "B1"}
