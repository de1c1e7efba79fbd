"""Request sheets: zip moves, new territories, skill and manager changes.

Sales operations send CSV sheets with two kinds of requests side by side:

* skill requests - a territory, an employee, the skills to give them
  (``ALL``, ``ALL`` minus an except list, or a code list) or the manager
  code ``10`` that makes the employee the territory's owner;
* zip requests - a postal code and the territory (town) it should belong to.

Every operator here is set-based: all requests of all sheets are resolved
with joins and grouped aggregates at once, and request order (arrival, file
name, line number) decides "first" and "last" through ``min_by``/``max_by``.
Nothing loops over requests on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.postal import blank_to_null, normalize_zip
from tessera.operators.relational import apply_changes, contains_join, first_true, new_id
from tessera.plans import territory as TR
from tessera.sources.sheets import split_request_sheet
from tessera.sources.tables import Tables

MANAGER_CODE = "10"
ALL_SKILLS = list(range(1, 10))
LOCATION_SKILLS = (6, 9)  # banking, education, public sector and territory rep decide location owners
IN_SCOPE = "account location;lead"
NEW_SCOPE = "Account Location;Lead"
TEMPLATE_UNIT = "security"
NEW_REGION = "NA"

UNKNOWN_TERRITORY, UNKNOWN_EMPLOYEE, BAD_SKILL_CODE, UNKNOWN_ZIP = (
    "unknown territory", "unknown employee", "bad skill code", "unknown zip")


def _order() -> Column:
    return F.struct("arrived_at", "file_name", "line_no")


def _int_list(text: Column) -> Column:
    """Comma list to trimmed integers; an element that isn't one becomes null."""
    return F.transform(F.split(text, ","), lambda e: F.trim(e).try_cast("int"))


def territory_by_name(territory: DataFrame) -> DataFrame:
    """(lname, territory_id): trimmed, lower-cased name to smallest territory id."""
    return (territory.where(F.col("name").isNotNull())
            .groupBy(F.lower(F.trim("name")).alias("lname")).agg(F.min("territory_id").alias("territory_id")))


def skill_requests(requests: DataFrame, territory: DataFrame, crm_user: DataFrame) -> DataFrame:
    """Skill requests with territory_id, a validity reason, a manager flag and codes."""
    reqs = requests.where(F.col("kind") == "skill")
    terr = territory_by_name(territory)
    users = crm_user.select(F.col("user_id").alias("_uid")).distinct()
    j = (reqs.join(terr, F.lower("territory") == terr["lname"], "left")
         .join(users, F.col("employee") == F.col("_uid"), "left"))
    # An empty skills cell is neither, and holds no valid code.
    is_all = F.coalesce(F.upper("skills") == "ALL", F.lit(False))
    is_manager = F.coalesce(F.col("skills") == MANAGER_CODE, F.lit(False))
    listed = _int_list(F.col("skills"))
    list_ok = F.coalesce(F.forall(listed, lambda x: x.isNotNull() & (x >= 1) & (x <= 9)), F.lit(False))
    excepts = _int_list(F.col("except_skills"))
    except_ok = F.coalesce(F.forall(excepts, lambda x: x.isNotNull()), F.lit(False))
    all_codes = F.array(*[F.lit(c) for c in ALL_SKILLS])
    codes = (F.when(is_all, F.when(except_ok, F.array_except(all_codes, excepts)).otherwise(all_codes))
             .when(is_manager, F.array().cast("array<int>"))
             .otherwise(F.array_distinct(listed)))
    reason = first_true((F.col("territory_id").isNull(), UNKNOWN_TERRITORY),
                        (F.col("_uid").isNull(), UNKNOWN_EMPLOYEE),
                        (~(is_all | is_manager | list_ok), BAD_SKILL_CODE))
    return j.select("file_name", "line_no", "arrived_at", "territory", "employee", "skills", "except_skills",
                    "territory_id", F.col("employee").alias("employee_id"),
                    is_manager.alias("is_manager"),
                    codes.alias("codes"), reason.alias("reason"))


def expand_skill_requests(skills: DataFrame) -> DataFrame:
    """One row per (file_name, line_no, skill_code) of valid non-manager requests."""
    return (skills.where(F.col("reason").isNull() & ~F.col("is_manager"))
            .select("file_name", "line_no", "arrived_at", "territory_id", "employee_id",
                    F.explode("codes").alias("skill_code")))


def in_scope_codes(postal_map: DataFrame, territory: DataFrame) -> DataFrame:
    """postal_map rows outside Fire whose territory's scope is Account Location;Lead,
    with their trimmed code."""
    scoped = territory.where(F.lower("object_scope") == IN_SCOPE).select(F.col("territory_id").alias("_t"))
    return (postal_map.where(~F.coalesce(F.col("business_unit") == "Fire", F.lit(False))
                             & F.col("territory_id").isNotNull())
            .join(scoped, F.col("territory_id") == F.col("_t"), "left_semi")
            .withColumn("code", blank_to_null("postal_code")))


def zip_requests(requests: DataFrame, postal_map: DataFrame, territory: DataFrame) -> DataFrame:
    """Zip requests with the padded zip and whether any in-scope mapping has it."""
    reqs = requests.where(F.col("kind") == "zip").withColumn("zip5", normalize_zip("zip"))
    known = in_scope_codes(postal_map, territory).select(F.col("code").alias("_code")).distinct()
    j = reqs.join(known, F.col("zip5") == F.col("_code"), "left")
    return j.select("file_name", "line_no", "arrived_at", "zip", "zip5", "town",
                    F.when(F.col("_code").isNull(), F.lit(UNKNOWN_ZIP)).alias("reason"))


def request_rejects(skills: DataFrame, zips: DataFrame) -> DataFrame:
    null = F.lit(None).cast("string")
    s = skills.where(F.col("reason").isNotNull()).select(
        F.lit("skill").alias("kind"), "file_name", "line_no", "reason", "territory", "employee", "skills",
        null.alias("zip"), null.alias("town"))
    z = zips.where(F.col("reason").isNotNull()).select(
        F.lit("zip").alias("kind"), "file_name", "line_no", "reason", null.alias("territory"),
        null.alias("employee"), null.alias("skills"), "zip", "town")
    return s.unionByName(z)


def reassign_managers(skills: DataFrame, territory: DataFrame) -> DataFrame:
    valid = skills.where(F.col("is_manager") & F.col("territory_id").isNotNull() & F.col("reason").isNull())
    last = (valid.groupBy("territory_id")
            .agg(F.max_by(F.struct("employee_id", "file_name", "line_no"), _order()).alias("w"))
            .select("territory_id", F.col("w.employee_id").alias("new_owner_id"),
                    F.col("w.file_name").alias("file_name"), F.col("w.line_no").alias("line_no")))
    owners = territory.select(F.col("territory_id").alias("_t"), F.col("owner_id").alias("old_owner_id"))
    return (last.join(owners, F.col("territory_id") == F.col("_t"), "left")
            .select("territory_id", "old_owner_id", "new_owner_id", "file_name", "line_no",
                    (~F.col("new_owner_id").eqNullSafe(F.col("old_owner_id"))).alias("changed")))


def code_skill_ids(skill_map: DataFrame) -> DataFrame:
    """(skill_code, skill_id, skill_name): the id and name the skill map uses per code."""
    return (skill_map.where(F.col("skill_code").isNotNull())
            .groupBy("skill_code").agg(F.min("skill_id").alias("skill_id"), F.min("skill_name").alias("skill_name")))


def backfill_skills(skills: DataFrame, skill_map: DataFrame) -> DataFrame:
    valid = skills.where(F.col("reason").isNull() & ~F.col("is_manager"))
    first = (valid.groupBy("territory_id")
             .agg(F.min_by("employee_id", _order()).alias("owner_id")))
    wanted = first.select("territory_id", "owner_id", F.explode(F.array(*[F.lit(c) for c in ALL_SKILLS]))
                          .alias("skill_code"))
    have = skill_map.select("territory_id", "skill_code").distinct()
    missing = wanted.join(have, ["territory_id", "skill_code"], "left_anti")
    ids = code_skill_ids(skill_map)
    return (missing.join(ids, "skill_code", "left")
            .select("territory_id", "skill_code", "skill_id", "owner_id", F.lit("Active").alias("status")))


def reassign_skills(expanded: DataFrame, skill_map: DataFrame) -> DataFrame:
    last = (expanded.groupBy("territory_id", "skill_code")
            .agg(F.max_by("employee_id", _order()).alias("new_owner_id")))
    existing = (skill_map.groupBy("territory_id", "skill_code")
                .agg(F.count("*").alias("n_existing"), F.sort_array(F.collect_set("owner_id")).alias("old_owner_ids")))
    return (last.join(existing, ["territory_id", "skill_code"], "left")
            .select("territory_id", "skill_code", "new_owner_id",
                    F.coalesce("n_existing", F.lit(0)).cast("long").alias("n_existing"),
                    F.coalesce("old_owner_ids", F.array().cast("array<string>")).alias("old_owner_ids")))


def territories_to_realign(expanded: DataFrame) -> DataFrame:
    lo, hi = LOCATION_SKILLS
    return expanded.where(F.col("skill_code").between(lo, hi)).select("territory_id").distinct()


def apply_skill_changes(skill_map: DataFrame, backfill: DataFrame, reassigned: DataFrame) -> DataFrame:
    names = code_skill_ids(skill_map).select("skill_code", F.col("skill_name").alias("_name"))
    added = (backfill.join(names, "skill_code", "left")
             .select(new_id("a2T", F.col("territory_id"), F.col("skill_code").cast("string")).alias("mapping_id"),
                     "territory_id", "skill_id", F.col("skill_code").cast("int").alias("skill_code"),
                     F.col("_name").alias("skill_name"), "owner_id", F.lit(NEW_SCOPE).alias("object_scope"),
                     F.col("status"), F.current_timestamp().alias("modified_at")))
    combined = skill_map.unionByName(added)
    r = reassigned.select(F.col("territory_id").alias("_t"), F.col("skill_code").alias("_c"), "new_owner_id")
    j = combined.join(r, (F.col("territory_id") == F.col("_t")) & (F.col("skill_code") == F.col("_c")), "left")
    return j.select(*[F.when(F.col("_t").isNotNull(), F.col("new_owner_id")).otherwise(F.col("owner_id")).alias(c)
                      if c == "owner_id" else F.col(c) for c in skill_map.columns])


def plan_zip_moves(zips: DataFrame, postal_map: DataFrame, territory: DataFrame) -> DataFrame:
    last = (zips.groupBy("zip5")
            .agg(F.max_by(F.struct("town", "file_name", "line_no"), _order()).alias("w"))
            .select(F.col("zip5"), F.col("w.town").alias("town"), F.col("w.file_name").alias("file_name"),
                    F.col("w.line_no").alias("line_no")))
    maps = in_scope_codes(postal_map, territory).select("mapping_id", "code", F.col("territory_id").alias("from_territory_id"))
    names = territory.select(F.col("territory_id").alias("_ft"), F.col("name").alias("from_name"))
    by_name = territory_by_name(territory).withColumnRenamed("territory_id", "to_territory_id")
    moves = (last.join(maps, F.col("zip5") == F.col("code"))
             .join(names, F.col("from_territory_id") == F.col("_ft"), "left")
             .where(~F.trim("from_name").eqNullSafe(F.col("town")))
             .join(by_name, F.lower("town") == F.col("lname"), "left"))
    return moves.select("mapping_id", F.col("code").alias("postal_code"), "from_territory_id", "from_name",
                        F.col("town").alias("to_name"), "to_territory_id", "file_name", "line_no")


def _missing_targets(moves: DataFrame) -> DataFrame:
    return (moves.where(F.col("to_territory_id").isNull()).select(F.col("to_name").alias("name")).distinct()
            .withColumn("prefix", F.lower(F.substring_index("name", "-", 1))))


def _templates(territory: DataFrame) -> DataFrame:
    return (territory.where((F.lower("business_unit") == TEMPLATE_UNIT) & (F.lower("object_scope") == IN_SCOPE)
                            & F.col("name").isNotNull())
            .withColumn("lname", F.lower("name")))


def create_missing_territories(moves: DataFrame, territory: DataFrame) -> DataFrame:
    """One new territory per unknown move target, copied from a template whose
    name contains the target's town prefix (smallest name, then id)."""
    targets = _missing_targets(moves)
    templates = _templates(territory)
    attrs = ["district", "object_scope", "business_unit", "area", "area_code", "channel", "country",
             "local_market", "local_market_code"]
    needles = targets.where(F.col("prefix") != "").select(F.col("name").alias("target"), "prefix")
    matches = contains_join(templates, "lname", needles, "prefix")
    cand = matches.join(templates.select("lname", F.col("name").alias("tname"), "territory_id", *attrs), "lname")
    picked = (cand.groupBy("target")
              .agg(F.min(F.struct("tname", F.col("territory_id").alias("tid"), *attrs)).alias("t")))
    return picked.select(F.col("target").alias("name"), F.col("t.tid").alias("template_id"),
                         new_id("0MT", F.col("target")).alias("territory_id"),
                         *[F.col(f"t.{c}").alias(c) for c in attrs],
                         F.lit(NEW_REGION).alias("global_region"), F.lit(None).cast("string").alias("owner_id"))


def territory_rejects(moves: DataFrame, created: DataFrame) -> DataFrame:
    """Zip-move targets that could not be created because no template matches."""
    return (_missing_targets(moves).join(created.select("name"), "name", "left_anti")
            .select("name", F.lit("no template territory").alias("reason")))


def seed_territory_skills(created: DataFrame, skill_map: DataFrame) -> DataFrame:
    ids = code_skill_ids(skill_map).select("skill_code", "skill_id")
    seeded = created.select("name", F.explode(F.array(*[F.lit(c) for c in ALL_SKILLS])).alias("skill_code"))
    return (seeded.join(ids, "skill_code", "left")
            .select("name", F.col("skill_code").cast("int").alias("skill_code"), "skill_id",
                    F.lit("Active").alias("status"), F.lit(None).cast("string").alias("owner_id")))


def apply_zip_moves(postal_map: DataFrame, moves: DataFrame, created: DataFrame) -> DataFrame:
    ids = created.select(F.col("name").alias("_n"), F.col("territory_id").alias("_new_tid"))
    resolved = (moves.join(ids, F.col("to_name") == F.col("_n"), "left")
                .select("mapping_id", F.coalesce("to_territory_id", "_new_tid").alias("target"))
                .where(F.col("target").isNotNull()))
    return apply_changes(postal_map, resolved, "mapping_id", "territory_id", "target")


def new_territory_rows(created: DataFrame, territory: DataFrame) -> DataFrame:
    """Created territories in the territory table's layout."""
    cols = []
    for c in territory.columns:
        if c == "modified_at":
            cols.append(F.current_timestamp().alias(c))
        elif c in created.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return created.select(*cols)


def seeded_skill_rows(seeded: DataFrame, created: DataFrame, skill_map: DataFrame) -> DataFrame:
    """Seeded skills in the skill map's layout."""
    names = code_skill_ids(skill_map).select("skill_code", F.col("skill_name"))
    ids = created.select("name", "territory_id")
    j = seeded.join(ids, "name").join(names, "skill_code", "left")
    return j.select(new_id("a2T", F.col("territory_id"), F.col("skill_code").cast("string")).alias("mapping_id"),
                    "territory_id", "skill_id", "skill_code", "skill_name", "owner_id",
                    F.lit(NEW_SCOPE).alias("object_scope"), "status", F.current_timestamp().alias("modified_at"))


def realign_limited(postal_map: DataFrame, erp_link: DataFrame, acct_location: DataFrame, skill_map: DataFrame,
                    territories: DataFrame) -> DataFrame:
    """Realignment rules restricted to the given territories."""
    scoped_postal = postal_map.join(territories.select("territory_id").distinct(), "territory_id", "left_semi")
    eligible = TR.territory_locations(scoped_postal, erp_link, acct_location)
    return (TR.route_locations(eligible, skill_map).where("changed")
            .select("location_id", "territory_id", "skill_code", "old_owner_id", "new_owner_id"))


@dataclass
class AlignmentBatch:
    """All stages of one request-sheet batch over a snapshot of the tables."""

    requests: DataFrame
    territory: DataFrame
    crm_user: DataFrame
    postal_map: DataFrame
    skill_map: DataFrame
    erp_link: DataFrame
    acct_location: DataFrame

    @classmethod
    def from_tables(cls, t: Tables, requests: DataFrame | None = None) -> "AlignmentBatch":
        reqs = requests if requests is not None else split_request_sheet(t.inbox_line)
        return cls(reqs, t.territory, t.crm_user, t.postal_map, t.skill_map, t.erp_link, t.acct_location)

    def __post_init__(self) -> None:
        self._memo: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        # Request-derived frames are small (one row per request or mapping)
        # and feed several stages; caching them keeps the batch from
        # re-resolving every request in each stage.
        if name not in self._memo:
            self._memo[name] = build().cache()
        return self._memo[name]

    def release(self) -> None:
        """Drop the cached intermediate frames."""
        for df in self._memo.values():
            df.unpersist()
        self._memo.clear()

    def skills(self) -> DataFrame:
        return self._once("skills", lambda: skill_requests(self.requests, self.territory, self.crm_user))

    def zips(self) -> DataFrame:
        return self._once("zips", lambda: zip_requests(self.requests, self.postal_map, self.territory))

    def expanded(self) -> DataFrame:
        return expand_skill_requests(self.skills())

    def rejects(self) -> DataFrame:
        return request_rejects(self.skills(), self.zips())

    def managers(self) -> DataFrame:
        return reassign_managers(self.skills(), self.territory)

    def backfill(self) -> DataFrame:
        return backfill_skills(self.skills(), self.skill_map)

    def reassigned(self) -> DataFrame:
        return reassign_skills(self.expanded(), self.skill_map)

    def to_realign(self) -> DataFrame:
        return territories_to_realign(self.expanded())

    def new_skill_map(self) -> DataFrame:
        return self._once("new_skill_map",
                          lambda: apply_skill_changes(self.skill_map, self.backfill(), self.reassigned()))

    def moves(self) -> DataFrame:
        return self._once("moves", lambda: plan_zip_moves(self.zips(), self.postal_map, self.territory))

    def created(self) -> DataFrame:
        return self._once("created", lambda: create_missing_territories(self.moves(), self.territory))

    def seeded(self) -> DataFrame:
        return seed_territory_skills(self.created(), self.skill_map)

    def new_postal_map(self) -> DataFrame:
        return apply_zip_moves(self.postal_map, self.moves(), self.created())

    def new_territory(self) -> DataFrame:
        created = self.created()
        renamed = apply_changes(self.territory, self.managers(), "territory_id", "owner_id", "new_owner_id")
        return renamed.unionByName(new_territory_rows(created, self.territory))

    def final_skill_map(self) -> DataFrame:
        return self.new_skill_map().unionByName(seeded_skill_rows(self.seeded(), self.created(), self.skill_map))

    def requested_realignment(self) -> DataFrame:
        """Realignment of requested territories against the new skill owners."""
        return realign_limited(self.postal_map, self.erp_link, self.acct_location, self.new_skill_map(),
                               self.to_realign())

    def owner_changes(self) -> DataFrame:
        """The batch's queued owner changes, on the new postal and skill maps."""
        changes = realign_limited(self.new_postal_map(), self.erp_link, self.acct_location,
                                  self.final_skill_map(), self.to_realign())
        return changes.select("location_id", F.col("new_owner_id").alias("owner_id"), F.lit("direct").alias("mode"))


REJECTED, APPLIED, OVERRULED, PARTLY_APPLIED = "rejected", "applied", "overruled", "partly applied"


def request_outcomes(skills: DataFrame, zips: DataFrame, refused_towns: DataFrame) -> DataFrame:
    """The answer to every request: what it asked for, how much of that no later request changed, or why it was rejected.

    A zip request asks for its zip, a manager request for the territory's
    manager, and a skill request for each of its skills.  ``refused_towns``
    (name, reason) are towns whose territory can't be created; they reject the
    request that decides a zip, not one that was overruled anyway.
    """
    request = ["kind", "file_name", "line_no"]
    codes = F.when(F.col("is_manager"), F.array(F.lit(0))).otherwise(F.col("codes"))
    asked = skills.select(F.lit("skill").alias("kind"), "file_name", "line_no", "arrived_at", F.col("territory_id").alias("place"),
                          codes.alias("codes"), "reason", F.lit(None).cast("string").alias("town"))
    asked = asked.unionByName(zips.select(F.lit("zip").alias("kind"), "file_name", "line_no", "arrived_at", F.col("zip5").alias("place"),
                                          F.array(F.lit(0)).alias("codes"), "reason", "town"))
    counted = asked.where("kind = 'zip' or reason is null").select(*request, "arrived_at", "place", F.explode("codes").alias("code"))
    held = (counted.groupBy("kind", "place", "code").agg(F.max(_order()).alias("last"))
            .groupBy("kind", "last.file_name", "last.line_no").agg(F.count("*").cast("int").alias("held")))
    refused = refused_towns.select(F.col("name").alias("town"), F.col("reason").alias("refusal"))
    answered = asked.join(held, request, "left").join(refused, "town", "left").select(
        *request, F.coalesce("reason", F.when(F.col("held") > 0, F.col("refusal"))).alias("reason"),
        F.size("codes").alias("asked"), F.coalesce("held", F.lit(0)).alias("held"))
    outcome = first_true((F.col("reason").isNotNull(), REJECTED), (F.col("held") == F.col("asked"), APPLIED), (F.col("held") == 0, OVERRULED))
    return answered.select(*request, F.coalesce(outcome, F.lit(PARTLY_APPLIED)).alias("outcome"), "reason",
                           *[F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in ("asked", "held")])


def run_stamp(ts: Column | None = None) -> Column:
    """File-safe run stamp, to the second: yyyy-MM-dd_HH-mm-ss."""
    return F.date_format(ts if ts is not None else F.current_timestamp(), "yyyy-MM-dd_HH-mm-ss")


def all_rejects(batch: AlignmentBatch) -> DataFrame:
    """Rejected request lines, and zip-move targets that no template territory exists for."""
    return batch.rejects().unionByName(
        territory_rejects(batch.moves(), batch.created()).select(
            F.lit("zip").alias("kind"), F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("int").alias("line_no"), "reason", F.lit(None).cast("string").alias("territory"),
            F.lit(None).cast("string").alias("employee"), F.lit(None).cast("string").alias("skills"),
            F.lit(None).cast("string").alias("zip"), F.col("name").alias("town"))
    )


def write_alignment_batch(batch: AlignmentBatch, out_dir: str, queue_dir: str, audit_dir: str,
                          stamp: str) -> dict[str, str]:
    """Write the new snapshots, logs, queued owner changes and audit rows of a batch.

    Snapshots go under ``out_dir``, never over the tables read.  Owner changes
    are appended to ``queue_dir`` as CSV files with a ``location_id,owner_id,mode``
    header, which the owner-change queue applies.  Requests are appended to
    ``audit_dir`` with the run stamp.
    """
    base = out_dir.rstrip("/")
    paths = {}
    for name, df in (("postal_map", batch.new_postal_map()), ("territory", batch.new_territory()),
                     ("skill_map", batch.final_skill_map())):
        df.write.parquet(f"{base}/{name}")
        paths[name] = f"{base}/{name}"
    batch.managers().write.parquet(f"{base}/territory_owner_changes")
    all_rejects(batch).write.parquet(f"{base}/rejects")
    batch.owner_changes().write.mode("append").option("header", True).csv(queue_dir)
    (batch.requests.drop("arrived_at").withColumn("run_stamp", F.lit(stamp))
     .write.mode("append").parquet(audit_dir))
    paths.update(territory_owner_changes=f"{base}/territory_owner_changes", rejects=f"{base}/rejects",
                 queue=queue_dir, audit=audit_dir)
    return paths


def _batch(spark: SparkSession, folder: str) -> AlignmentBatch:
    return AlignmentBatch.from_tables(Tables(spark, folder))


def split_request_sheet_at(spark: SparkSession, folder: str) -> DataFrame:
    return split_request_sheet(Tables(spark, folder).inbox_line)


def expand_skill_requests_at(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder).expanded().select("file_name", "line_no", "territory_id", "employee_id", "skill_code")


def request_rejects_at(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder).rejects()


def reassign_managers_at(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder).managers()


def backfill_skills_at(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder).backfill()


def reassign_skills_at(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder).reassigned()


def territories_to_realign_at(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder).to_realign()


def realign_requested_territories_at(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder).requested_realignment()


def plan_zip_moves_at(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder).moves()


def create_missing_territories_at(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder).created()


def seed_territory_skills_at(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder).seeded()


def apply_zip_moves_at(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder).new_postal_map()


def apply_skill_changes_at(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder).new_skill_map()


def alignment_batch_at(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder).owner_changes()


def territory_rejects_at(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return territory_rejects(b.moves(), b.created())


def request_outcomes_at(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return request_outcomes(b.skills(), b.zips(), territory_rejects(b.moves(), b.created()))
