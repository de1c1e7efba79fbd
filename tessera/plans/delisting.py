"""National-account delisting.

Takes ERP links off national-account handling: links whose national number
is listed, or links of a manager's locations whose names contain listed
terms.  For the selected links the job reports the territory rep of the
location's base postal code, turns national accounts into commercial ones
and removes the manager from the account teams.  Realigning the affected
territories afterwards is a separate, opt-in step.

All lookups are joins against dimension tables; the term list is applied as
one OR of ``contains`` tests, so every term is used in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.postal import blank_to_null, zip_base
from tessera.plans import territory as TR
from tessera.session import cut_lineage
from tessera.sources.tables import Tables

NATIONAL_ACCOUNT = "National Account"
COMMERCIAL = "Commercial"
IN_SCOPE = "account location;lead"
FIRE = "Fire"
TERRITORY_REP = 9


def default_numbers() -> list[str]:
    """Listed national numbers: NAN-00001 to NAN-00050."""
    return [f"NAN-{i:05d}" for i in range(1, 51)]


DEFAULT_TERMS = ("Bank", "Credit Union")


@dataclass
class DelistingParams:
    numbers: Sequence[str] = field(default_factory=default_numbers)
    manager: str | None = None
    terms: Sequence[str] = DEFAULT_TERMS


def busiest_owner(acct_location: DataFrame) -> str | None:
    """The user owning the most locations (ties: smallest id); one small aggregate."""
    row = (acct_location.where(F.col("owner_id").isNotNull()).groupBy("owner_id").count()
           .orderBy(F.col("count").desc(), F.col("owner_id").asc()).limit(1).first())
    return row["owner_id"] if row else None


def resolve_manager(acct_location: DataFrame, params: DelistingParams) -> str | None:
    return params.manager if params.manager is not None else busiest_owner(acct_location)


def select_delisted(erp_link: DataFrame, acct_location: DataFrame, params: DelistingParams,
                    manager: str | None = None) -> DataFrame:
    manager = manager if manager is not None else resolve_manager(acct_location, params)
    name_hit = F.lit(False)
    for term in params.terms:
        name_hit = name_hit | F.lower("name").contains(term.lower())
    mine = (acct_location.where(F.col("owner_id") == F.lit(manager)) if manager is not None
            else acct_location.limit(0))
    mine = mine.where(F.coalesce(name_hit, F.lit(False))).select(F.col("location_id").alias("_loc")).distinct()
    links = erp_link.join(mine, erp_link["location_id"] == mine["_loc"], "left")
    by_number = F.coalesce(F.trim("national_number").isin(list(params.numbers)), F.lit(False))
    by_name = F.col("_loc").isNotNull()
    return (links.select("link_id", "location_id", "account_id", "erp_account_id", "postal_code", "business_type",
                         "national_number", by_number.alias("by_number"), by_name.alias("by_name"))
            .where(F.col("by_number") | F.col("by_name")))


def in_scope_postal(postal_map: DataFrame, territory: DataFrame) -> DataFrame:
    """(code, territory_id) of mappings outside Fire whose territory is in scope."""
    scoped = territory.where(F.lower("object_scope") == IN_SCOPE).select(F.col("territory_id").alias("_t"))
    return (postal_map.where(~F.coalesce(F.col("business_unit") == FIRE, F.lit(False))
                             & F.col("territory_id").isNotNull())
            .join(scoped, F.col("territory_id") == F.col("_t"))
            .select(blank_to_null("postal_code").alias("code"), "territory_id"))


def resolve_territory_rep(selected: DataFrame, acct_location: DataFrame, postal_map: DataFrame,
                          territory: DataFrame, skill_map: DataFrame) -> DataFrame:
    locs = acct_location.select(F.col("location_id").alias("_loc"), zip_base("postal_code").alias("base_zip"))
    code_terr = (in_scope_postal(postal_map, territory).groupBy("code")
                 .agg(F.min("territory_id").alias("territory_id")))
    reps = (TR.skill_owners(skill_map).where(F.col("skill_code") == TERRITORY_REP)
            .select(F.col("territory_id").alias("_rt"), F.col("owner_id").alias("rep_owner_id")))
    out = (selected.select("link_id", "location_id")
           .join(locs, F.col("location_id") == F.col("_loc"), "left")
           .join(code_terr, F.col("base_zip") == F.col("code"), "left")
           .join(reps, F.col("territory_id") == F.col("_rt"), "left"))
    return out.select("link_id", "location_id", "base_zip", "territory_id", "rep_owner_id")


def reclassify_delisted(selected: DataFrame) -> DataFrame:
    return (selected.where(F.col("business_type") == NATIONAL_ACCOUNT)
            .select("erp_account_id").where(F.col("erp_account_id").isNotNull()).distinct()
            .select("erp_account_id", F.lit(NATIONAL_ACCOUNT).alias("old_type"), F.lit(COMMERCIAL).alias("new_type")))


def apply_reclassification(erp_link: DataFrame, reclassified: DataFrame) -> DataFrame:
    """erp_link with business_type set to the new type on every link of a reclassified account."""
    r = reclassified.select(F.col("erp_account_id").alias("_acc"), F.col("new_type").alias("_new"))
    j = erp_link.join(r, erp_link["erp_account_id"] == r["_acc"], "left")
    return j.select(*[F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == "business_type" else F.col(c)
                      for c in erp_link.columns])


def remove_team_members(selected: DataFrame, account_team: DataFrame, manager: str | None) -> DataFrame:
    accounts = selected.select(F.col("account_id").alias("_acc")).where(F.col("_acc").isNotNull()).distinct()
    if manager is None:
        return account_team.select("member_id", "account_id", "user_id").limit(0)
    return (account_team.where(F.col("user_id") == F.lit(manager))
            .join(accounts, F.col("account_id") == F.col("_acc"), "left_semi")
            .select("member_id", "account_id", "user_id"))


def realign_after_delisting(selected: DataFrame, reps: DataFrame, erp_link: DataFrame,
                            acct_location: DataFrame, postal_map: DataFrame, skill_map: DataFrame) -> DataFrame:
    """Realignment limited to the territories of the delisted locations, on the
    links after reclassification."""
    territories = reps.select("territory_id").where(F.col("territory_id").isNotNull()).distinct()
    links = apply_reclassification(erp_link, reclassify_delisted(selected))
    scoped_postal = postal_map.join(territories, "territory_id", "left_semi")
    eligible = TR.territory_locations(scoped_postal, links, acct_location)
    return (TR.route_locations(eligible, skill_map).where("changed")
            .select("location_id", "territory_id", "skill_code", "old_owner_id", "new_owner_id"))


class Delisting:
    """One delisting run over a folder of tables, sharing the manager lookup."""

    def __init__(self, spark: SparkSession, folder: str, params: DelistingParams | None = None):
        self.t = Tables(spark, folder)
        self.params = params or DelistingParams()
        self.manager = resolve_manager(self.t.acct_location, self.params)

    def selected(self) -> DataFrame:
        return select_delisted(self.t.erp_link, self.t.acct_location, self.params, self.manager)

    @cached_property
    def links(self) -> DataFrame:
        """The selected links, found once for all parts of the run."""
        return cut_lineage(self.selected())

    def reps(self) -> DataFrame:
        t = self.t
        return resolve_territory_rep(self.links, t.acct_location, t.postal_map, t.territory, t.skill_map)

    def reclassified(self) -> DataFrame:
        return reclassify_delisted(self.links)

    def removed_members(self) -> DataFrame:
        return remove_team_members(self.links, self.t.account_team, self.manager)

    def realignment(self) -> DataFrame:
        t = self.t
        return realign_after_delisting(self.links, self.reps(), t.erp_link, t.acct_location,
                                       t.postal_map, t.skill_map)

    def report(self) -> DataFrame:
        sel = self.links.select("link_id", "account_id", "erp_account_id")
        recl = self.reclassified().select(F.col("erp_account_id").alias("_racc"), F.lit(True).alias("_r"))
        removed = (self.removed_members().groupBy("account_id").agg(F.count("*").alias("_n"))
                   .withColumnRenamed("account_id", "_tacc"))
        extra = (sel.join(recl, sel["erp_account_id"] == recl["_racc"], "left")
                 .join(removed, sel["account_id"] == removed["_tacc"], "left")
                 .select(F.col("link_id").alias("_link"),
                         F.coalesce("_r", F.lit(False)).alias("reclassified"),
                         F.coalesce("_n", F.lit(0)).cast("long").alias("team_rows_removed")))
        reps = self.reps()
        return (reps.join(extra, reps["link_id"] == extra["_link"])
                .select("link_id", "location_id", "base_zip", "territory_id", "rep_owner_id", "reclassified",
                        "team_rows_removed"))

    def write(self, out_dir: str, realign: bool = False) -> dict[str, str]:
        """Write the new link snapshot, the new team snapshot and the report;
        realignment runs only when asked."""
        base = out_dir.rstrip("/")
        recl = self.reclassified().checkpoint(eager=True)
        apply_reclassification(self.t.erp_link, recl).write.parquet(f"{base}/erp_link")
        removed = self.removed_members().checkpoint(eager=True)
        (self.t.account_team.join(removed.select("member_id"), "member_id", "left_anti")
         .write.parquet(f"{base}/account_team"))
        self.report().write.parquet(f"{base}/delisting_report")
        out = {"erp_link": f"{base}/erp_link", "account_team": f"{base}/account_team",
               "report": f"{base}/delisting_report"}
        if realign:
            self.realignment().write.parquet(f"{base}/realignment")
            out["realignment"] = f"{base}/realignment"
        return out


def select_delisted_at(spark: SparkSession, folder: str) -> DataFrame:
    return Delisting(spark, folder).selected()


def resolve_territory_rep_at(spark: SparkSession, folder: str) -> DataFrame:
    return Delisting(spark, folder).reps()


def reclassify_delisted_at(spark: SparkSession, folder: str) -> DataFrame:
    return Delisting(spark, folder).reclassified()


def remove_team_members_at(spark: SparkSession, folder: str) -> DataFrame:
    return Delisting(spark, folder).removed_members()


def realign_after_delisting_at(spark: SparkSession, folder: str) -> DataFrame:
    return Delisting(spark, folder).realignment()


def delisting_batch_at(spark: SparkSession, folder: str) -> DataFrame:
    return Delisting(spark, folder).report()
