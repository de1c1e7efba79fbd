"""Territory realignment.

Which customer locations of a territory are eligible for automatic routing,
which owner each should have, and the new location snapshot once the changes
are applied.

Eligibility: a location of a territory has an owner, at least one ERP link
whose postal code contains one of the territory's postal codes, and every
such link is of a commercial business type.  Routing: the location's
vertical market picks a skill (banking, education, public sector, else the
territory rep) and the owner of that skill in the territory becomes the
location's owner.

Scale notes.  ``erp_link`` is the largest table and is skewed: one postal
code can hold a large share of all links and one location thousands of
links.  The plan therefore

* matches postal codes on the *distinct* link codes only (a few thousand
  values) with an equi-join on exploded substrings, never a nested loop;
* joins links to that small code -> territory table, which adaptive query
  execution broadcasts once its measured size is under the broadcast
  threshold (and shuffles otherwise), so ``erp_link`` is normally never
  shuffled for the match;
* aggregates per (territory, location) with partial aggregation, so a hot
  location or postal code collapses map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.postal import blank_to_null
from tessera.operators.relational import (
    apply_changes,
    contains_join,
    first_true,
    keep_latest,
)
from tessera.sources.tables import Tables

# Vertical market -> skill code that decides the location owner; anything
# else, empty or null goes to the territory rep.
VERTICAL_SKILLS = {"Banking": 6, "Education": 7, "Government": 8}
TERRITORY_REP_SKILL = 9
# Skill rows that own locations have this text in their object scope (any case).
LOCATION_SCOPE = "account location"
COMMERCIAL = "Commercial"
NO_OWNER, NO_LINK, NO_TERRITORY, NOT_COMMERCIAL, NO_SKILL_OWNER = (
    "no owner", "no link", "no territory", "not commercial", "no skill owner")


def territory_needles(postal_map: DataFrame) -> DataFrame:
    """Distinct (territory_id, needle): trimmed, non-empty codes of each territory."""
    return (postal_map
            .select("territory_id", blank_to_null("postal_code").alias("needle"))
            .where(F.col("territory_id").isNotNull() & F.col("needle").isNotNull())
            .distinct())


def link_territories(erp_link: DataFrame, postal_map: DataFrame) -> DataFrame:
    """(territory_id, location_id, link_id, business_type) for every link
    whose postal code contains one of the territory's codes; one row per
    (territory, link) however many codes match."""
    links = erp_link.where(F.col("location_id").isNotNull() & F.col("postal_code").isNotNull())
    needles = territory_needles(postal_map)
    code_territory = (contains_join(links, "postal_code", needles, "needle")
                      .select("postal_code", "territory_id").distinct())
    return (links.select("link_id", "location_id", "postal_code", "business_type")
            .join(code_territory, "postal_code")
            .select("territory_id", "location_id", "link_id", "business_type"))


def territory_locations(postal_map: DataFrame, erp_link: DataFrame, acct_location: DataFrame) -> DataFrame:
    """Eligible (territory, location) pairs with the number of matching links."""
    matched = link_territories(erp_link, postal_map)
    per_pair = (matched.groupBy("territory_id", "location_id")
                .agg(F.count("link_id").alias("n_links"),
                     F.bool_and(F.coalesce(F.col("business_type").contains(COMMERCIAL), F.lit(False)))
                     .alias("all_commercial"))
                .where("all_commercial"))
    owned = acct_location.where(F.col("owner_id").isNotNull()).select("location_id", "owner_id", "vertical")
    return (per_pair.join(owned, "location_id")
            .select("territory_id", "location_id", "owner_id", "vertical", "n_links"))


def vertical_skill(vertical, mapping: dict[str, int] | None = None, default: int = TERRITORY_REP_SKILL):
    """Skill code a vertical requires: exact, case-sensitive match, else ``default``."""
    mapping = VERTICAL_SKILLS if mapping is None else mapping
    v = F.col(vertical) if isinstance(vertical, str) else vertical
    expr = None
    for name, code in mapping.items():
        expr = F.when(v == name, F.lit(code)) if expr is None else expr.when(v == name, F.lit(code))
    return (expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)).cast("int")


def skill_owners(skill_map: DataFrame, scope: str = LOCATION_SCOPE) -> DataFrame:
    """(territory_id, skill_code, skill_id, owner_id): the location-owning skill row
    of each territory and code; latest modified_at, then largest mapping_id."""
    rows = (skill_map.where(F.lower("object_scope").contains(scope.lower()))
            .select("territory_id", "skill_code", "skill_id", "owner_id", "modified_at", "mapping_id"))
    return (keep_latest(rows, ["territory_id", "skill_code"], ["modified_at", "mapping_id"])
            .select("territory_id", "skill_code", "skill_id", "owner_id"))


def routed_pairs(eligible: DataFrame, skill_map: DataFrame, vertical_skills: dict[str, int] | None = None) -> DataFrame:
    """Every eligible (territory, location) with its target skill and owner;
    pairs without a target owner are dropped."""
    owners = skill_owners(skill_map).where(F.col("owner_id").isNotNull())
    return (eligible.withColumn("skill_code", vertical_skill("vertical", vertical_skills))
            .join(owners.withColumnRenamed("owner_id", "new_owner_id"), ["territory_id", "skill_code"])
            .select("location_id", "territory_id", "skill_id", "skill_code",
                    F.col("owner_id").alias("old_owner_id"), "new_owner_id"))


def route_locations(eligible: DataFrame, skill_map: DataFrame, vertical_skills: dict[str, int] | None = None) -> DataFrame:
    """One routed row per location: the smallest territory among its routed pairs."""
    pairs = routed_pairs(eligible, skill_map, vertical_skills)
    picked = (pairs.groupBy("location_id")
              .agg(F.min_by(F.struct("territory_id", "skill_id", "skill_code", "old_owner_id", "new_owner_id"),
                            F.col("territory_id")).alias("r"))
              .select("location_id", "r.*"))
    return picked.withColumn("changed", ~F.col("new_owner_id").eqNullSafe(F.col("old_owner_id")))


def multi_territory_locations(eligible: DataFrame) -> DataFrame:
    """Locations eligible in more than one territory, with all their territory ids.

    Routing keeps the smallest territory id; this report lists the others so
    the overlap in the postal maps can be fixed at its source."""
    return (eligible.groupBy("location_id")
            .agg(F.sort_array(F.collect_set("territory_id")).alias("territory_ids"))
            .where(F.size("territory_ids") > 1))


def unrouted_locations(postal_map: DataFrame, erp_link: DataFrame, acct_location: DataFrame, skill_map: DataFrame) -> DataFrame:
    """Every location that realignment gives no owner, with the first rule that stops it and the territories its links match.

    All links are read once, matching or not: those without a territory show
    that a location has links at all.
    """
    links = erp_link.where(F.col("location_id").isNotNull())
    places = (contains_join(links, "postal_code", territory_needles(postal_map), "needle")
              .select("postal_code", "territory_id").distinct())
    pairs = (links.select("location_id", "postal_code", "business_type").join(places, "postal_code", "left")
             .groupBy("location_id", "territory_id")
             .agg(F.bool_and(F.coalesce(F.col("business_type").contains(COMMERCIAL), F.lit(False))).alias("all_commercial")))
    locations = acct_location.select("location_id", "owner_id", vertical_skill("vertical").alias("skill_code"))
    owners = (skill_owners(skill_map).where(F.col("owner_id").isNotNull())
              .select("territory_id", "skill_code", F.lit(True).alias("has_owner")))
    eligible = F.col("territory_id").isNotNull() & F.col("all_commercial")
    states = (locations.join(pairs, "location_id", "left").join(owners, ["territory_id", "skill_code"], "left")
              .groupBy("location_id", "owner_id")
              .agg(F.count("all_commercial").alias("linked"), F.sort_array(F.collect_set("territory_id")).alias("territory_ids"),
                   F.bool_or(eligible).alias("eligible"), F.bool_or(eligible & F.coalesce("has_owner", F.lit(False))).alias("routed")))
    reason = first_true((F.col("owner_id").isNull(), NO_OWNER), (F.col("linked") == 0, NO_LINK),
                        (F.size("territory_ids") == 0, NO_TERRITORY), (~F.col("eligible"), NOT_COMMERCIAL),
                        (~F.col("routed"), NO_SKILL_OWNER))
    return states.select("location_id", "owner_id", reason.alias("reason"), "territory_ids").where("reason is not null")


def realign_all_owners(postal_map, erp_link, acct_location, skill_map) -> DataFrame:
    eligible = territory_locations(postal_map, erp_link, acct_location)
    return route_locations(eligible, skill_map).select(
        "location_id", "territory_id", "skill_id", "skill_code", "old_owner_id", "new_owner_id", "changed")


def realign_territory_owners(postal_map, erp_link, acct_location, skill_map) -> DataFrame:
    return (realign_all_owners(postal_map, erp_link, acct_location, skill_map)
            .where("changed")
            .select("location_id", "territory_id", "skill_code", "old_owner_id", "new_owner_id"))


def apply_owner_changes(acct_location: DataFrame, changes: DataFrame) -> DataFrame:
    """acct_location with owner_id set to new_owner_id for each changed location."""
    return apply_changes(acct_location, changes, "location_id", "owner_id", "new_owner_id")


def write_realignment(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Apply the realignment and write a new location snapshot and a change log.

    The snapshot goes to ``<out_dir>/acct_location`` and never over the input
    it is derived from; the log to ``<out_dir>/owner_change_log``.
    """
    t = Tables(spark, folder)
    changes = realign_territory_owners(t.postal_map, t.erp_link, t.acct_location, t.skill_map)
    changes = changes.checkpoint(eager=True)
    snap = f"{out_dir.rstrip('/')}/acct_location"
    log = f"{out_dir.rstrip('/')}/owner_change_log"
    if snap.rstrip("/") == f"{folder.rstrip('/')}/acct_location.parquet":
        raise ValueError("the new snapshot must not overwrite the table it is read from")
    apply_owner_changes(t.acct_location, changes).write.parquet(snap)
    changes.select("location_id", "old_owner_id", "new_owner_id", "territory_id", "skill_code") \
        .write.mode("append").parquet(log)
    return {"snapshot": snap, "change_log": log}


# Table-level entry points: (spark, folder) -> DataFrame

def territory_locations_at(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return territory_locations(t.postal_map, t.erp_link, t.acct_location)


def realign_territory_owners_at(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return realign_territory_owners(t.postal_map, t.erp_link, t.acct_location, t.skill_map)


def realign_all_owners_at(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return realign_all_owners(t.postal_map, t.erp_link, t.acct_location, t.skill_map)


def unrouted_locations_at(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return unrouted_locations(t.postal_map, t.erp_link, t.acct_location, t.skill_map)


def multi_territory_locations_at(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return multi_territory_locations(territory_locations(t.postal_map, t.erp_link, t.acct_location))


def apply_realignment_at(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    changes = realign_territory_owners(t.postal_map, t.erp_link, t.acct_location, t.skill_map)
    return apply_owner_changes(t.acct_location, changes)
