"""Role-hierarchy audit.

The role hierarchy is a sheet of (child, parent) rows.  For users of chosen
companies the audit asks how many levels above the user's role their
manager's role sits on the path from the user's role to the root.  The
distances are counted per level; users whose role is not in the graph, or
whose manager's role is not on their path, are counted by status.

The graph is small (one row per role); users are large.  The search runs
once from the root (never per user) and its result is joined to the users,
so the per-user work is one join and one array lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import shortest_paths, undirected
from tessera.operators.relational import keep_latest
from tessera.sources.tables import Tables

ROOT_ROLE = "Executive Board"
COMPANY_TERMS = ("Security", "CRM")
IN_TREE, NOT_IN_MANAGER_TREE, NOT_IN_GRAPH = "in tree", "not in manager tree", "not in graph"


def build_role_edges(role_edge: DataFrame) -> DataFrame:
    """Complete rows only; each child keeps the parent of its largest seq."""
    rows = role_edge.where(F.col("child").isNotNull() & F.col("parent").isNotNull())
    return keep_latest(rows.select("child", "parent", "seq"), "child", ["seq"]).select("child", "parent", "seq")


def role_neighbours(edges: DataFrame, roles: Sequence[str] | None = None) -> DataFrame:
    ups = edges.select(F.col("child").alias("role"), F.col("parent").alias("neighbour"), F.lit("parent").alias("relation"))
    downs = edges.select(F.col("parent").alias("role"), F.col("child").alias("neighbour"), F.lit("child").alias("relation"))
    out = ups.unionByName(downs).distinct()
    if roles is not None:
        out = out.where(F.col("role").isin(list(roles)))
    return out


def shortest_role_paths(edges: DataFrame, root: str = ROOT_ROLE) -> DataFrame:
    paths = shortest_paths(undirected(edges), root)
    return paths.select(F.col("node").alias("role"), F.col("depth").cast("int").alias("depth"), "path")


def company_matches(company, terms: Sequence[str]):
    c = F.lower(F.col(company) if isinstance(company, str) else company)
    cond = F.lit(False)
    for t in terms:
        cond = cond | c.contains(t.lower())
    return F.coalesce(cond, F.lit(False))


def select_users(users: DataFrame, terms: Sequence[str] = COMPANY_TERMS) -> DataFrame:
    return users.where(company_matches("company", terms))


def attach_manager_role(selected: DataFrame, users: DataFrame) -> DataFrame:
    managers = users.select(F.col("user_id").alias("_mid"), F.col("role_name").alias("manager_role"))
    return (selected.join(managers, selected["manager_id"] == managers["_mid"], "left")
            .select("user_id", "role_name", "manager_id", "manager_role"))


def manager_distance(with_manager: DataFrame, paths: DataFrame) -> DataFrame:
    p = paths.select(F.col("role").alias("_role"), F.reverse("path").alias("_up"))
    j = with_manager.join(p, with_manager["role_name"] == p["_role"], "left")
    pos = F.when(F.col("manager_role").isNotNull(), F.array_position("_up", F.col("manager_role")))
    levels = F.when(F.col("_up").isNotNull() & (pos > 0), (pos - 1).cast("int"))
    status = (F.when(F.col("_up").isNull(), F.lit(NOT_IN_GRAPH))
              .when(levels.isNotNull(), F.lit(IN_TREE))
              .otherwise(F.lit(NOT_IN_MANAGER_TREE)))
    return j.select("user_id", "role_name", "manager_role", levels.alias("levels"), status.alias("status"))


def role_hierarchy_audit(distances: DataFrame) -> DataFrame:
    return distances.groupBy("status", "levels").agg(F.count("*").alias("users"))


def _distances(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    paths = shortest_role_paths(build_role_edges(t.role_edge))
    users = t.crm_user
    return manager_distance(attach_manager_role(select_users(users), users), paths)


def write_role_audit(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Write the per-user distance table and the counts."""
    base = out_dir.rstrip("/")
    _distances(spark, folder).write.parquet(f"{base}/manager_distance")
    stored = spark.read.parquet(f"{base}/manager_distance")
    role_hierarchy_audit(stored).write.parquet(f"{base}/role_hierarchy_audit")
    return {"distances": f"{base}/manager_distance", "counts": f"{base}/role_hierarchy_audit"}


def build_role_edges_at(spark: SparkSession, folder: str) -> DataFrame:
    return build_role_edges(Tables(spark, folder).role_edge)


def role_neighbours_at(spark: SparkSession, folder: str) -> DataFrame:
    return role_neighbours(build_role_edges(Tables(spark, folder).role_edge))


def shortest_role_paths_at(spark: SparkSession, folder: str) -> DataFrame:
    return shortest_role_paths(build_role_edges(Tables(spark, folder).role_edge))


def select_users_at(spark: SparkSession, folder: str) -> DataFrame:
    return select_users(Tables(spark, folder).crm_user)


def attach_manager_role_at(spark: SparkSession, folder: str) -> DataFrame:
    users = Tables(spark, folder).crm_user
    return attach_manager_role(select_users(users), users)


def manager_distance_at(spark: SparkSession, folder: str) -> DataFrame:
    return _distances(spark, folder)


def role_hierarchy_audit_at(spark: SparkSession, folder: str) -> DataFrame:
    return role_hierarchy_audit(_distances(spark, folder))
