"""Role hierarchy: edges, paths and manager distances."""

from __future__ import annotations

from rowcompare import assert_same_rows

from tessera.plans import hierarchy as H
from tessera.plans import reference_sql


def test_paths_match_recursive_sql(spark, sf01, duck01):
    assert_same_rows(H.shortest_role_paths_at(spark, sf01), duck01, reference_sql("shortest_role_paths"))


def test_audit_counts_add_up(spark, sf01):
    total = sum(r.users for r in H.role_hierarchy_audit_at(spark, sf01).collect())
    assert total == H.select_users_at(spark, sf01).count()


def test_hand_case_distances(spark):
    edges = spark.createDataFrame(
        [(1, "A", "Executive Board"), (2, "B", "A"), (3, "C", "B"), (4, "D", "Executive Board"),
         (5, "X", "Y"), (6, "Y", "X"), (7, None, "A"), (8, "C", "Q"), (9, "C", "B")],
        "seq bigint, child string, parent string")
    e = H.build_role_edges(edges)
    assert {r.child: r.parent for r in e.collect()}["C"] == "B"
    paths = {r.role: (r.depth, list(r.path)) for r in H.shortest_role_paths(e).collect()}
    assert paths["C"] == (3, ["Executive Board", "A", "B", "C"])
    assert "X" not in paths and "Y" not in paths
    users = spark.createDataFrame(
        [("u1", "C", "A"), ("u2", "C", "C"), ("u3", "C", "D"), ("u4", "Z", "A"), ("u5", "C", None)],
        "user_id string, role_name string, manager_role string")
    got = {r.user_id: (r.levels, r.status) for r in H.manager_distance(users, H.shortest_role_paths(e)).collect()}
    assert got == {"u1": (2, "in tree"), "u2": (0, "in tree"), "u3": (None, "not in manager tree"),
                   "u4": (None, "not in graph"), "u5": (None, "not in manager tree")}


def test_neighbours(spark):
    edges = spark.createDataFrame([("B", "A", 1), ("C", "A", 2), ("A", "B", 3), ("D", "D", 4)], "child string, parent string, seq bigint")
    want = {("B", "A", "parent"), ("A", "B", "child"), ("C", "A", "parent"), ("A", "C", "child"), ("A", "B", "parent"), ("B", "A", "child"),
            ("D", "D", "parent"), ("D", "D", "child")}
    found = [tuple(r) for r in H.role_neighbours(edges).collect()]
    assert set(found) == want and len(found) == len(want)
    assert {tuple(r) for r in H.role_neighbours(edges, ["C"]).collect()} == {("C", "A", "parent")}
