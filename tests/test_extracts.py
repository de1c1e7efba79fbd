"""Loading CSV and JSON extracts as tables.  All records are made up."""

from __future__ import annotations

from tessera.sources.extracts import flatten_lookups, load_extract, read_delimited
from tessera.sources.tables import SCHEMAS, read_table


def test_csv_extracts_become_a_table(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('src_id,Account_Name,annual_revenue,note\n7,"Café ""Zum\nBären"", Bonn",12.5,x\n'.encode("latin-1"))
    (tmp_path / "b.csv").write_bytes(b"src_id,Account_Name,annual_revenue,note\nseven,Plain,,y\n")
    paths = [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]
    load_extract(spark, paths, "legacy_account", str(tmp_path / "tables"), encoding="ISO-8859-1")
    table = read_table(spark, str(tmp_path / "tables"), "legacy_account")
    assert table.schema.names == SCHEMAS["legacy_account"].names
    assert {(r.src_id, r.account_name, r.annual_revenue, r.city) for r in table.collect()} == {
        (7, 'Café "Zum\nBären", Bonn', 12.5, None), (None, "Plain", None, None)}
    assert read_delimited(spark, paths, ["note"]).columns == ["note"]


def test_nested_records_are_lifted(spark, tmp_path):
    (tmp_path / "users.json").write_text('{"user_id": "U1", "manager": {"manager_id": "U2", "user_id": "U2"}, "is_active": "true"}\n')
    lifted = flatten_lookups(spark.read.json(str(tmp_path / "users.json"))).first().asDict()
    assert lifted == {"user_id": "U1", "is_active": "true", "manager_id": "U2", "manager_user_id": "U2"}
    load_extract(spark, str(tmp_path / "users.json"), "crm_user", str(tmp_path / "tables"))
    user = read_table(spark, str(tmp_path / "tables"), "crm_user").first()
    assert (user.user_id, user.manager_id, user.is_active, user.title) == ("U1", "U2", True, None)
