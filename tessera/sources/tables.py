"""Declared schemas of the input tables and a loader that enforces them.

Every table is read by name from a folder of Parquet files
(``<folder>/<name>.parquet``).  The loader selects the declared columns in
their declared order, so a scan only ever reads what the schema names and
projections above it prune further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "territory": _schema(
        ("territory_id", S), ("name", S), ("district", S), ("object_scope", S), ("business_unit", S),
        ("owner_id", S), ("area", S), ("area_code", S), ("channel", S), ("country", S),
        ("local_market", S), ("local_market_code", S), ("global_region", S), ("modified_at", TS)),
    "postal_map": _schema(
        ("mapping_id", S), ("postal_code", S), ("territory_id", S), ("business_unit", S), ("modified_at", TS)),
    "skill_map": _schema(
        ("mapping_id", S), ("territory_id", S), ("skill_id", S), ("skill_code", I), ("skill_name", S),
        ("owner_id", S), ("object_scope", S), ("status", S), ("modified_at", TS)),
    "acct_location": _schema(
        ("location_id", S), ("name", S), ("postal_code", S), ("owner_id", S), ("vertical", S),
        ("sub_vertical", S), ("account_id", S), ("modified_at", TS)),
    "erp_link": _schema(
        ("link_id", S), ("location_id", S), ("account_id", S), ("erp_account_id", S), ("postal_code", S),
        ("business_type", S), ("national_number", S), ("erp_system", S), ("created_at", TS)),
    "account_team": _schema(
        ("member_id", S), ("account_id", S), ("user_id", S), ("team_role", S), ("added_at", TS)),
    "crm_user": _schema(
        ("user_id", S), ("full_name", S), ("title", S), ("role_name", S), ("manager_id", S),
        ("is_active", B), ("company", S)),
    "role_edge": _schema(("seq", L), ("child", S), ("parent", S)),
    "inbox_line": _schema(
        ("folder", S), ("file_name", S), ("line_no", I), ("line", S), ("arrived_at", TS)),
    "legacy_account": _schema(
        ("src_id", L), ("account_name", S), ("status_code", S), ("industry", S), ("rating", S), ("phone", S),
        ("street", S), ("city", S), ("postal_code", S), ("annual_revenue", D), ("employee_count", L),
        ("fax", S), ("description", S), ("created_date", TS)),
    "migrated_account": _schema(
        ("acct_id", S), ("legacy_id", S), ("account_name", S), ("account_status", S), ("industry", S),
        ("rating", S), ("phone_number", S), ("billing_street", S), ("billing_city", S),
        ("billing_postal_code", S), ("annual_revenue", D), ("employees", D), ("description", S),
        ("owner_id", S), ("loaded_at", TS)),
    "field_mapping": _schema(
        ("src_object", S), ("src_field", S), ("src_data_type", S), ("src_field_type", S), ("in_layout", S),
        ("action", S), ("tgt_object", S), ("tgt_field", S), ("tgt_data_type", S), ("tgt_field_type", S),
        ("picklist", T.ArrayType(_schema(("old_value", S), ("new_value", S))))),
    "events": _schema(
        ("event_id", L), ("ts", T.TimestampNTZType()), ("user_id", L), ("event_type", S), ("value", D),
        ("props", S)),
    "part": _schema(
        ("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I), ("p_retailprice", D)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``: its declared columns, in order, then all others it holds.

    Unknown tables are read as stored.  Columns missing from a file come back
    as nulls of the declared type, so jobs never depend on physical layout.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    present = {c.lower(): c for c in df.columns}
    from pyspark.sql import functions as F
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    declared = {field.name.lower() for field in schema.fields}
    return df.select(*cols, *[F.col(f"`{c}`") for c in df.columns if c.lower() not in declared])


class Tables:
    """Lazy, cached-by-name access to the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        return self[name]
