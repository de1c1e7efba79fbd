"""Migration reconciliation.

A mapping sheet says which legacy field became which CRM field and how
picklist values were recoded.  The job compares the two extracts field by
field: recode the legacy values, join each legacy record to the CRM records
loaded from it, and emit one row per differing cell.

Only the mapping sheet (one row per field) and its recode rules reach the
driver, to build the column list of the plan.  The record comparison is one
join of two pruned scans followed by a generator that emits every differing
cell in a single pass over the joined rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import Tables, table_path

DEFAULT_OBJECT = "Account"
DEFAULT_CUTOFF = datetime(2025, 6, 1, tzinfo=timezone.utc)
KEY_PAIR = ("src_id", "legacy_id")
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def mapping_scope(field_mapping: DataFrame, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """Kept fields of the target object that name a target field, one row per pair."""
    rows = (field_mapping
            .where((F.upper(F.trim("tgt_object")) == object_name.upper())
                   & (F.upper(F.trim("action")) == "KEEP")
                   & (F.trim("tgt_field") != ""))
            .select("src_object", F.trim("src_field").alias("src_field"), F.trim("tgt_field").alias("tgt_field"),
                    "src_data_type", "tgt_data_type", "in_layout",
                    F.coalesce(F.size("picklist"), F.lit(0)).cast("int").alias("n_recodes")))
    rows = rows.withColumn("n_recodes", F.greatest(F.col("n_recodes"), F.lit(0)))
    return (rows.groupBy("src_field", "tgt_field")
            .agg(F.min(F.struct("src_object", "src_data_type", "tgt_data_type", "in_layout", "n_recodes")).alias("r"))
            .select("r.src_object", "src_field", "tgt_field", "r.src_data_type", "r.tgt_data_type",
                    "r.in_layout", "r.n_recodes"))


@dataclass(frozen=True)
class FieldPair:
    src_field: str
    tgt_field: str
    src_col: str | None
    tgt_col: str | None
    src_type: T.DataType | None
    tgt_type: T.DataType | None

    @property
    def numeric(self) -> bool:
        return isinstance(self.src_type, NUMERIC) and isinstance(self.tgt_type, NUMERIC)

    @property
    def is_key(self) -> bool:
        return (self.src_field.lower(), self.tgt_field.lower()) == KEY_PAIR


def field_pairs(field_mapping: DataFrame, source: DataFrame, target: DataFrame,
                object_name: str = DEFAULT_OBJECT) -> list[FieldPair]:
    """In-scope pairs in sheet order, resolved against both extracts' schemas.

    The sheet has one row per field, so collecting it is bounded by the
    number of columns, not by the data."""
    indexed = field_mapping.withColumn("_order", F.monotonically_increasing_id())
    scope = (indexed
             .where((F.upper(F.trim("tgt_object")) == object_name.upper())
                    & (F.upper(F.trim("action")) == "KEEP") & (F.trim("tgt_field") != ""))
             .select(F.trim("src_field").alias("s"), F.trim("tgt_field").alias("t"), "_order"))
    src_cols = {f.name.lower(): f for f in source.schema.fields}
    tgt_cols = {f.name.lower(): f for f in target.schema.fields}
    seen, pairs = set(), []
    for r in scope.orderBy("_order").collect():
        if (r.s, r.t) in seen:
            continue
        seen.add((r.s, r.t))
        sf, tf = src_cols.get(r.s.lower()), tgt_cols.get(r.t.lower())
        pairs.append(FieldPair(r.s, r.t, sf.name if sf else None, tf.name if tf else None,
                               sf.dataType if sf else None, tf.dataType if tf else None))
    return pairs


def _resolved(field_mapping: DataFrame, source: DataFrame, target: DataFrame, object_name: str) -> DataFrame:
    """In-scope pairs with the column that either extract has for them, from the extracts' own schemas."""
    def columns(extract: DataFrame, side: str) -> DataFrame:
        rows = [(f.name.lower(), f.dataType.simpleString().upper(), isinstance(f.dataType, NUMERIC)) for f in extract.schema.fields]
        return extract.sparkSession.createDataFrame(rows, f"{side}_name string, {side}_type string, {side}_numeric boolean")

    scope = field_mapping.where((F.upper(F.trim("tgt_object")) == object_name.upper()) & (F.upper(F.trim("action")) == "KEEP")
                                & (F.trim("tgt_field") != ""))
    pairs = scope.select(F.trim("src_field").alias("src_field"), F.trim("tgt_field").alias("tgt_field")).distinct()
    return (pairs.join(columns(source, "src"), F.lower("src_field") == F.col("src_name"), "left")
            .join(columns(target, "tgt"), F.lower("tgt_field") == F.col("tgt_name"), "left"))


def missing_fields(field_mapping: DataFrame, source: DataFrame, target: DataFrame,
                   object_name: str = DEFAULT_OBJECT) -> DataFrame:
    side = (F.when(F.col("src_name").isNull() & F.col("tgt_name").isNull(), "both")
            .when(F.col("src_name").isNull(), "source").when(F.col("tgt_name").isNull(), "target"))
    return (_resolved(field_mapping, source, target, object_name)
            .select("src_field", "tgt_field", side.alias("missing_in")).where("missing_in is not null"))


def comparable_pairs(field_mapping: DataFrame, source: DataFrame, target: DataFrame,
                     object_name: str = DEFAULT_OBJECT) -> DataFrame:
    key = (F.lower("src_field") == KEY_PAIR[0]) & (F.lower("tgt_field") == KEY_PAIR[1])
    return (_resolved(field_mapping, source, target, object_name).where("src_name is not null and tgt_name is not null")
            .select("src_field", "tgt_field", "src_type", "tgt_type", (F.col("src_numeric") & F.col("tgt_numeric")).alias("numeric"),
                    key.alias("is_key")))


def picklist_rules(field_mapping: DataFrame, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """(src_field, old_value, tgt_field, new_value); the last listed duplicate wins."""
    scope = (field_mapping
             .where((F.upper(F.trim("tgt_object")) == object_name.upper())
                    & (F.upper(F.trim("action")) == "KEEP") & (F.trim("tgt_field") != ""))
             .select(F.trim("src_field").alias("src_field"), F.trim("tgt_field").alias("tgt_field"),
                     F.posexplode("picklist").alias("pos", "rule")))
    w = Window.partitionBy("src_field", "old_value").orderBy(F.col("pos").desc(), F.col("tgt_field").desc())
    return (scope.select("src_field", "tgt_field", "pos", F.col("rule.old_value").alias("old_value"),
                         F.col("rule.new_value").alias("new_value"))
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("src_field", "old_value", "tgt_field", "new_value"))


def recode_expr(column: Column, dtype: T.DataType, rules: list[tuple[str | None, str | None]]) -> Column:
    """Exact-text recoding of one column; unmatched values pass through.

    Rules don't chain: each value is looked up once in the original rules."""
    text = column if isinstance(dtype, T.StringType) else column.cast("string")
    keyed = [(o, n) for o, n in rules if o is not None]
    null_rule = [n for o, n in rules if o is None]
    out = column
    if keyed:
        m = F.create_map(*[x for o, n in keyed for x in (F.lit(o), F.lit(n))])
        hit = F.map_contains_key(m, text)
        new = m[text] if isinstance(dtype, T.StringType) else m[text].cast(dtype)
        out = F.when(text.isNotNull() & F.coalesce(hit, F.lit(False)), new).otherwise(column)
    if null_rule:
        nv = F.lit(null_rule[-1])
        out = F.when(column.isNull(), nv if isinstance(dtype, T.StringType) else nv.cast(dtype)).otherwise(out)
    return out


def recode_values(field_mapping: DataFrame, source: DataFrame, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """Source records with every ruled field recoded; missing fields are skipped."""
    rules: dict[str, list] = {}
    for r in picklist_rules(field_mapping, object_name).collect():
        rules.setdefault(r.src_field.lower(), []).append((r.old_value, r.new_value))
    cols = []
    for f in source.schema.fields:
        rs = rules.get(f.name.lower())
        cols.append(recode_expr(F.col(f.name), f.dataType, rs).alias(f.name) if rs else F.col(f.name))
    return source.select(*cols)


def loaded_since(target: DataFrame, cutoff: datetime = DEFAULT_CUTOFF, column: str = "loaded_at") -> DataFrame:
    return target.where(F.col(column) > F.lit(cutoff))


def compare_side_by_side(field_mapping: DataFrame, source: DataFrame, target: DataFrame,
                         cutoff: datetime = DEFAULT_CUTOFF, object_name: str = DEFAULT_OBJECT,
                         pairs: list[FieldPair] | None = None) -> DataFrame:
    """Matched records with each comparable pair's two values side by side."""
    pairs = pairs if pairs is not None else field_pairs(field_mapping, source, target, object_name)
    usable = [p for p in pairs if p.src_col is not None and p.tgt_col is not None and not p.is_key]
    src = recode_values(field_mapping, source, object_name)
    src = src.select("src_id", *{p.src_col: None for p in usable}.keys()).distinct()
    tgt = loaded_since(target, cutoff).select("acct_id", "legacy_id", *{p.tgt_col: None for p in usable}.keys())
    s, t = src.alias("s"), tgt.alias("t")
    joined = s.join(t, F.col("t.legacy_id") == F.col("s.src_id").cast("string"), "inner")
    cols = [F.col("s.src_id").alias("src_id"), F.col("t.acct_id").alias("acct_id")]
    for p in usable:
        cols += [F.col(f"s.`{p.src_col}`").alias(f"src_{p.src_field}"),
                 F.col(f"t.`{p.tgt_col}`").alias(f"tgt_{p.tgt_field}")]
    return joined.select(*cols)


def differs(p: FieldPair, s: Column, t: Column) -> Column:
    if p.numeric:
        return ~s.cast("double").eqNullSafe(t.cast("double"))
    return F.coalesce(s.cast("string"), F.lit("")) != F.coalesce(t.cast("string"), F.lit(""))


def field_mismatches(side_by_side: DataFrame, pairs: list[FieldPair]) -> DataFrame:
    """One row per differing cell, from one generator over the joined rows."""
    usable = [p for p in pairs if p.src_col is not None and p.tgt_col is not None and not p.is_key]
    if not usable:
        return side_by_side.sparkSession.createDataFrame(
            [], "src_id bigint, acct_id string, src_field string, tgt_field string, src_value string, tgt_value string")
    cells = []
    for p in usable:
        s, t = F.col(f"`src_{p.src_field}`"), F.col(f"`tgt_{p.tgt_field}`")
        cells.append(F.struct(F.lit(p.src_field).alias("src_field"), F.lit(p.tgt_field).alias("tgt_field"),
                              s.cast("string").alias("src_value"), t.cast("string").alias("tgt_value"),
                              differs(p, s, t).alias("differs")))
    exploded = side_by_side.select("src_id", "acct_id",
                                   F.inline(F.filter(F.array(*cells), lambda c: c["differs"])))
    return exploded.select("src_id", "acct_id", "src_field", "tgt_field", "src_value", "tgt_value")


def mismatch_summary(mismatches: DataFrame, k: int = 10) -> DataFrame:
    counts = mismatches.groupBy("src_field", "tgt_field").agg(F.count("*").alias("mismatches"))
    top = counts.orderBy(F.col("mismatches").desc(), "src_field", "tgt_field").limit(k)
    # ``top`` holds at most k rows, so ranking it in one partition is cheap.
    w = Window.orderBy(F.col("mismatches").desc(), "src_field", "tgt_field")
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def pair_counts(side_by_side: DataFrame, pairs: list[FieldPair]) -> DataFrame:
    """Compared and differing cells per pair, from one generator over the joined
    rows whose output is partially aggregated before any shuffle."""
    usable = [p for p in pairs if p.src_col is not None and p.tgt_col is not None and not p.is_key]
    cells = [F.struct(F.lit(p.src_field).alias("src_field"), F.lit(p.tgt_field).alias("tgt_field"),
                      differs(p, F.col(f"`src_{p.src_field}`"), F.col(f"`tgt_{p.tgt_field}`")).cast("long")
                      .alias("differs"))
             for p in usable]
    if not cells:
        return side_by_side.sparkSession.createDataFrame(
            [], "src_field string, tgt_field string, compared bigint, mismatches bigint")
    return (side_by_side.select(F.inline(F.array(*cells)))
            .groupBy("src_field", "tgt_field")
            .agg(F.count("*").alias("compared"), F.sum("differs").alias("mismatches")))


def migration_reconciliation(field_mapping: DataFrame, source: DataFrame, target: DataFrame,
                             cutoff: datetime = DEFAULT_CUTOFF, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """Per non-key comparable pair: compared rows and mismatches."""
    pairs = field_pairs(field_mapping, source, target, object_name)
    usable = [p for p in pairs if p.src_col is not None and p.tgt_col is not None and not p.is_key]
    sbs = compare_side_by_side(field_mapping, source, target, cutoff, object_name, pairs)
    spark = source.sparkSession
    pair_df = spark.createDataFrame([(p.src_field, p.tgt_field) for p in usable], "src_field string, tgt_field string")
    counts = pair_counts(sbs, pairs)
    return (pair_df.join(counts, ["src_field", "tgt_field"], "left")
            .select("src_field", "tgt_field",
                    F.coalesce("compared", F.lit(0)).cast("long").alias("compared"),
                    F.coalesce("mismatches", F.lit(0)).cast("long").alias("mismatches")))


def write_reconciliation(spark: SparkSession, folder: str, out_dir: str, k: int = 10) -> dict[str, str]:
    """Write the missing-field report, the mismatch rows and the top-k summary."""
    t = Tables(spark, folder)
    fm, src, tgt = t.field_mapping, t.legacy_account, t.migrated_account
    pairs = field_pairs(fm, src, tgt)
    base = out_dir.rstrip("/")
    missing_fields(*_stored(spark, folder)).write.parquet(f"{base}/missing_fields")
    mism = field_mismatches(compare_side_by_side(fm, src, tgt, pairs=pairs), pairs)
    mism.write.parquet(f"{base}/field_mismatches")
    stored = spark.read.parquet(f"{base}/field_mismatches")
    mismatch_summary(stored, k).write.parquet(f"{base}/mismatch_summary")
    return {"missing_fields": f"{base}/missing_fields", "field_mismatches": f"{base}/field_mismatches",
            "mismatch_summary": f"{base}/mismatch_summary"}


# Table-level entry points

def _tables(spark, folder):
    t = Tables(spark, folder)
    return t.field_mapping, t.legacy_account, t.migrated_account


def mapping_scope_at(spark: SparkSession, folder: str) -> DataFrame:
    return mapping_scope(Tables(spark, folder).field_mapping)


def _stored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mapping sheet and both extracts with exactly the columns that their files have."""
    return (Tables(spark, folder).field_mapping,
            *(spark.read.parquet(table_path(folder, name)) for name in ("legacy_account", "migrated_account")))


def missing_fields_at(spark: SparkSession, folder: str) -> DataFrame:
    return missing_fields(*_stored(spark, folder))


def comparable_pairs_at(spark: SparkSession, folder: str) -> DataFrame:
    return comparable_pairs(*_stored(spark, folder))


def picklist_rules_at(spark: SparkSession, folder: str) -> DataFrame:
    return picklist_rules(Tables(spark, folder).field_mapping)


def recode_values_at(spark: SparkSession, folder: str) -> DataFrame:
    fm, src, _ = _tables(spark, folder)
    return recode_values(fm, src)


def loaded_since_at(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_since(Tables(spark, folder).migrated_account)


def compare_side_by_side_at(spark: SparkSession, folder: str) -> DataFrame:
    fm, src, tgt = _tables(spark, folder)
    return compare_side_by_side(fm, src, tgt)


def field_mismatches_at(spark: SparkSession, folder: str) -> DataFrame:
    fm, src, tgt = _tables(spark, folder)
    pairs = field_pairs(fm, src, tgt)
    return field_mismatches(compare_side_by_side(fm, src, tgt, pairs=pairs), pairs)


def mismatch_summary_at(spark: SparkSession, folder: str) -> DataFrame:
    return mismatch_summary(field_mismatches_at(spark, folder))


def migration_reconciliation_at(spark: SparkSession, folder: str) -> DataFrame:
    fm, src, tgt = _tables(spark, folder)
    return migration_reconciliation(fm, src, tgt)
