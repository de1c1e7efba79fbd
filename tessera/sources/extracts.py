"""Extracts of the CRM and of older systems, loaded into the folder of tables that the jobs read.

CSV extracts have a header and hold text only; values become the table's
declared types, and ones that don't fit become null.  JSON extracts hold one
record per line, in which a looked-up record is nested, as ``Owner`` with its
``Name``; such records are lifted to the top level first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import SCHEMAS, table_path


def read_delimited(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None, encoding: str = "UTF-8") -> DataFrame:
    """CSV files with a header, every column as text.  Quoted cells may hold line breaks."""
    rows = (spark.read.option("header", True).option("encoding", encoding).option("multiLine", True).option("escape", '"')
            .csv(paths if isinstance(paths, str) else list(paths)))
    return rows.select(*[F.col(f"`{c}`") for c in columns]) if columns else rows


def flatten_lookups(df: DataFrame) -> DataFrame:
    """Fields of nested records at the top level.  A name that is taken there is prefixed with the record's."""
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StructType)]
    taken = [c.lower() for c in df.columns if c not in nested]
    lifted = []
    for record in nested:
        for field in df.schema[record].dataType.names:
            name = field if field.lower() not in taken else f"{record}_{field}"
            taken.append(name.lower())
            lifted.append(F.col(f"`{record}`.`{field}`").alias(name))
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in nested], *lifted)


def as_table(extract: DataFrame, name: str) -> DataFrame:
    """The extract with the declared columns and types of a table; columns that it lacks are null."""
    present = {c.lower(): c for c in extract.columns}
    return extract.select(*[
        (F.col(f"`{present[f.name]}`").try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in SCHEMAS[name].fields])


def load_extract(spark: SparkSession, paths: str | Sequence[str], name: str, folder: str, encoding: str = "UTF-8") -> str:
    """Writes CSV or JSON (``.json``) extracts as the table ``name`` of a folder, which must not have it yet."""
    first = paths if isinstance(paths, str) else paths[0]
    rows = flatten_lookups(spark.read.json(paths)) if first.endswith(".json") else read_delimited(spark, paths, encoding=encoding)
    as_table(rows, name).write.parquet(table_path(folder, name))
    return table_path(folder, name)
