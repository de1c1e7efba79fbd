"""Relational building blocks shared by the domain jobs.

Each helper is a composition of built-in DataFrame operators, so Catalyst
keeps pushing filters and pruning columns through it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _cols(names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def keep_latest(df: DataFrame, keys, order: Sequence) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple.

    A grouped ``max_by`` over the whole row is a partial aggregate, so each
    map task reduces its rows before the shuffle and a hot key costs one row
    per task instead of all of its rows.  Nulls order first, so a non-null
    order value beats a null one.
    """
    keys = _cols(keys)
    rest = [c for c in df.columns if c not in keys]
    order_col = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    packed = F.max_by(F.struct(*rest), order_col).alias("_row") if rest else None
    if packed is None:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def keep_earliest(df: DataFrame, keys, order: Sequence) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple."""
    keys = _cols(keys)
    rest = [c for c in df.columns if c not in keys]
    order_col = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*rest), order_col).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]))


def substring_pairs(values: DataFrame, value_col: str, min_len: int, max_len: int) -> DataFrame:
    """Every distinct (value, substring) with substring lengths in [min_len, max_len].

    Work per value is bounded by its length times the length range.
    """
    v = F.col(value_col)
    subs = F.expr(
        f"flatten(transform(sequence({min_len}, least({max_len}, length(`{value_col}`))), "
        f"l -> transform(sequence(1, length(`{value_col}`) - l + 1), s -> substr(`{value_col}`, s, l))))"
    )
    return (values.select(v.alias(value_col)).where(F.length(v) >= min_len)
            .select(value_col, F.explode(F.array_distinct(subs)).alias("_sub")))


def contains_join(hay: DataFrame, hay_col: str, needles: DataFrame, needle_col: str) -> DataFrame:
    """Pairs of distinct ``hay_col`` values and ``needles`` rows where the
    value contains the needle as a substring.

    A ``contains`` predicate would force a nested-loop join.  Instead every
    value is exploded into its substrings of the needle lengths and joined on
    equality, which is an ordinary hash join.  Only the two bounds of the
    needle lengths reach the driver.
    """
    bounds = needles.agg(F.min(F.length(needle_col)).alias("lo"),
                         F.max(F.length(needle_col)).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        lo, hi = 1, 1  # no needles: the join below is empty
    else:
        lo, hi = max(int(bounds["lo"]), 1), max(int(bounds["hi"]), 1)
    distinct_values = hay.select(hay_col).where(F.col(hay_col).isNotNull()).distinct()
    pairs = substring_pairs(distinct_values, hay_col, lo, hi)
    return pairs.join(needles, pairs["_sub"] == needles[needle_col], "inner").drop("_sub")


def apply_changes(table: DataFrame, changes: DataFrame, key: str, column: str, new_col: str,
                  table_key: str | None = None) -> DataFrame:
    """``table`` with ``column`` replaced by ``changes[new_col]`` where the key matches.

    ``changes`` must have at most one row per key.  Rows and columns are kept
    in place; a left join never adds or loses a row of ``table``.
    ``table_key`` names the table's key column if it isn't ``key``.
    """
    ch = changes.select(F.col(key).alias("_k"), F.col(new_col).alias("_new"), F.lit(True).alias("_hit"))
    joined = table.join(ch, table[table_key or key] == ch["_k"], "left")
    out = [F.when(F.col("_hit"), F.col("_new")).otherwise(table[c]).alias(c) if c == column else table[c]
           for c in table.columns]
    return joined.select(*out)


def new_id(prefix: str, *parts) -> Column:
    """An id derived from the natural key, so reruns give the same id; the whole hash keeps ids apart at any size."""
    key = F.concat_ws("\u0001", *[F.col(p) if isinstance(p, str) else p for p in parts])
    return F.concat(F.lit(prefix), F.upper(F.sha2(key, 256)))


def apply_inserts(table: DataFrame, rows: DataFrame, natural_key: Sequence[str], id_column: str, prefix: str = "") -> DataFrame:
    """``table`` and the ``rows`` whose natural key it doesn't have, once each, with ids made from that key.

    Columns that ``rows`` lacks are null.
    """
    keys = list(natural_key)
    new = rows.dropDuplicates(keys).join(table.select(*keys), keys, "left_anti")
    made = new.withColumn(id_column, new_id(prefix, *[F.col(k).cast("string") for k in keys]))
    return table.unionByName(made.select(*[c for c in table.columns if c in made.columns]), allowMissingColumns=True)


def first_true(*conditions: tuple[Column, str]) -> Column:
    """The label of the first condition that holds, or null."""
    expr = None
    for cond, label in conditions:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
