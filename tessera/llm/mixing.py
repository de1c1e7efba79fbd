"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mixture should repeat it.
Among all rates that give each source its target of words, the balanced ones
stay closest (in relative entropy, per word) to the documents' prior rates.
The convex dual has one multiplier per source, and the optimal rate is the
prior rate times exp(multiplier), limited to ``MOST_COPIES``.  Spark sums each
source's words and slopes for the current multipliers; a Newton step corrects
them until every source meets its target.

Rates become whole copies in small groups of a source's documents, largest
first: each document is repeated as often as brings the group's words closest
to its share so far.  The small documents at the end even out the large ones.

Defined results: a null or empty text has size 0 and is never taken.  Rows
with equal ids are separate documents.  Without words, all targets are 0.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_corpus, words_of
from tessera.session import cut_lineage

MOST_COPIES = 2
#: Relative weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mixture as a share of all words.
VOLUME = 1.5
GROUP_DOCUMENTS = 2000


def share_out(sizes: np.ndarray, weights: np.ndarray, total: float, limit: float = MOST_COPIES) -> np.ndarray:
    """Targets by weight that sum to ``total``; none is above ``limit`` times its size, the excess goes to the others."""
    targets = np.zeros(len(sizes))
    open_ = sizes > 0
    while open_.any():
        left = total - targets[~open_].sum()
        share = np.where(open_, left * weights / weights[open_].sum(), 0)
        above = open_ & (share >= limit * sizes)
        if not above.any():
            return np.where(open_, share, targets)
        targets[above] = limit * sizes[above]
        open_ &= ~above
    return targets


def balance(cells: DataFrame, targets: dict[str | None, float], limit: float = MOST_COPIES,
            tolerance: float = 1e-9, most_steps: int = 60) -> dict[str | None, float]:
    """The multiplier of every source.  ``cells`` has source, prior and words (summed over equal priors)."""
    spark = cells.sparkSession
    solved = {s: 0.0 for s, t in targets.items() if t > 0}
    for _ in range(most_steps):
        if not solved:
            break
        now = spark.createDataFrame(list(solved.items()), "source string, multiplier double")
        rate = F.col("prior") * F.exp("multiplier")
        sums = (cells.join(now, cells["source"].eqNullSafe(now["source"])).groupBy(now["source"])
                .agg(F.sum(F.col("words") * F.least(rate, F.lit(float(limit)))).alias("taken"),
                     F.sum(F.when(rate < limit, F.col("words") * rate).otherwise(0.0)).alias("slope")).collect())
        met = True
        for source, taken, slope in sums:
            if abs(targets[source] - taken) > tolerance * targets[source]:
                met = False
                # In logarithms the condition is concave, so Newton's steps approach it from below and never swing.
                # Where every document is at the limit there is no slope, and the step goes back.
                solved[source] += math.log(targets[source] / taken) * taken / slope if slope else -1.0
        if met:
            break
    return solved


def _whole_copies(sizes: np.ndarray, rates: np.ndarray, limit: int) -> np.ndarray:
    copies = np.zeros(len(sizes), np.int64)
    due = 0.0
    for i in np.argsort(-sizes, kind="stable").tolist():
        if sizes[i] > 0:
            due += sizes[i] * rates[i]
            copies[i] = min(limit, max(0, int(due / sizes[i] + 0.5)))
            due -= copies[i] * sizes[i]
    return copies


def mix(docs: DataFrame, text: str = "text", source: str = "source", prior: Column | None = None) -> DataFrame:
    """doc_id, source, size, source_size, target and copies of every document.

    The multipliers and targets on the driver are one number per source.
    """
    spark = docs.sparkSession
    sizes = cut_lineage(docs.select(
        "doc_id", F.col(source).alias("source"), F.size(words_of(F.col(text))).cast("long").alias("size"),
        (F.lit(1.0) if prior is None else prior).cast("double").alias("prior")))
    cells = cut_lineage(sizes.groupBy("source", "prior").agg(F.sum("size").alias("words"), F.count("*").alias("docs")))
    totals = cells.groupBy("source").agg(F.sum("words"), F.sum("docs")).collect()
    # Python compares strings by code point.
    totals.sort(key=lambda r: (r[0] is None, r[0] or ""))
    words = np.array([r[1] for r in totals], dtype=float)
    weights = np.array([WEIGHTS[i % len(WEIGHTS)] for i in range(len(totals))], dtype=float)
    targets = share_out(words, weights, VOLUME * words.sum())
    tilt = balance(cells, {r[0]: float(t) for r, t in zip(totals, targets, strict=True)})
    plan = spark.createDataFrame(
        [(r[0], int(r[1]), float(t), float(tilt.get(r[0], 0.0)), max(1, r[2] // GROUP_DOCUMENTS))
         for r, t in zip(totals, targets, strict=True)],
        "source string, source_size long, target double, multiplier double, parts long")
    joined = sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    part = F.pmod(F.xxhash64("doc_id", "size"), F.col("parts"))

    def copies(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        rates = np.minimum(group["prior"] * np.exp(group["multiplier"]), MOST_COPIES)
        group["copies"] = _whole_copies(group["size"].to_numpy(), rates.to_numpy(), MOST_COPIES)
        return group[["doc_id", "source", "size", "source_size", "target", "copies"]]

    return joined.withColumn("part", part).groupBy("source", "part").applyInPandas(
        copies, "doc_id long, source string, size long, source_size long, target double, copies long")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the balanced mixture takes."""
    mixed = mix(read_corpus(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")
