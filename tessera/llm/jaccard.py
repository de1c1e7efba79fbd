"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Two documents are linked when their shingle sets overlap by at least
``percent`` of their union.  The join finds every link without comparing all
pairs:

1. Equal sets form a class, and only one document of a class goes on.
2. All sets are ordered alike, rare shingles first.  Sets as similar as asked
   share a shingle among the first few of this order (the prefix), and each
   further shingle of prefix guarantees one more shared shingle.  A document
   with common shingles in its prefix would meet many others by chance, so its
   prefix grows, by estimated cost, and its partners must match more often.
3. In every shingle's list, the document whose prefix starts earliest with it
   is its hub (among edited copies: the least edited one).  Each document is
   compared with the hub that it meets most.  This joins large groups of near
   copies in as many comparisons as they have members.
4. The remaining candidates are pairs of documents that no common hub has
   joined.  All of them are compared, so no link between groups is lost.

Rarity comes from a count of all shingles in a fixed number of slots; the
order only affects speed.  Shingles are compared by 64-bit hashes.

Defined results: words are compared with A-Z in lower case.  A document with
fewer words than a shingle has one shingle, the whole sequence; one without
words (or a null text) has none and is linked with nothing, not even another
empty one.  Rows with equal ids count as copies of that id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import read_corpus, stored
from tessera.session import cut_lineage

SLOTS = 1 << 18
FILTER_BITS = 1 << 24
MOST_MATCHES = 2
#: Cost of comparing two sets, in list entries read.
COMPARISON_COST = 20.0
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Likeness:
    """Shingle length in words, and the least overlap in percent of the union."""

    words: int = 5
    percent: int = 80

    def overlap(self, n: Column, m: Column) -> Column:
        """Shared shingles that sets of n and m need at least."""
        return F.ceil(self.percent * (n + m) / F.lit(100 + self.percent))

    def least_overlap(self, n: int) -> int:
        """Shared shingles that a set of n needs with any partner."""
        return -(-self.percent * n // 100)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Distinct shingle hashes of a text, ascending."""
    tokens = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    length = min(words, len(tokens))
    if not length:
        return hashes
    count = len(tokens) - length + 1
    mixed = np.full(count, length, np.uint64)
    for i in range(length):
        mixed = _scrambled(mixed + hashes[i:i + count])
    return np.unique(mixed)


def _slot_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all documents fall in each of ``SLOTS`` slots."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"]]
            found = np.concatenate(sets) % np.uint64(SLOTS) if sets else np.empty(0)
            total += np.bincount(found.astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots, "seen": total[slots]})

    found = docs.select("text").mapInPandas(count, "slot long, seen long").groupBy("slot").agg(F.sum("seen").alias("seen"))
    rows = found.toPandas()  # SLOTS rows at most
    counts = np.zeros(SLOTS, np.int64)
    counts[rows["slot"].to_numpy(np.int64)] = rows["seen"].to_numpy(np.int64)
    return counts


def _prefix(tokens: np.ndarray, counts: np.ndarray, usual: float, like: Likeness) -> tuple[int, np.ndarray]:
    """(matches that a partner needs, the prefix for it), by the least estimated cost."""
    seen = counts[(tokens % np.uint64(SLOTS)).astype(np.int64)]
    order = np.lexsort((tokens, seen))
    base = len(tokens) - like.least_overlap(len(tokens))
    # Entries that a shingle's list will hold: what its slot has beyond the usual load.
    lists = np.cumsum(np.maximum(seen[order[:base + MOST_MATCHES]] - usual, 1.0))
    matches = np.arange(1, len(lists) - base + 1)
    cost = lists[base:] * (1 + COMPARISON_COST / matches ** 2)
    best = int(np.argmin(cost))
    return int(matches[best]), tokens[order[:base + matches[best]]]


def _classes(docs: DataFrame, counts: np.ndarray, like: Likeness) -> DataFrame:
    """One row per document: size and hash of its set, needed matches and prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    usual = float(np.median(counts) + 3 * np.sqrt(np.median(counts)))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                tokens = shingle_set(text, like.words)
                if not len(tokens):
                    rows.append((doc_id, 0, b"", 0, []))
                    continue
                matches, prefix = _prefix(tokens, shared.value, usual, like)
                rows.append((doc_id, len(tokens), xxhash.xxh3_128_digest(tokens.tobytes()), matches,
                             prefix.astype(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "content", "matches", "prefix"])

    return docs.mapInPandas(describe, "doc_id long, n long, content binary, matches int, prefix array<long>")


def _sets_of(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, tokens) of the documents in ``ids``, and of a few others.

    A bitmap of ``FILTER_BITS`` bits, whatever the number of ids, spares the
    other texts the way to Python's sets and through the shuffle; the join
    that follows removes what slips through.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1  # bucket 1 starts with slot 1
    maps = ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, part in maps.collect():
        bits[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(part, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = (batch["bucket"].to_numpy(np.int64) - 1) * 32768 + batch["bit"].to_numpy(np.int64)
            batch = batch[(shared.value[at >> 3] >> (at & 7)) & 1 == 1]
            yield pd.DataFrame({"id": batch["id"], "tokens": [shingle_set(t, words).tobytes() for t in batch["text"]]})

    placed = docs.select(F.col("doc_id").alias("id"), "text", slot.alias("slot")).select(
        "id", "text", F.bitmap_bucket_number("slot").alias("bucket"), F.bitmap_bit_position("slot").alias("bit"))
    return placed.mapInPandas(pick, "id long, tokens binary")


def _linked(pairs: DataFrame, docs: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (a, b) whose whole sets are as similar as asked."""
    pairs = cut_lineage(pairs)
    ids = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
    sets = cut_lineage(_sets_of(docs, ids, like.words))

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(100 * shared >= like.percent * (len(both) - shared))
        return pd.Series(out, dtype=bool)

    # Rows with equal ids may repeat a set; one of them stands for the id.
    joined = (pairs.join(sets.select(F.col("id").alias("a"), F.col("tokens").alias("left")), "a")
              .join(sets.select(F.col("id").alias("b"), F.col("tokens").alias("right")), "b"))
    return cut_lineage(joined.where(alike("left", "right")).select("a", "b"))


def _entries(reps: DataFrame) -> DataFrame:
    """The entries of all shingle lists that hold more than one document, with the list's hub."""
    # One shuffle serves the grouping and the join: both read the same columns of the same exchange.
    entries = reps.select("id", "n", "matches", F.posexplode("prefix").alias("place", "token")).repartition("token")
    # The place comes first, then a hash of the id, so that one hub leads its lists.
    rank = F.shiftleft(F.col("place").cast("long"), 32).bitwiseOR(F.xxhash64("id").bitwiseAND(F.lit(0xFFFFFFFF)))
    hubs = entries.groupBy("token").agg(F.count("*").alias("entries"), F.min_by("id", rank).alias("hub"),
                                        F.min_by("n", rank).alias("hub_n"),
                                        F.max("matches").alias("most")).where("entries > 1 and most > 0")
    return stored(entries.join(hubs.drop("entries", "most"), "token"))


def similar_components(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every row of ``docs``."""
    docs = docs.select("doc_id", "text")
    rows = cut_lineage(_classes(docs, _slot_counts(docs, like.words), like))
    entries = _entries(rows.where("n > 0").groupBy("content").agg(
        F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("matches").alias("matches"),
        F.first("prefix").alias("prefix")))

    fits = (F.col("n") * 100 >= like.percent * F.col("hub_n")) & (F.col("hub_n") * 100 >= like.percent * F.col("n"))
    # Pairs that meet only once are rarely alike; step 4 looks after those that are.
    met = (entries.where((F.col("id") != F.col("hub")) & fits).groupBy("id", "hub")
           .agg(F.count("*").alias("met")).where("met > 1"))
    first = met.groupBy("id").agg(F.max_by("hub", F.struct("met", "hub")).alias("hub"))
    joined = _linked(first.select(F.col("hub").alias("a"), F.col("id").alias("b")), docs, like)

    group = joined.select(F.col("b").alias("id"), F.col("a").alias("of"))
    named = entries.drop("hub", "hub_n").join(group, "id", "left").withColumn("group", F.coalesce("of", "id")).drop("of")
    # A hub belongs to its own group unless another hub has joined it.
    rest = _linked(_candidates(named, like), docs, like)

    links = joined.unionByName(rest)
    found = connected_components(links).withColumnRenamed("node", "id")
    classes = rows.where("n > 0").groupBy("content").agg(F.min("doc_id").alias("id")).join(found, "id", "left").select(
        "content", F.coalesce("component", "id").alias("component"))
    return rows.select("doc_id", "n", "content").join(classes, "content", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def _candidates(entries: DataFrame, like: Likeness) -> DataFrame:
    """Pairs of different groups that share as many prefix shingles as their sizes and prefixes demand.

    In each list one side of a pair lies outside the list's largest group, so
    the members of a large group never meet each other here.
    """
    sizes = entries.groupBy("token", "group").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("token").agg(F.count("*").alias("groups"),
                                         F.max_by("group", F.struct("members", "group")).alias("largest"))
    mixed = stored(entries.join(largest.where("groups > 1").drop("groups"), "token"))
    a, b = mixed.where(F.col("group") != F.col("largest")).alias("a"), mixed.alias("b")
    n, m = F.col("a.n"), F.col("b.n")
    needed = F.least("a.matches", "b.matches")
    shared = like.overlap(n, m)
    pairs = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.group") != F.col("b.group"))
                   & ((F.col("b.group") == F.col("b.largest")) | (F.col("a.id") < F.col("b.id")))
                   & (F.least(n, m) * 100 >= like.percent * F.greatest(n, m))
                   & (F.col("a.place") < n - shared + needed) & (F.col("b.place") < m - shared + needed))
    return (pairs.groupBy(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
            .agg(F.count("*").alias("met"), F.max(needed).alias("needed")).where("met >= needed").select("a", "b"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 85 percent of their four-word shingles, as components."""
    return similar_components(read_corpus(spark, folder, "documents"), Likeness(words=4, percent=85))
