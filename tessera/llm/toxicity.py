"""Toxicity by the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all words of the
examples.  A word's weight is multiplied by the information that it gives about
the label, so what a text is about counts little beside the words that toxic
texts share.  An inverted index keeps each word's examples in blocks with the
block's greatest weight, so a search skips every block that cannot hold a nearer
example than those found; its result is exact.  The nearest examples vote on the label, weighted by their cosine, and a few votes
at the overall rate keep scores from few neighbours moderate.  Their ids and
cosines come with the score.

At most ``MOST_EXAMPLES`` labelled documents are learnt from, chosen by a hash
of their id.  The word frequencies behind the weights cover all documents.

Defined results: a text without a word that tells anything about the label
(also a null or empty one) gets the toxic share of such examples, and no
nearest ones.  Examples with equal vectors are one entry of ``nearest``, under
their smallest id, and vote as often as they occur.  Without examples every
score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_corpus, stored, words_of

MOST_EXAMPLES = 3_000
NEIGHBOURS = 25
BLOCK = 64
#: Blocks that a search looks through first, to learn which of the others may hold nearer examples.
FIRST_BLOCKS = 8
PRIOR_VOTES = 0.5
THRESHOLD = 0.3
WORD = re.compile(r"[^\W\d_]+")


def word_information(examples: DataFrame) -> DataFrame:
    """(word, information) of every word of ``examples`` (text, toxic) that tells something about the label, in nats.

    A word counts once per text.  Texts with the same least shingle hash, which
    near copies mostly share, count once together, else any word of a much-copied
    text would seem telling.
    """
    examples = examples.withColumn("words", words_of(F.col("text")))
    least = F.array_min(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))))
    examples = stored(examples.groupBy(least.alias("least")).agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")))
    n, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    seen = examples.select("toxic", word).where("word != ''").groupBy("word").agg(F.count("*").alias("seen"), F.sum("toxic").alias("bad"))

    def part(both: Column, with_word: Column, with_label: int) -> Column:
        return F.when(both > 0, both / n * F.log(both * n / (with_word * with_label))).otherwise(0.0)

    used, bad = F.col("seen"), F.col("bad")
    information = (part(bad, used, toxic) + part(used - bad, used, n - toxic)
                   + part(toxic - bad, n - used, toxic) + part(n - toxic - used + bad, n - used, n - toxic))
    # Counts overstate information by 1 / 2n on average, even for words that have nothing to do with the label.
    return seen.select("word", (information - 1 / (2 * max(n, 1))).alias("information")).where("information > 1e-12")


def count_terms(text: str | None, place: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the text's known words, ascending, and how often each occurs."""
    found = {place[w]: n for w, n in Counter(WORD.findall((text or "").lower())).items() if w in place}
    terms = np.fromiter(found, np.int64, len(found))
    order = np.argsort(terms)
    return terms[order], np.fromiter(found.values(), np.int64, len(found))[order]


def document_frequencies(docs: DataFrame, words: Broadcast) -> np.ndarray:
    """How many of ``docs`` have each word."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(len(words.value), np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[count_terms(text, words.value)[0]] += 1
        terms = np.flatnonzero(seen)
        yield pd.DataFrame({"term": terms, "seen": seen[terms]})

    counted = docs.select("text").mapInPandas(count, "term long, seen long").groupBy("term").agg(F.sum("seen").alias("seen")).toArrow()
    frequencies = np.zeros(len(words.value), np.int64)
    frequencies[counted["term"].to_numpy()] = counted["seen"].to_numpy()
    return frequencies


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start to before its end, one span after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


@dataclass
class Index:
    """Block-max inverted index over the distinct vectors of the examples.

    Entry ``e`` is one word in one block: the block's number, the word's greatest
    weight there, and where its postings (vector and weight) start.
    """

    importance: np.ndarray
    ids: np.ndarray
    examples: np.ndarray
    toxic: np.ndarray
    entry_at: np.ndarray
    block: np.ndarray
    greatest: np.ndarray
    posting_at: np.ndarray
    vector: np.ndarray
    weight: np.ndarray
    plain_score: float
    base_rate: float

    @classmethod
    def build(cls, rows: list[tuple[int, np.ndarray, np.ndarray, int, int]], importance: np.ndarray) -> Index:
        """``rows``: id, terms, counts, examples and toxic examples of every distinct vector."""
        every, bad = sum(r[3] for r in rows), sum(r[4] for r in rows)
        base = bad / every if every else 0.0
        plain = [r for r in rows if not len(r[1])]
        n_plain = sum(r[3] for r in plain)
        weighed = [(r, weigh(r[1], r[2], importance)) for r in rows if len(r[1])]
        # Vectors with the same strongest words lie together, so that few blocks hold the nearest ones.
        weighed.sort(key=lambda x: (*x[0][1][np.argsort(-x[1], kind="stable")[:3]].tolist(), x[0][0]))
        sizes = [len(w) for _, w in weighed]
        vector = np.repeat(np.arange(len(weighed)), sizes)
        term = np.concatenate([np.empty(0, np.int64), *(r[1] for r, _ in weighed)])
        weight = np.concatenate([np.empty(0), *(w for _, w in weighed)])
        order = np.lexsort((vector, term))
        vector, term, weight = vector[order], term[order], weight[order]
        block = vector // BLOCK
        first = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))
        return cls(importance, np.array([r[0] for r, _ in weighed], np.int64), np.array([r[3] for r, _ in weighed], float),
                   np.array([r[4] for r, _ in weighed], float), np.searchsorted(term[first], np.arange(len(importance) + 1)),
                   block[first], np.maximum.reduceat(weight, first) if len(first) else weight, np.append(first, len(term)),
                   vector, weight, sum(r[4] for r in plain) / n_plain if n_plain else base, base)

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Vectors (and cosines) at least as near as the k-th nearest example, nearest first."""
        starts, ends = self.entry_at[terms], self.entry_at[terms + 1]
        entries = _spans(starts, ends)
        query = np.repeat(weigh(terms, counts, self.importance), ends - starts)
        blocks = self.block[entries]
        bound = np.bincount(blocks, query * self.greatest[entries], -(-len(self.ids) // BLOCK)) + 1e-12
        order = np.argsort(-bound, kind="stable")
        cosines, kth, step = np.zeros(len(self.ids)), 0.0, FIRST_BLOCKS
        while len(order := order[bound[order] >= kth]):
            chosen = np.zeros(len(bound), bool)
            chosen[order[:step]] = True
            order, step = order[step:], len(order)
            here = chosen[blocks]
            starts, ends = self.posting_at[entries[here]], self.posting_at[entries[here] + 1]
            postings = _spans(starts, ends)
            cosines += np.bincount(self.vector[postings], self.weight[postings] * np.repeat(query[here], ends - starts), len(self.ids))
            kth = self._kth(cosines, k)
        found = np.flatnonzero(cosines >= max(kth - 1e-12, 1e-300))
        found = found[np.lexsort((found, -cosines[found]))]
        return found, cosines[found]

    def _kth(self, cosines: np.ndarray, k: int) -> float:
        """The k-th greatest cosine of an example; 0 where there are fewer."""
        best = np.argpartition(-cosines, k - 1)[:k] if len(cosines) > k else np.arange(len(cosines))
        best = best[np.argsort(-cosines[best])]
        enough = int(np.searchsorted(np.cumsum(self.examples[best]), k))
        return float(cosines[best[enough]]) if enough < len(best) else 0.0

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The score, and the ids and cosines of the examples behind it."""
        if not len(terms):
            return self.plain_score, self.ids[:0], np.empty(0)
        found, cosines = self.nearest(terms, counts, NEIGHBOURS)
        votes, bad = cosines @ self.examples[found], cosines @ self.toxic[found]
        return float((bad + PRIOR_VOTES * self.base_rate) / (votes + PRIOR_VOTES)), self.ids[found], cosines


def weigh(terms: np.ndarray, counts: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """The text's vector, of length 1."""
    raw = (1 + np.log(counts)) * importance[terms]
    return raw / np.linalg.norm(raw)


def learn_index(docs: DataFrame, labels: DataFrame) -> tuple[Broadcast, Index]:
    """The words (with their numbers) and the index of the examples among ``docs``."""
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = MOST_EXAMPLES / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(0.95 * share * (1 << 20))) if share < 1 else known
    # The examples' labels are bounded by MOST_EXAMPLES, a few bytes each.
    examples = stored(docs.join(F.broadcast(chosen), "doc_id"))
    informed = word_information(examples).orderBy("word").toArrow()
    words = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(informed["word"].to_pylist())})
    total = max(docs.count(), 1)
    rarity = np.log(1 + total / np.maximum(document_frequencies(docs, words), 1))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counted = [count_terms(text, words.value) for text in batch.pop("text")]
            yield batch.assign(terms=[t for t, _ in counted], counts=[n for _, n in counted])

    vectors = examples.select("doc_id", "toxic", "text").mapInPandas(
        count, "doc_id long, toxic int, terms array<long>, counts array<long>").groupBy("terms", "counts").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("examples"), F.sum("toxic").alias("toxic")).toArrow()
    rows = [(doc_id.as_py(), terms.values.to_numpy(), counts.values.to_numpy(), n.as_py(), bad.as_py()) for doc_id, terms, counts, n, bad in
            zip(*(vectors[c] for c in ("doc_id", "terms", "counts", "examples", "toxic")), strict=True)]
    return words, Index.build(rows, rarity * informed["information"].to_numpy())


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1) of every document, with the ids of the ``nearest`` examples and their ``cosines``.

    ``labels`` has doc_id and toxic (0 or 1) of those to learn from.
    """
    docs = docs.select("doc_id", "text")
    words, index = learn_index(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scored = [shared.value.score(*count_terms(text, words.value)) for text in batch.pop("text")]
            yield batch.assign(score=[s for s, _, _ in scored], nearest=[i for _, i, _ in scored], cosines=[c for _, _, c in scored])

    return docs.mapInPandas(score, "doc_id long, score double, nearest array<long>, cosines array<double>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_corpus(spark, folder, "labels").where(~held_out)
    scored = score_toxicity(read_corpus(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "nearest", "cosines")
