"""Phrases whose words keep together: collocations of two or three words per language.

Counting works on weighted acyclic automata.  An automaton's paths are the
word sequences seen, in order, and its last arcs carry how often each came.
Every task builds small ones from its sorted sequences, one per range of
prefixes; automata of the same range meet in one task, which unites them and
adds up weights.  All sequences that begin with a phrase lie next to each
other there, so the phrase's count is the sum over that range.

Only phrases that come often enough leave the automata.  Both parts of such a
phrase come at least as often as the phrase, so the parts are looked up among
the same rows.  Sequences are dealt by a hash of their first two words: a word
that begins a large share of all phrases is spread over all tasks.

Defined results: null texts have no words, a null language is ``und``, extra
columns are ignored, repeated rows count as often as they occur, and a language
without frequent phrases has no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_corpus, stored

LONGEST, LEAST_COUNT, COVER_PERCENT, MOST_PHRASES = 3, 10, 50, 2000
UNKNOWN_LANGUAGE = "und"
#: Text is counted in blocks of about this many bytes.
BLOCK_BYTES = 12_000_000
#: A phrase ends at these characters; the tab parts words like a blank.  A to Z become a to z.
MARKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(MARKS + b"\t" + bytes(range(65, 91)), b"\n" * len(MARKS) + b" " + bytes(range(97, 123)))
END = 0


class WordNumbers(dict):
    """Numbers words in order of appearance, from 1; 0 ends a piece and -1 is no word."""

    def __init__(self) -> None:
        super().__init__({b"\n": END, b"": -1})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self) - 1
        return number


def _summed(pairs: np.ndarray, arcs: np.ndarray, third: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same sequences in order, equal ones united and their weights added.

    ``pairs`` are first and second words in one number, each followed by
    ``arcs`` third words.
    """
    pairs, pair = np.unique(pairs, return_inverse=True)
    ends = np.repeat(pair, arcs) << 32 | third
    order = np.argsort(ends, kind="stable")
    ends = ends[order]
    starts = np.flatnonzero(np.diff(ends, prepend=-1))
    ends = ends[starts]
    return (pairs, np.bincount(ends >> 32, minlength=len(pairs)), ends & 0xFFFFFFFF,
            np.add.reduceat(weights[order], starts) if len(starts) else weights)


@dataclass
class CountAutomaton:
    """Sequences of up to three words with their counts, as the arcs of an automaton with three layers.

    ``words`` are the labels from 1 on; 0 is the end of a piece.  ``first`` and
    ``second`` are the arcs of the upper layers, each with the number of arcs
    that follow it; ``third`` arcs carry the weights.
    """

    words: list[bytes]
    first: np.ndarray
    first_arcs: np.ndarray
    second: np.ndarray
    second_arcs: np.ndarray
    third: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_sorted(cls, words: list[bytes], pairs: np.ndarray, arcs: np.ndarray, third: np.ndarray, weights: np.ndarray) -> CountAutomaton:
        """From sorted, distinct sequences over ``words``.  Only the words that they use are kept."""
        starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
        first, second = pairs[starts] >> 32, pairs & 0xFFFFFFFF
        used = np.zeros(len(words) + 1, bool)
        for labels in (first, second, third):
            used[labels] = True
        used[END] = False
        number = np.cumsum(used) * used
        return cls([words[i - 1] for i in np.flatnonzero(used).tolist()], number[first], np.diff(starts, append=len(pairs)),
                   number[second], arcs, number[third], weights)

    def pairs(self, numbers: np.ndarray) -> np.ndarray:
        """First and second words in one number each, with label i numbered ``numbers[i]``."""
        return np.repeat(numbers[self.first], self.first_arcs) << 32 | numbers[self.second]

    def to_bytes(self) -> bytes:
        arrays = [a.astype(np.min_scalar_type(int(a.max(initial=0)))) for a in (
            self.first, self.first_arcs, self.second, self.second_arcs, self.third, self.weights)]
        head = np.array([[a.itemsize, len(a)] for a in arrays], "<i8")
        return b"".join([head.tobytes(), *(a.tobytes() for a in arrays), b" ".join(self.words)])

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        arrays, at = [], 96
        for size, n in np.frombuffer(data, "<i8", 12).reshape(6, 2).tolist():
            arrays.append(np.frombuffer(data, f"<u{size}", n, at).astype(np.int64))
            at += size * n
        return cls(data[at:].split(b" "), *arrays)


def count_block(text: bytes, ranges: int) -> Iterator[tuple[int, CountAutomaton]]:
    """(range, automaton) of all sequences in a text: single words, and two words with the one after them."""
    numbers = WordNumbers()
    pieces = text.translate(PLAIN).replace(b"\n", b" \n ").split(b" ")
    at = np.fromiter(map(numbers.__getitem__, pieces), np.int64, len(pieces))
    at = np.concatenate([at[at >= 0], [END, END]])
    words = [w for w in numbers if w not in (b"", b"\n")]
    if not words:
        return
    hashes = np.array([0, *map(zlib.crc32, words)], np.uint64)

    counts = np.bincount(at)[1:]
    one, two, three = at[:-2], at[1:-1], at[2:]
    inside = (one != END) & (two != END)
    pairs, arcs, third, weights = _summed(
        np.concatenate([np.arange(1, len(words) + 1) << 32, (one << 32 | two)[inside]]), np.ones(len(words) + inside.sum(), np.int64),
        np.concatenate([np.zeros_like(counts), three[inside]]), np.concatenate([counts, np.ones(inside.sum(), np.int64)]))

    place = ((hashes[pairs >> 32] * np.uint64(0x9E3779B1) + hashes[pairs & 0xFFFFFFFF]) % np.uint64(0xFFFFFFFB) % np.uint64(ranges)).astype(np.int64)
    by_pair, by_arc = np.argsort(place, kind="stable"), np.argsort(np.repeat(place, arcs), kind="stable")
    pairs_to = np.cumsum(np.bincount(place, minlength=ranges))
    arcs_to = np.cumsum(np.bincount(place, arcs, minlength=ranges)).astype(np.int64)
    for i, (pair, arc) in enumerate(zip(np.split(by_pair, pairs_to[:-1]), np.split(by_arc, arcs_to[:-1]), strict=True)):
        if len(pair):
            yield i, CountAutomaton.from_sorted(words, pairs[pair], arcs[pair], third[arc], weights[arc])


class Union:
    """Automata added up one after another; equal sequences are united whenever their number has doubled."""

    LEAST = 1_000_000

    def __init__(self) -> None:
        self.numbers = WordNumbers()
        self.layers: list[tuple[np.ndarray, ...]] = []
        self.waiting, self.room = 0, self.LEAST

    def add(self, automaton: CountAutomaton) -> None:
        numbers = np.array([END, *map(self.numbers.__getitem__, automaton.words)], np.int64)
        self.layers.append((automaton.pairs(numbers), automaton.second_arcs, numbers[automaton.third], automaton.weights))
        self.waiting += len(automaton.weights)
        if self.waiting > self.room:
            self.room = max(self.LEAST, len(self.unite()[-1]))

    def unite(self) -> tuple[np.ndarray, ...]:
        united = _summed(*map(np.concatenate, zip(*self.layers, strict=True)))
        self.layers, self.waiting = [united], 0
        return united

    def phrases(self, least_count: int) -> Iterator[tuple[bytes, int, int]]:
        """(phrase, number of words, count) of all frequent phrases, and the count of all words as the empty phrase."""
        pairs, arcs, third, weights = self.unite()
        words = [b"", *(w for w in self.numbers if w not in (b"", b"\n"))]
        # The count of a pair is the sum over the range of sequences that begin with it.
        totals = np.add.reduceat(weights, np.cumsum(arcs) - arcs)
        yield b"", 0, int(totals[pairs & 0xFFFFFFFF == END].sum())
        often = totals >= least_count
        for pair, count in zip(pairs[often].tolist(), totals[often].tolist(), strict=True):
            one, two = words[pair >> 32], words[pair & 0xFFFFFFFF]
            yield (one + b" " + two, 2, count) if two else (one, 1, count)
        often = (weights >= least_count) & (third != END)
        for pair, last, count in zip(np.repeat(pairs, arcs)[often].tolist(), third[often].tolist(), weights[often].tolist(), strict=True):
            yield b" ".join([words[pair >> 32], words[pair & 0xFFFFFFFF], words[last]]), 3, count


def _blocks(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """(language, joined texts), about BLOCK_BYTES each."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            waiting.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] > BLOCK_BYTES or sum(map(len, waiting.values())) > 1_000_000:
                yield lang, b"\n".join(waiting.pop(lang))
                del sizes[lang]
    for lang, texts in waiting.items():
        yield lang, b"\n".join(texts)


def frequent_phrases(docs: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """lang, phrase, words and count of every phrase of up to three words that comes ``least_count`` times.

    The empty phrase, with 0 words, holds the number of all words of a language.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, text in _blocks(batches):
            yield pd.DataFrame([(lang, place, automaton.to_bytes()) for place, automaton in count_block(text, ranges)],
                               columns=["lang", "place", "automaton"])

    def unite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unions: dict[str, Union] = {}
        for batch in batches:
            for lang, automaton in zip(batch["lang"], batch["automaton"], strict=True):
                unions.setdefault(lang, Union()).add(CountAutomaton.from_bytes(automaton))
        for lang, union in unions.items():
            yield pd.DataFrame([(lang, phrase.decode("utf-8", "replace"), words, count) for phrase, words, count in union.phrases(least_count)],
                               columns=["lang", "phrase", "words", "count"])

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    automata = texts.mapInPandas(build, "lang string, place int, automaton binary")
    counts = automata.repartitionById(ranges, F.col("place")).mapInPandas(unite, "lang string, phrase string, words int, count long")
    frequent = stored(counts)
    totals = frequent.where("words = 0").groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
    return frequent.where("words > 0").unionByName(totals)


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, cover_percent: int = COVER_PERCENT, most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` strongest phrases per language: lang, rank, phrase, a, l, r, n and score.

    a is the phrase's count, l and r those of its two parts where they hold
    together least, n the number of words of the language, and score a million
    times a * a / (l * r), rounded down.  A phrase inside a longer one that
    makes up ``cover_percent`` of its count is left out.
    """
    counts = frequent_phrases(docs, least_count)
    phrases = counts.where("words > 1").withColumnRenamed("count", "a")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumns({
        "left": _part(1, F.col("cut")), "right": _part(F.col("cut") + 1, F.col("words") - F.col("cut"))})
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    score = F.expr("(cast(a as decimal(16, 0)) * a * 1000000) div (cast(l as decimal(19, 0)) * r)").alias("score")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).select("lang", "phrase", "a", "l", "r", "cut", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at")).select("lang", "phrase", "a", "at.*")

    inner = F.explode(F.array(_part(1, 2), _part(2, 2))).alias("phrase")
    covering = phrases.where("words = 3").select("lang", inner, F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = weakest.join(covering, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < cover_percent * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of every language in the documents."""
    return collocations(read_corpus(spark, folder, "documents"))
