"""SimHash fingerprints of documents, and the search for near ones.

A text's terms are its words; one that comes n times weighs 1 + ln(n).  Every
term's hash votes on the 128 bits of the fingerprint with its weight; a bit is
set where more weight voted for it than against.  Texts that share most words
differ in few bits: copies in which every 45th word is another one, which keep
0.8 of their five-word shingles, usually differ in about 8 and rarely in more
than ``RADIUS``.

The search is exact.  The bits are cut into blocks, and each block has its own
table.  Two fingerprints within the radius differ in at most a bit or two of
some block, so a query looks up its blocks with every choice of so many bits
flipped.

Everything is built-in column expressions and aggregates.

Defined results: a text without words (or null) has the fingerprint of zeros.
Equal texts have equal fingerprints.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored, words_of

BITS = 128
_PAIR = 0x0000000100000001
#: Weights are whole numbers, in units of 1/16.
WEIGHT_UNITS = 16
RADIUS = 15
#: Up to so many fingerprints take 8 blocks and one flipped bit; more take 6 blocks and two, so that chance pairs stay few.
#: Two flips make ten times as many rows of each query, which costs more than the chance pairs up to about this number.
FEW = 10_000_000


def _terms(hashes: str, starts: str) -> Column:
    """(term, weight) of a sorted array column of hashes; ``starts`` are the places where a new one begins."""
    def weighed(start: Column, i: Column) -> Column:
        count = F.coalesce(F.get(starts, i + 1), F.size(hashes)) - start
        return F.struct(F.get(hashes, start).alias("_a"), F.round(WEIGHT_UNITS * (1 + F.log(count))).cast("long").alias("_w"))

    return F.transform(starts, weighed)


def _half(votes: str, total: str) -> Column:
    """64 bits as 16 hex digits.  Item i of ``votes`` counts bit i in its lower and bit i + 32 in its upper half."""
    def bits(side: int) -> Column:
        count = (lambda v: F.shiftright(v, 32)) if side else (lambda v: v.bitwiseAND(F.lit(0xFFFFFFFF)))
        won = F.transform(votes, lambda v, i: F.when(
            2 * count(v) > F.col(total), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
        return F.aggregate(won, F.lit(0).cast("long"), lambda a, b: a + b)

    return F.lower(F.concat(F.lpad(F.hex(bits(1)), 8, "0"), F.lpad(F.hex(bits(0)), 8, "0")))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (32 hex digits); rows with equal keys count as one text.

    Votes for two bits share a long: those of a text stay below 2**31, so they
    never run into each other.  Where the input is already dealt by one of the
    keys, the votes are counted there, without a shuffle.
    """
    hashed = texts.select(*keys, F.array_sort(F.transform(words_of(F.col(text)), lambda w: F.xxhash64(w))).alias("_hashes"))
    places = F.sequence(F.lit(0), F.size("_hashes") - 1)
    starts = F.when(F.size("_hashes") > 0, F.filter(places, lambda i: (i == 0) | (F.get("_hashes", i) != F.get("_hashes", i - 1))))
    terms = (hashed.withColumn("_starts", starts).select(*keys, F.explode_outer(_terms("_hashes", "_starts")).alias("_t"))
             .select(*keys, "_t._w", "_t._a", F.when(F.col("_t._a").isNotNull(), F.xxhash64("_t._a")).alias("_b")))

    def votes(term: str) -> list[Column]:
        return [F.coalesce(F.sum(F.col("_w") * F.shiftrightunsigned(term, i).bitwiseAND(F.lit(_PAIR))), F.lit(0)).alias(f"{term}{i}")
                for i in range(32)]

    counted = terms.groupBy(*keys).agg(F.coalesce(F.sum("_w"), F.lit(0)).alias("_n"), *votes("_a"), *votes("_b"))
    packed = counted.select(*keys, "_n", *[F.array(*[f"{t}{i}" for i in range(32)]).alias(t) for t in ("_a", "_b")])
    return packed.select(*keys, F.concat(_half("_a", "_n"), _half("_b", "_n")).alias("fingerprint"))


def differing_bits(left: Column, right: Column) -> Column:
    """Hamming distance of two fingerprints."""
    def word(fingerprint: Column, at: int) -> Column:
        return F.conv(F.substring(fingerprint, at, 8), 16, 10).cast("long")

    return reduce(Column.__add__, [F.bit_count(word(left, i).bitwiseXOR(word(right, i))) for i in range(1, BITS // 4, 8)])


def likeness(left: Column, right: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - differing_bits(left, right) / F.lit(float(BITS))


def _halves(fingerprint: str) -> list[Column]:
    return [F.conv(F.substring(fingerprint, i, 16), 16, -10).cast("long") for i in (1, 17)]


def find_near(queries: DataFrame, known: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(query, fingerprint, copies): all distinct fingerprints of ``known`` within ``radius`` (at most 15) bits of those of ``queries``.

    ``copies`` is the number of rows of ``known`` with the fingerprint.  Copies
    take part once, however many there are.  Each pair is found once: in the
    first of its matching blocks.
    """
    if radius > RADIUS:
        raise ValueError(f"the tables are exact up to {RADIUS} bits")
    known = stored(known.groupBy("fingerprint").agg(F.count("*").alias("copies")))
    widths, flips = ([16] * 4, 1) if known.count() <= FEW else ([22, 21, 21], 2)
    blocks = [(half, sum(widths[:i]), width) for half in (0, 1) for i, width in enumerate(widths)]

    def block(halves: list[Column], at: tuple[int, int, int]) -> Column:
        half, start, width = at
        return F.shiftrightunsigned(halves[half], start).bitwiseAND(F.lit((1 << width) - 1))

    def keys(halves: list[Column], number: int, most_flips: int) -> Column:
        """(block, value) for every choice of up to ``most_flips`` flipped bits of a block."""
        at = blocks[number]
        masks = [sum(1 << b for b in bits) for n in range(most_flips + 1) for bits in combinations(range(at[2]), n)]
        return F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), lambda mask: F.struct(
            F.lit(number).alias("block"), block(halves, at).bitwiseXOR(mask).alias("value")))

    def keyed(fps: DataFrame, side: str, most_flips: int) -> DataFrame:
        split = fps.withColumns({f"{side}{i}": half for i, half in enumerate(_halves("fingerprint"))}).drop("fingerprint")
        halves = [F.col(f"{side}0"), F.col(f"{side}1")]
        return split.select("*", F.inline(F.flatten(F.array(*[keys(halves, i, most_flips) for i in range(len(blocks))]))))

    # Spark rates the queries by their size before the flips, which make over a hundred rows of each: too many to broadcast.
    met = keyed(queries.select("fingerprint").distinct(), "q", flips).join(keyed(known, "k", 0).hint("merge"), ["block", "value"])
    differing = [F.col(f"q{i}").bitwiseXOR(F.col(f"k{i}")) for i in (0, 1)]
    earlier = reduce(Column.__or__, [(F.col("block") > i) & (F.bit_count(block(differing, at)) <= flips) for i, at in enumerate(blocks[:-1])])
    near = met.where((F.bit_count(differing[0]) + F.bit_count(differing[1]) <= radius) & ~earlier)

    def text(side: str) -> Column:
        return F.lower(F.concat(*[F.lpad(F.hex(f"{side}{i}"), 16, "0") for i in (0, 1)]))

    return near.select(text("q").alias("query"), text("k").alias("fingerprint"), "copies")
