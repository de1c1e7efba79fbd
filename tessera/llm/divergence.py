"""Quality rules: does a document's text look like its language?

Every document gets two histograms: its characters by class (capitals, other
letters, white space, digits, punctuation, other symbols) and its words by how often each
common word of the known languages occurs.  The corpus itself supplies the
references: the summed histograms of each known language.  A document is kept
if its nearest reference is within the Jensen-Shannon distance limits.  Short
documents have noisy histograms, so the limits apply from a minimum length on.

Everything runs as built-in column expressions in one scan per pass: the first
pass sums the references (a few numbers per language), the second judges each
document where it lies, so no text is shuffled and no document needs a join.

Defined results: a null, empty or blank text has zero counts and fails the
base rules.  Repeated rows are judged separately.  Only the base rules apply to
texts in a language without a reference, and to all texts if no document is in
a known language.  A text of unknown language (null) is compared with all.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import WORD_GAP, read_corpus, words_of

#: The most frequent function words of each known language.
COMMON_WORDS = {
    "de": ("der", "die", "und", "den", "von", "zu", "das", "mit", "ist", "in"),
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "it", "was"),
    "es": ("de", "la", "que", "el", "en", "los", "se", "del", "por", "un"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "que", "pour"),
}
CHAR_CLASSES = ("capitals", "letters", "spaces", "digits", "marks", "symbols")
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Limits:
    """Base rules and the two distance limits (0: equal, 1: nothing in common)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_judged_words: int = 50
    max_char_distance: float = 0.27
    max_word_distance: float = 0.22


def _common() -> list[str]:
    return sorted({w for words in COMMON_WORDS.values() for w in words})


def _repeated_words(words: str, count: str, bits: str) -> tuple[Column, Column]:
    """Expressions for (sorted keys of all 3-word windows, words covered by repeated windows).

    A key holds the window's hash above the window's position, which takes the
    lowest ``bits`` bits: only as many as the document needs.  Sorting plain longs puts
    equal windows side by side, so repeats are found without a shuffle.
    """
    bits = F.col(bits)
    last = F.greatest(F.col(count) - 2, F.lit(0)).cast("int")
    keys = F.sort_array(F.transform(
        F.slice(words, F.lit(1), last),
        lambda w, i: F.call_function("shiftleft", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), bits)
        .bitwiseOR(i.cast("long"))))

    def covered(keys_col: str) -> Column:
        same = F.filter(keys_col, lambda k, i: F.coalesce(
            (F.call_function("shiftrightunsigned", F.get(keys_col, i + 1).bitwiseXOR(k), bits) == 0)
            | (F.call_function("shiftrightunsigned", F.get(keys_col, i - 1).bitwiseXOR(k), bits) == 0), F.lit(False)))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        place = F.transform(same, lambda k: k.bitwiseAND(mask))
        return F.size(F.array_distinct(F.flatten(F.transform(place, lambda p: F.array(p, p + 1, p + 2)))))

    return keys, covered


def _histograms(docs: DataFrame, text: str) -> DataFrame:
    """Adds _words, _n and the two histograms (_chars, _common) to each row."""
    full = F.coalesce(F.col(text), F.lit(""))
    rest = docs.withColumns({"_words": words_of(F.col(text)), "_rest": F.regexp_replace(full, r"[\p{L}\p{M}]+", "")})
    rest = rest.withColumns({"_n": F.size("_words"), "_tight": F.regexp_replace("_rest", WORD_GAP, "")})
    no_digits = F.regexp_replace("_tight", r"\p{N}+", "")
    odd = F.length(F.regexp_replace("_tight", r"[\p{N}.,;:!?'\"()\-]+", ""))
    capitals = F.length(full) - F.length(F.regexp_replace(full, r"\p{Lu}+", ""))
    rest = rest.withColumns({
        "_hits": F.filter("_words", lambda w: w.isin(*_common())),
        "_chars": F.array(capitals, F.length(full) - F.length("_rest") - capitals, F.length("_rest") - F.length("_tight"),
                          F.length("_tight") - F.length(no_digits), F.length(no_digits) - odd, odd)})
    # One pass over the few hits per common word keeps the generated code small enough to be compiled.
    counts = F.transform(F.array(*map(F.lit, _common())), lambda w: F.size("_hits") - F.size(F.array_remove("_hits", w)))
    return rest.withColumn("_common", F.concat(counts, F.array(F.col("_n") - F.size("_hits"))))


def references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple[list[float], list[float]]]:
    """Character-class and common-word shares of every known language, over all its documents.

    The result has one entry per key of ``COMMON_WORDS`` at most.
    """
    wide = _histograms(docs.where(F.col(lang).isin(*COMMON_WORDS)).select(F.col(lang).alias("_lang"), text), text)
    sums = [F.sum(F.get(col, F.lit(i)).cast("long")).alias(f"{col}{i}")
            for col, size in (("_chars", len(CHAR_CLASSES)), ("_common", len(_common()) + 1)) for i in range(size)]
    out = {}
    for row in wide.groupBy("_lang").agg(*sums).collect():
        values = [float(v or 0) for v in row[1:]]
        chars, words = values[:len(CHAR_CLASSES)], values[len(CHAR_CLASSES):]
        if sum(chars) and sum(words):
            out[row["_lang"]] = ([v / sum(chars) for v in chars], [v / sum(words) for v in words])
    return out


def _entropy(shares: Column) -> Column:
    return F.aggregate(shares, F.lit(0.0), lambda total, x: total - F.when(x > 0, x * F.ln(x)).otherwise(0.0))


def js_distance(shares: str, entropy: str, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2) of a column of shares, whose entropy is known, and fixed shares."""
    own = -sum(q * math.log(q) for q in reference if q > 0)
    middle = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: (p + q) / 2)
    return F.sqrt(F.greatest((_entropy(middle) - (F.col(entropy) + own) / 2) / math.log(2), F.lit(0.0)))


def judge(docs: DataFrame, limits: Limits = Limits(), text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, char_distance,
    word_distance, base_failed and kept; columns of those names are replaced."""
    known = references(docs, text, lang)
    own = [c for c in docs.columns if c not in RESULTS]
    wide = _histograms(docs.select(*own), text)
    # The bit length of the word count, from the position of its highest set bit.
    wide = wide.withColumn("_bits", F.length(F.bin(F.col("_n").cast("long"))))
    keys, covered = _repeated_words("_words", "_n", "_bits")
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    wide = wide.withColumns({"_keys": keys, "_lines": lines})
    wide = wide.withColumn("_length", F.length(text).cast("double"))
    near = {}
    for name, col, total, part in (("char_distance", "_chars", "_length", 0), ("word_distance", "_common", "_n", 1)):
        wide = wide.withColumn(f"{col}_share", F.transform(col, lambda x: x / F.greatest(F.col(total), F.lit(1))))
        wide = wide.withColumn(f"{col}_entropy", _entropy(F.col(f"{col}_share")))
        gaps = [js_distance(f"{col}_share", f"{col}_entropy", r[part]) for _, r in sorted(known.items())]
        near[name] = F.least(*gaps) if len(gaps) > 1 else gaps[0] if gaps else F.lit(0.0)
    # A sample of n words lies this far from its own source on average; only the rest is a sign.
    chance = (len(_common()) - 1) / 2 / (8 * math.log(2) * F.greatest("_n", F.lit(1)))
    near["word_distance"] = F.sqrt(F.greatest(F.pow(near["word_distance"], F.lit(2.0)) - chance, F.lit(0.0)))
    # A text in a language without a reference can't be compared with one.
    comparable = (F.col("_n") >= limits.min_judged_words) & F.coalesce(F.col(lang).isin(*known), F.lit(True))
    near = {name: F.when(comparable, gap) for name, gap in near.items()}
    wide = wide.select(
        *own, F.col("_n").cast("long").alias("n_words"),
        F.coalesce(F.col("_length") - F.length("_rest") + F.length("_tight"), F.lit(0)).cast("long").alias("word_chars"),
        F.regexp_count("_tight", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered("_keys").cast("long").alias("n_repeat_words"),
        *[gap.alias(name) for name, gap in near.items()])
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words"))
    off = (F.col("char_distance") > limits.max_char_distance) | (F.col("word_distance") > limits.max_word_distance)
    return wide.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(off, F.lit(False)))


def keep_good(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with its columns.

    Spark would move a plain filter below the columns it reads and repeat their
    whole computation in it; it does not move one past a row number.
    """
    judged = judge(docs, limits).withColumn("_row", F.monotonically_increasing_id())
    return judged.where(F.col("kept") & (F.col("_row") >= 0)).select(*docs.columns)


RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "char_distance", "word_distance",
           "base_failed", "kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "lang")
    return judge(docs).select("doc_id", *[c for c in RESULTS if c not in ("char_distance", "word_distance")],
                              "char_distance", "word_distance")
