"""Secret scans: find credentials in texts, and mask them.

All rules run as one automaton over the bytes of a batch of texts (see
``automaton``).  It names the short pieces that hold a secret; in those alone,
each rule's own expression gives the exact spans.  Spans are leftmost and do
not overlap within a rule; a match whose secret is too short is dropped.

Defined results: a null or empty text has no spans and stays as it is.  Any
column of the input is kept; ``find_secrets`` replaces ``spans``.  Texts of any length are scanned whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.automaton import compile_rules
from tessera.llm.tables import read_corpus


@dataclass(frozen=True)
class Rule:
    """``pattern`` as searched; ``sure`` matches only where its ``group`` has ``length`` characters or more."""

    kind: str
    pattern: str
    sure: str
    group: int = 0
    length: int = 0


_KEY = ("([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"
        "|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])")
_ASSIGN = _KEY + r"""["']?\x20*[:=]\x20*["']?"""

#: In the order in which spans with the same start are listed.
RULES = (
    Rule("assign", _ASSIGN + "([A-Za-z0-9+/_.=-]+)", _ASSIGN + "[A-Za-z0-9+/_.=-]{8}", 2, 8),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{12}", 0, 16),
    Rule("hex", "[0-9a-f]+", "[0-9a-f]{32}", 0, 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{20,}", r"gh[opsur]_[A-Za-z0-9]{20}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", r"xox[abprs]-[A-Za-z0-9-]{10}"),
)
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))
BLOCK_BYTES = 8 << 20


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``BLOCK_BYTES`` together; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if texts:
        yield start, len(texts)


def _code_points(block: np.ndarray, places: set[int]) -> dict[int, int]:
    """How many code points of the UTF-8 bytes lie before each of ``places``, in one pass."""
    before, total, last = {}, 0, 0
    for place in sorted(places):
        total += int(np.count_nonzero((block[last:place] & 0xC0) != 0x80))
        before[place], last = total, place
    return before


def scan_texts(texts: list[bytes], rules: tuple[Rule, ...], automaton) -> list[list[tuple[str, int, int]]]:
    """Spans of each text as (kind, start, end) in code points, by start and then in rule order."""
    spans: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    compiled = [re.compile(r.pattern.encode()) for r in rules]
    for first, last in _blocks(texts):
        joined = b"\n".join(texts[first:last])
        block = np.frombuffer(joined, np.uint8)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts[first:last]])
        found = []
        for start, stop in automaton.hit_pieces(block):
            for order, (rule, pattern) in enumerate(zip(rules, compiled, strict=True)):
                for match in pattern.finditer(joined, start, stop):
                    if match.end(rule.group) - match.start(rule.group) >= rule.length:
                        text = int(np.searchsorted(begins, match.start(), side="right")) - 1
                        found.append((text, int(begins[text]), match.start(), order, match.end()))
        before = _code_points(block, {place for _, begin, start, _, end in found for place in (begin, start, end)})
        for text, begin, start, order, end in sorted(found):
            spans[first + text].append((rules[order].kind, before[start] - before[begin], before[end] - before[begin]))
    return spans


def _encoded(texts: pd.Series) -> list[bytes]:
    return [(t or "").encode("utf-8", "replace") for t in texts]


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end of every secret, in code points, end exclusive."""
    automaton = docs.sparkSession.sparkContext.broadcast(compile_rules([r.sure for r in rules]))

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = scan_texts(_encoded(batch), rules, automaton.value)
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found], dtype=object)

    return docs.withColumn("spans", scan(F.col(text)))


def _covered(text: str | None, spans: list[tuple[str, int, int]], mask: str) -> str | None:
    if not spans:
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[SECRET]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping spans share one mask."""
    automaton = docs.sparkSession.sparkContext.broadcast(compile_rules([r.sure for r in rules]))

    @F.pandas_udf("string")
    def cover(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = scan_texts(_encoded(batch), rules, automaton.value)
            yield pd.Series([_covered(t, spans, mask) for t, spans in zip(batch, found, strict=True)], dtype=object)

    return docs.withColumn(text, cover(F.col(text)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document; base_sha256 covers assign, access and hex spans."""
    docs = find_secrets(read_corpus(spark, folder, "documents").select("doc_id", "text")).drop("text")
    base = ("assign", "access", "hex")
    return docs.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
