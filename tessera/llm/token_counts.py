"""Token counts of a byte-level BPE tokenizer without tokenizing.

Before it merges bytes, such a tokenizer splits a text into words, numbers,
marks and gaps.  Most of these pieces are themselves single tokens.  Which
vocabulary strings are is proved once, by merging each of them; the proved
ones then count as one token each with a single lookup.  Only the remaining
pieces are merged, and short ones are remembered.

Texts are counted one by one inside their partition and never shuffled.  What
goes to the tasks is the proved part of the vocabulary, which doesn't depend
on the data.

Defined results: a null or empty text has no bytes and no tokens.  The
vocabulary's special strings inside a text count as one token each, as they do
with the tokenizer's own settings.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_corpus

TOKEN_LIMIT = 1024
#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: itself if printable in Latin-1, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class Merger:
    """Merges the bytes of one piece, with the model of a tokenizer file."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        self.model = Tokenizer.from_file(vocabulary).model
        self.letters = {i: letter for i, letter in byte_letters().items()}

    def tokens(self, piece: str) -> list[str]:
        written = piece.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        return [token.value for token in self.model.tokenize(written)]


def special_strings(vocabulary: str) -> list[str]:
    """The special strings of a tokenizer file.  Raises ValueError if its tokens aren't made as this module counts them."""
    with open(vocabulary, encoding="utf-8") as file:
        settings = json.load(file)
    splitter, added = settings["pre_tokenizer"] or {}, settings["added_tokens"]
    plain = splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space") and splitter.get("use_regex", True)
    if not plain or settings["normalizer"] or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError(f"{vocabulary} is not a plain byte-level tokenizer")
    return sorted((t["content"] for t in added), key=len, reverse=True)


def whole_tokens(vocabulary: str) -> list[str]:
    """The vocabulary strings that are one piece of a text and merge into one token."""
    with open(vocabulary, encoding="utf-8") as file:
        known = json.load(file)["model"]["vocab"]
    merger, numbers = Merger(vocabulary), {letter: number for number, letter in byte_letters().items()}
    proved = []
    for written in known:
        try:
            piece = bytes(numbers[letter] for letter in written).decode()
        except (KeyError, UnicodeDecodeError):  # a special string, or part of a character
            continue
        if SPLIT.fullmatch(piece) and SPLIT.findall(piece) == [piece] and merger.tokens(piece) == [written]:
            proved.append(piece)
    return proved


class PieceSizes(dict):
    """Tokens per piece: one for whole tokens, merged on first sight for others."""

    LONGEST, MOST = 40, 400_000

    def __init__(self, vocabulary: str, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole, self.merger = whole, Merger(vocabulary)
        specials = special_strings(vocabulary)
        self.special = regex.compile("|".join(map(regex.escape, specials))) if specials else None

    def __missing__(self, piece: str) -> int:
        size = len(self.merger.tokens(piece))
        if len(piece) <= self.LONGEST:
            if len(self) >= self.MOST:
                self.clear()
                self.update(dict.fromkeys(self.whole, 1))
            self[piece] = size
        return size

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, SPLIT.findall(part))) for part in parts)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with n_tokens (long), which replaces a column of that name.

    ``vocabulary`` is the path of a tokenizer file that every executor can read.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(vocabulary))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = PieceSizes(vocabulary, whole.value)
        for batch in batches:
            yield pd.Series([sizes.count(t or "") for t in batch], dtype="int64")

    return docs.withColumn("n_tokens", count(F.col(text)))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    docs = count_tokens(read_corpus(spark, folder, "documents").select("doc_id", "text"), default_vocabulary())
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                       (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
