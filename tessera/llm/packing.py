"""Best-fit packing of tokenized documents into training sequences of fixed length.

Each document becomes its token ids and a closing id.  A document longer than
a sequence is cut into full sequences, with the shorter piece first.  Pieces
are packed by best fit, longest first, inside each partition; sequences that
come out nearly full are done.  The others go on as items of their total
length: partitions merge ``fan_in`` to one and best fit runs again, until one
partition is left or nothing is open.  A sequence that has no room for even the
smallest open one is done as well.  A task holds only pieces (a few numbers
each), and partitions merge no further than to ``MOST_PIECES`` a task.

Defined results: a null or empty text is one piece that holds the closing id.
Repeated documents are packed as often as they occur.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_corpus
from tessera.session import cut_lineage

SEQUENCE_LENGTH = 2048
END_ID = 0
#: Pieces that a merged partition may hold.
MOST_PIECES = 2_000_000
#: How the tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class TokenBytes(dict):
    """Token ids, as little-endian 32-bit numbers, of a blank-led word; words seen before are looked up.

    The tokenizer never joins characters across a blank that another character
    follows, so a text's ids are those of its blank-led words, one after another.
    """

    LONGEST, MOST = 40, 400_000

    def __init__(self, vocabulary: str):
        import tiktoken
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(word), "<u4").tobytes()
        if len(word) <= self.LONGEST:
            if len(self) >= self.MOST:
                self.clear()
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if "  " in text:
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0"))) if "\0" not in text else \
            np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()


def cut_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH, text: str = "text") -> DataFrame:
    """doc_id, piece, start, length and checksum of the ids of every piece."""
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = TokenBytes(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, full in zip(batch["doc_id"], batch["text"], strict=True):
                ids = tokens.of(full or "") + end
                n = len(ids) // 4
                stops = range((n - 1) % length + 1, n + 1, length)
                begin = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc_id, piece, begin, stop - begin, zlib.crc32(ids[4 * begin:4 * stop])))
                    begin = stop
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", F.col(text).alias("text")).mapInPandas(cut, PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the fullest bin that still takes it."""
    bins = np.empty(len(sizes), np.int64)
    room: dict[int, list[int]] = {}
    rooms: list[int] = []  # the distinct room sizes of open bins, ascending
    count = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        at = bisect_left(rooms, size)
        if at == len(rooms):
            chosen, left, count = count, capacity - size, count + 1
        else:
            left = rooms[at]
            chosen = room[left].pop()
            if not room[left]:
                del room[left], rooms[at]
            left -= size
        bins[item] = chosen
        if left:
            if left not in room:
                room[left] = []
                insort(rooms, left)
            room[left].append(chosen)
    return bins


def _pack_round(items: DataFrame, capacity: int, full: int, level: int) -> DataFrame:
    """Packs each partition's items (pieces that share a sequence_id); ``open`` marks underfull sequences, ``filled`` is their length."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        got = list(batches)
        rows = pd.concat(got, ignore_index=True) if got else pd.DataFrame()
        if rows.empty:
            return
        # Rows arrive in any order after a shuffle; a retried task must number its sequences alike.
        rows = rows.sort_values(["sequence_id", "doc_id", "piece", "start"], ignore_index=True)
        if level:
            item, _ = pd.factorize(rows["sequence_id"])
        else:
            item = np.arange(len(rows))
        sizes = np.bincount(item, weights=rows["length"]).astype(np.int64)
        bins = best_fit(sizes, capacity)
        filled = np.bincount(bins, weights=sizes)
        place = bins[item]
        # Level and partition lead the number, so it is unique over the whole packing.
        rows["sequence_id"] = ((level << 24 | TaskContext.get().partitionId()) << 32) + place
        rows["filled"] = filled[place].astype(np.int64)
        rows["open"] = rows["filled"] < full
        yield rows

    return items.mapInPandas(pack, PIECES + ", sequence_id long, filled long, open boolean")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, slack: int = 8, fan_in: int = 8) -> DataFrame:
    """``pieces`` with sequence_id and offset.  A sequence with at most ``slack`` free places counts as full."""
    first = pieces.withColumn("sequence_id", F.lit(0).cast("long"))
    packed = cut_lineage(_pack_round(first, capacity, capacity - slack, 0))
    done, parts, level = packed.limit(0), packed.rdd.getNumPartitions(), 0
    while parts > 1:
        least = packed.where("open").agg(F.min("filled")).first()[0]
        fits = F.col("open") & (F.col("filled") + F.lit(least) <= capacity)
        left = packed.where(fits).count()
        merged = max(-(-parts // fan_in), -(-left // MOST_PIECES))
        if not left or merged >= parts:
            break
        done, level, parts = done.unionByName(packed.where(~fits)), level + 1, merged
        open_ = packed.where(fits).drop("filled", "open").repartition(parts, "sequence_id")
        packed = cut_lineage(_pack_round(open_, capacity, capacity - slack, level))
    return _offsets(done.unionByName(packed).drop("filled", "open"))


def _offsets(packed: DataFrame) -> DataFrame:
    """Places each piece after those before it in its sequence, which holds ``capacity`` pieces at most."""
    from pyspark.sql import Window
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "piece", "start").rowsBetween(
        Window.unboundedPreceding, -1)
    return packed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    docs = read_corpus(spark, folder, "documents")
    return pack_pieces(cut_pieces(docs, default_vocabulary()))
