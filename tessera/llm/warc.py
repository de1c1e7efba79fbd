"""Web archives as Zstandard-compressed WARC files, written and read with Spark.

An archive starts with a skippable frame that holds the compression
dictionary; every record is a frame of its own.  Pages with equal payloads are
stored once: the page with the largest id is the response, the others revisit
it.  Files go through Spark's own writers and readers, so any file system that
the cluster shares will do.  A task keeps one archive in memory when it reads;
an archive is as large as the partition that wrote it.

Defined results: a null page has an empty payload.  A page without an id gets
no record, since ids name the records; rows with equal ids get one each.
Archives from elsewhere can be read too: ``page_id`` and ``refers_to`` are null
for records that this module didn't write, and ``record_id`` has the id as it
stands.  A record whose headers, length or digest don't agree is returned with
the reason in ``problem``, and so is each damaged frame; what follows a frame
whose end can't be found is lost.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import chain

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_corpus
from tessera.session import scratch_path

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
#: An empty skippable frame.  Spark's text writer puts it after every record, and readers pass over it.
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_BYTES = 16 << 10
#: Records, and bytes of each, that a dictionary is made from.
SAMPLES, SAMPLE_BYTES = 200, 5_000
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary, record_id string, problem string")
OWN_ID = re.compile(r"<urn:page:(-?\d+)>")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int, url: str | None, payload: bytes, response: int) -> bytes:
    """A WARC record; a revisit keeps the HTTP headers only, which tell the payload's length."""
    revisit = response != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head.append(f"WARC-Refers-To: <urn:page:{response}>")
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few or too small samples to train from
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b" "),
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def pack_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The archive's frames: the dictionary, made from the first records, and one frame per record."""
    samples: list[bytes] = []
    for record in records:
        samples.append(record)
        if len(samples) == SAMPLES:
            break
    if not samples:
        return
    dictionary = _dictionary([s[:SAMPLE_BYTES] for s in samples])
    data = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data
    packer = zstandard.ZstdCompressor(dict_data=dictionary)
    yield from map(packer.compress, chain(samples, records))


def _frame_end(data: memoryview, at: int) -> int:
    """Where the frame that starts at ``at`` ends, from its block headers."""
    head = bytes(data[at:at + 18])
    end = at + zstandard.frame_header_size(head)
    last = False
    while not last:
        if end + 3 > len(data):
            raise ValueError("the archive ends inside a frame")
        block = int.from_bytes(data[end:end + 3], "little")
        last = bool(block & 1)
        end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
    end += 4 * zstandard.get_frame_parameters(head).has_checksum
    if end > len(data):
        raise ValueError("the archive ends inside a frame")
    return end


def _dictionary_frame(data: bytes) -> zstandard.ZstdCompressionDict:
    """The dictionary, which may be compressed itself."""
    return zstandard.ZstdCompressionDict(
        zstandard.ZstdDecompressor().decompressobj().decompress(data) if data.startswith(FRAME_MAGIC) else data)


def unpack_frames(data: bytes) -> Iterator[tuple[bytes, str | None]]:
    """The records of an archive, or what is wrong with their frames."""
    view, at, reader = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at) if at + 8 <= len(data) else (0, 0)
        if magic in SKIPPABLE:
            if magic == DICTIONARY_MAGIC:
                try:
                    reader = zstandard.ZstdDecompressor(dict_data=_dictionary_frame(data[at + 8:at + 8 + size]))
                except zstandard.ZstdError:
                    yield b"", "the dictionary can't be read"
            at += 8 + size
            continue
        try:
            end = _frame_end(view, at)
        except (ValueError, zstandard.ZstdError):
            yield b"", "the archive ends inside a frame or holds other data"
            return
        try:
            # Not every writer states the size of the content.
            yield reader.decompressobj().decompress(view[at:end]), None
        except zstandard.ZstdError:
            yield b"", "the frame can't be decompressed"
        at = end


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])}


def _page_of(record_id: str | None) -> int | None:
    own = OWN_ID.fullmatch(record_id or "")
    return int(own[1]) if own else None


def _length(fields: dict[str, str]) -> int:
    """The stated length; -1 where there is none or it is no number."""
    stated = fields.get("content-length", "")
    return int(stated) if re.fullmatch("[0-9]{1,18}", stated) else -1


def parse_record(record: bytes) -> tuple:
    """A row of ``RECORDS``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    length = _length(fields)
    block = rest[:max(length, 0)]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, (method, _, digest) = fields.get("warc-type"), fields.get("warc-payload-digest", "").rpartition(":")
    size = _length(_headers(http))
    if size < 0 and kind == "response":
        size = len(payload)
    problem = None
    if not head.startswith(b"WARC/1."):
        problem = "not a WARC record"
    elif length < 0 or rest[length:] != b"\r\n\r\n":
        problem = "the record's length is wrong"
    elif kind == "response" and (
            size != len(payload) or method == "sha1" and digest != payload_digest(payload)):
        problem = "the payload's length or digest is wrong"
    return (_page_of(fields.get("warc-record-id")), fields.get("warc-target-uri"), kind,
            _page_of(fields.get("warc-refers-to")), size, digest, payload if kind == "response" else None,
            fields.get("warc-record-id"), problem)


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Writes ``pages`` (page_id, url, html) to new archives under ``path``."""
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("sum"))
    sums = pages.select("page_id", "sum", F.octet_length(html).alias("size"))
    newest = sums.groupBy("sum").agg(F.max("page_id").alias("response"))
    # Only ids meet on the checksum, which many pages may share; the pages themselves are dealt by id.
    stored = sums.join(newest, "sum").select("page_id", "sum", F.when(
        F.col("size") >= least_revisit_bytes, F.col("response")).otherwise(F.col("page_id")).alias("response"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (build_record(page_id, url, (html or "").encode("utf-8", "replace"), response) for batch in batches
                   for page_id, url, html, response in batch.itertuples(index=False, name=None))
        for frame in pack_frames(records):
            yield pd.DataFrame({"frame": [frame]})

    # Rows with equal ids may differ in their pages, so the checksum belongs to the key.
    frames = (pages.join(stored.distinct(), ["page_id", "sum"]).select("page_id", "url", "html", "response")
              .mapInPandas(pack, "frame binary"))
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME.decode("ascii")).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        whole = dict.fromkeys(("page_id", "refers_to", "payload_bytes"), "Int64")
        for batch in batches:
            for data in batch["content"]:
                rows: list[tuple] = []
                for record, problem in unpack_frames(data):
                    rows.append((*[None] * (len(columns) - 1), problem) if problem else parse_record(record))
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=columns).astype(whole)
                        rows = []
                yield pd.DataFrame(rows, columns=columns).astype(whole)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInPandas(parse, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and lists the records that the archives hold."""
    path = scratch_path(spark, "archives")
    write_archives(read_corpus(spark, folder, "pages"), path)
    return read_archives(spark, path).drop("payload").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "problem")
