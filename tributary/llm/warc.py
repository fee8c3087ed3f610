"""Web archives in Zstandard: one WARC record per frame, behind a dictionary in a leading skippable frame.

An archive is a row (name, content) of bounded size, as ``spark.read.format("binaryFile")``
also returns it.  So archives can lie in any store that Spark reads, and each is written
or decoded by one task.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import read_table, written

DICTIONARY_FRAME = 0x184D2A5D
FRAME = 0xFD2FB528
END = b"\r\n\r\n"
LEAST_REVISIT = 1000
ARCHIVE_BYTES = 4 << 20
BATCH_CONF, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20  # a Python worker holds few pages at once
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, uri string, refers_to string, payload binary, "
           "payload_bytes long, payload_digest string")


def with_revisits(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """``(page_id, url, payload, digest, refers_to)``: of equal payloads, the largest page_id is kept.

    The others refer to it.  Payloads below ``least`` bytes are always kept.  A null html is
    an empty payload.  Rows that share the largest page_id of a group are all kept.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    kept = rows.where(F.octet_length("payload") >= least).groupBy("digest").agg(
        F.max("page_id").alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return rows.join(kept, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("_kept") != F.col("page_id"), F.col("_kept")).alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers of its page, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    uri = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + END + block + END


def archive(records: list[bytes]) -> bytes:
    """An archive of records: the dictionary frame, then a frame for each record.

    The dictionary is made from the records themselves; few or tiny ones do without.
    """
    try:
        words = zstandard.train_dictionary(32 << 10, [r[:16 << 10] for r in records[:256]])
    except zstandard.ZstdError:
        words = None
    pack = zstandard.ZstdCompressor(level=3, dict_data=words, write_checksum=True)
    head = b"" if words is None else struct.pack("<II", DICTIONARY_FRAME, len(words.as_bytes())) + words.as_bytes()
    return head + b"".join(map(pack.compress, records))


def frames(content: bytes, at: int) -> Iterator[bytes]:
    """The frames from position ``at`` on; their lengths follow from the headers of their blocks."""
    while at < len(content):
        head = content[at:at + 18]
        if len(head) < 5 or struct.unpack_from("<I", head)[0] != FRAME:
            raise ValueError(f"no Zstandard frame at byte {at}")
        end, last = at + zstandard.frame_header_size(head), False
        while not last:
            if end + 3 > len(content):
                raise ValueError(f"frame at byte {at} is cut short")
            block = int.from_bytes(content[end:end + 3], "little")
            last = bool(block & 1)
            end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
        end += 4 * zstandard.get_frame_parameters(head).has_checksum
        if end > len(content):
            raise ValueError(f"frame at byte {at} is cut short")
        yield content[at:end]
        at = end


def parse(data: bytes) -> tuple:
    """Fields of one record in the order of :data:`RECORDS`; ValueError if header, lengths or digest are wrong."""
    head, found, rest = data.partition(END)
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.[01]", first) or any(":" not in x for x in lines):
        raise ValueError("not a WARC record")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not fields.get("content-length", "").isdecimal() or rest[int(fields["content-length"]):] != END:
        raise ValueError("Content-Length and the record's length differ")
    http, found, payload = rest[:-len(END)].partition(END)
    stated = re.search(rb"(?im)^Content-Length:\s*(\d+)\s*$", http)
    if not found or not stated:
        raise ValueError("no HTTP header with a length")
    digest, size = fields.get("warc-payload-digest", "").removeprefix("sha1:"), int(stated[1])
    response = fields.get("warc-type") == "response"
    if response and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError("payload differs from its stated length or digest")
    name = lambda key: fields.get(key, "").strip("<>").removeprefix("urn:page:") or None
    return (name("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri") or None,
            name("warc-refers-to"), payload if response else None, size, digest)


def records(content: bytes) -> Iterator[tuple]:
    """All records of an archive, each checked."""
    words, at = None, 0
    if len(content) >= 8:
        magic, size = struct.unpack_from("<II", content)
        if magic == DICTIONARY_FRAME:
            words, at = content[8:8 + size], 8 + size
            if words[:4] == struct.pack("<I", FRAME):  # the dictionary may itself be compressed
                words = zstandard.ZstdDecompressor().decompress(words, max_output_size=64 << 20)
            words = zstandard.ZstdCompressionDict(words)
    unpack = zstandard.ZstdDecompressor(dict_data=words)
    for frame in frames(content, at):
        yield parse(unpack.decompressobj().decompress(frame))


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", size: int = ARCHIVE_BYTES) -> DataFrame:
    """``(name, content)``: archives of about ``size`` bytes before compression, from :func:`with_revisits` rows."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, length = [], 0

        def full() -> pd.DataFrame:
            content = archive(held)
            return pd.DataFrame({"name": [f"{hashlib.sha1(content).hexdigest()}.warc.zst"], "content": [content]})

        for batch in batches:
            whole = lambda column: [None if pd.isna(x) else int(x) for x in batch[column]]
            for page in zip(whole("page_id"), batch["url"], batch["payload"], batch["digest"], whole("refers_to")):
                held.append(record(*page, date))
                length += len(held[-1])
                if length >= size:
                    yield full()
                    held, length = [], 0
        if held:
            yield full()

    pages.sparkSession.conf.set(BATCH_CONF, str(BATCH_BYTES))
    return pages.mapInPandas(pack, "name string, content binary")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of archives ``(content)``; a broken archive fails the query with the reason."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORDS.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                yield pd.DataFrame(list(records(content)), columns=names)

    archives.sparkSession.conf.set(BATCH_CONF, str(BATCH_BYTES))
    return archives.select("content").mapInPandas(unpack, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives in the shared folder, read the archives back, and describe each record."""
    pages = with_revisits(read_table(spark, folder, "pages"))
    stored = written(write_archives(pages), "archives")
    return read_archives(stored).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
