"""Write pages as WARC archives and read archives back, damaged ones included."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A gzip member that holds nothing. Put between members it leaves the archive's content unchanged.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
DATE = "2026-01-01T00:00:00Z"
#: Blocks of records in one file, and parts that the copies of one page are spread over.
BLOCKS, PARTS = 16, 64

RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary, archive string, gap_start long, gap_bytes long, gap_reason string")
_VERSION = re.compile(rb"WARC/1\.\d\r\n")
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.\d\r\n")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One WARC record. A revisit keeps the response's headers, payload length included, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind, block = ("response", http + payload) if refers_to is None else ("revisit", http)
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            f"WARC-Block-Digest: sha1:{payload_digest(block)}", "Content-Type: application/http; msgtype=response"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def inflate(data: bytes, start: int) -> tuple[bytes, int, str]:
    """What the gzip member at ``start`` holds up to any damage, the position after it, and the damage."""
    unpacker, parts, at = zlib.decompressobj(31), [], start
    while not unpacker.eof:
        if at >= len(data):
            return b"".join(parts), at, "member cut short"
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(data[at:at + 65536]))
        except zlib.error as e:
            # A failed call returns nothing: go up to the damage byte by byte.
            try:
                while True:
                    parts.append(before.decompress(data[at:at + 1]))
                    at += 1
            except zlib.error:
                return b"".join(parts), at, str(e)
        at += 65536
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data), ""


def parse(data: bytes, start: int = 0) -> tuple[dict, int]:
    """The checked record at ``start`` and the position after it; raises ValueError on any damage."""
    head_end = data.find(b"\r\n\r\n", start)
    if not _VERSION.match(data, start) or head_end < 0:
        raise ValueError("no record header")
    lines = data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = head.get("content-length", "")
    if not length.isdecimal():
        raise ValueError("no content length")
    block = data[head_end + 4:head_end + 4 + int(length)]
    after = head_end + 4 + int(length)
    if data[after:after + 4] != b"\r\n\r\n":
        raise ValueError("record cut short")
    if (digest := head.get("warc-block-digest")) and digest != "sha1:" + payload_digest(block):
        raise ValueError("digest differs")
    return head | {"block": block}, after + 4


def sound_records(content: bytes, damage: str) -> tuple[list[dict], str]:
    """The sound records in a member's content, and the first damage.

    In a damaged member only a digest shows that a record is sound.
    """
    found, at = [], 0
    while at < len(content):
        try:
            item, after = parse(content, at)
            if damage and "warc-block-digest" not in item:
                raise ValueError("no digest in a damaged member")
            found.append(item)
            at = after
        except ValueError as e:
            damage = damage or str(e)
            following = _VERSION.search(content, at + 1)
            at = following.start() if following else len(content)
    return found, damage


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | str]]:
    """Every sound record and every damaged range of an archive as ``(start, end, found)``.

    ``found`` is the record's headers and block, or the reason why a range is damaged. After a
    failed check the search goes on at the next gzip member or version line that holds a sound
    record, inside a member in its inflated content, so damage costs the records it touches and no
    others. The range of a damaged member is the whole member, sound records in it included.
    """
    at, bad, reason = 0, None, ""
    taken, taken_to = [], 0
    while at < len(data):
        if data.startswith(b"\x1f\x8b\x08", at):
            content, after, broken = inflate(data, at)
            found, damage = sound_records(content, broken)
            if broken and found:
                taken, taken_to = found, after
        else:
            try:
                item, after = parse(data, at)
                # A damaged member may hold its records uncompressed: they are read already.
                found, damage, broken = [item], "", ""
                if at < taken_to and item in taken:
                    at = after
                    continue
            except ValueError as e:
                found, damage = [], str(e)
                broken = damage
        if damage and bad is None:
            bad, reason = at, damage
        elif not damage and bad is not None:
            yield bad, at, reason
            bad = None
        for item in found:
            yield at, after, item
        if broken:
            following = _START.search(data, at + 1)
            after = following.start() if following else len(data)
        at = after
    if bad is not None:
        yield bad, len(data), reason


def _page_number(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def _row(archive: str, start: int, end: int, found: dict | str) -> dict:
    row = dict.fromkeys(c.split()[0] for c in RECORDS.split(", ")) | {"archive": archive}
    if isinstance(found, str):
        return row | {"gap_start": start, "gap_bytes": end - start, "gap_reason": found}
    http, _, payload = found["block"].partition(b"\r\n\r\n")
    length = re.search(rb"(?i)content-length: *(\d+)", http)
    kind = found.get("warc-type")
    return row | {"page_id": _page_number(found.get("warc-record-id")), "url": found.get("warc-target-uri"),
                  "record_type": kind, "refers_to": _page_number(found.get("warc-refers-to")),
                  "payload_digest": found.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                  "payload_bytes": int(length[1]) if length else len(payload),
                  "payload": None if kind == "revisit" else payload}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in RECORDS.split(", ")])
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            rows, held = [], 0
            for start, end, found in salvage(content.as_py()):
                rows.append(_row(path, start, end, found))
                held += len(rows[-1]["payload"] or b"")
                if held > 1 << 22 or len(rows) >= 5000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def _write(block_bytes: int):
    """Rows as gzip members, joined to blocks of about ``block_bytes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0
        for batch in batches:
            for i, u, p, r in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                block.append(member(record(i.as_py(), u.as_py(), p.as_py() or b"", r.as_py())))
                held += len(block[-1])
                if held >= block_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(block)], pa.binary())], ["block"])
                    block, held = [], 0
        if block:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(block)], pa.binary())], ["block"])
    return run


def write_archives(pages: DataFrame, path: str, file_bytes: int = 64 << 20) -> None:
    """Write every row of ``page_id, url, html`` as a WARC record into gzip archives under ``path``.

    Of pages with equal html the one with the largest page_id is the response; the others are
    revisits that refer to it. Null html is an empty payload, and rows without a page_id are always
    responses. Other columns are ignored. A reader loads whole files: they end at about ``file_bytes``,
    and only records larger than a sixteenth of that can make one longer.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    # The copies of a very common page are joined in parts, so no task gets them all with their payload.
    digests = (rows.withColumn("digest", F.sha1("payload"))
               .withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(PARTS))))
    copies = Window.partitionBy("digest")
    repeated = (digests.groupBy("digest", "part").agg(F.max("page_id").alias("top"), F.count("*").alias("n"))
                .select("digest", "part", F.max("top").over(copies).alias("first"), F.sum("n").over(copies).alias("n"))
                .where("n > 1").drop("n"))
    (digests.join(repeated, ["digest", "part"], "left")
     .withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))
     .select("page_id", "url", "payload", "refers_to").mapInArrow(_write(file_bytes // BLOCKS), "block binary")
     # The text writer puts a separator after each row as it is; rows pass as raw bytes.
     .select(F.col("block").cast("string").alias("value"))
     .write.option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", BLOCKS).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All sound records of the archives under ``path`` and one row for each damaged range.

    Gzip and plain archives may be mixed. Records fill the first columns; rows with ``gap_bytes``
    describe quarantined bytes by archive, start, length and reason. A revisit has no payload, but
    the digest and length of the full one.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", "content").mapInArrow(_read, RECORDS))
