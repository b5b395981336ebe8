"""Convert legacy ARC web archives to WARC records and read WARC archives back.

An ARC file opens with a version block that says which fields its header lines have;
each record is one header line, the declared number of bytes and a line feed. The
converter synthesises what WARC adds: record identifiers (from the archive and the
record's offset, so a rerun gives the same ones), ISO timestamps, record types and
payload digests. Records with equal payloads of at least ``MIN_REVISIT_BYTES`` keep
the payload once: the one of the greatest archive id (then offset) is the response,
the others are revisits that name it.

A null or empty archive has no records. A record cut off by the end of its archive
keeps the bytes that are there and is marked truncated; a header line that can't be
read ends its archive. Archives that repeat an id are told apart by their content, which
is part of every record identifier too; archives without an id keep all their payloads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.batches import map_slices
from jobsift.session import work_path

MIN_REVISIT_BYTES = 1000

# Fields of a header line by the version that the first record's body states.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}


class ArcRecord(NamedTuple):
    offset: int
    url: str
    ip: str
    date: str
    mime: str
    head: bytes
    payload: bytes
    truncated: bool


def header_fields(line: bytes, version: bytes) -> dict[str, str] | None:
    """The named fields of a header line, or None if it isn't one; a URL may hold spaces."""
    names = ARC_FIELDS[version]
    values = line.decode("utf-8", "replace").rsplit(" ", len(names) - 1)
    fields = dict(zip(names, values)) if len(values) == len(names) else {}
    return fields if fields.get("length", "").isdecimal() and fields["date"].isdecimal() else None


def parse_arc(data: bytes | None) -> Iterator[ArcRecord]:
    """Records of one ARC archive, the version block included."""
    at, version, data = 0, b"1", data or b""
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)]
        if at == 0:  # the first line's own version is known only from the block it heads
            body = data[end + 1:end + 2]
            version = body if body in ARC_FIELDS else b"1"
        fields = header_fields(line, version) or (header_fields(line, b"1") if at == 0 else None)
        if end < 0 or fields is None:
            return
        start, length = end + 1, int(fields["length"])
        block = data[start:start + length]
        split = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
        split = 0 if split == 3 else split
        yield ArcRecord(at, fields["url"], fields["ip"], fields["date"], fields["mime"], block[:split], block[split:], len(block) < length)
        at = start + length + 1


def timestamp(date: str) -> str:
    """``YYYYMMDDhhmmss``, shorter dates filled up, as an ISO time in UTC."""
    d = date[:14] + "00000101000000"[len(date[:14]):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def record_type(record: ArcRecord) -> str:
    if record.url.startswith("filedesc:"):
        return "warcinfo"
    return "response" if record.head else "resource"


def record_id(archive: str, offset: int) -> str:
    return f"<urn:arc:{archive}:{offset}>"


def warc_record(archive: str, record: ArcRecord, refers_to: str | None) -> bytes:
    """The WARC form of an ARC record; with ``refers_to`` a revisit without payload."""
    digest = base64.b32encode(hashlib.sha1(record.payload).digest()).decode()
    kind = "revisit" if refers_to else record_type(record)
    block = record.head if refers_to else record.head + record.payload
    lines = [
        "WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id(archive, record.offset)}",
        f"WARC-Date: {timestamp(record.date)}", f"WARC-Target-URI: {record.url}", f"WARC-IP-Address: {record.ip}",
        f"Content-Type: {'application/http; msgtype=response' if record.head else record.mime}",
        f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(record.payload)}",
        *(["WARC-Truncated: length"] if record.truncated else []),
        *([f"WARC-Refers-To: {refers_to}", "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"] if refers_to else []),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of a WARC archive, compressed record by record or plain."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        start = end + 4
        at = start + int(headers["Content-Length"])
        yield headers, data[start:at]
        at += 4


def payload_facts(archives: DataFrame) -> DataFrame:
    """Archive id, hash of the archive, offset, payload digest and size of each record that may be a response."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [
            (archive, of, r.offset, hashlib.sha1(r.payload).digest(), len(r.payload))
            for archive, of, content in zip(*(batch[c].to_pylist() for c in ("archive_id", "of", "content")))
            for r in parse_arc(content) if len(r.payload) >= MIN_REVISIT_BYTES and record_type(r) == "response"
        ]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], k) for i, k in enumerate(kinds)], ["archive_id", "of", "offset", "digest", "size"])

    return map_slices(archives, run, "archive_id long, of long, offset long, digest binary, size long")


def revisits(archives: DataFrame) -> DataFrame:
    """Per archive, the offsets of its revisit records with the identifier each refers to.

    Copies of one payload are counted before the shuffle; only payloads that occur
    more than once are joined back.
    """
    facts = payload_facts(archives)
    shared = (
        facts.groupBy("digest", "size")
        .agg(F.max(F.struct("archive_id", "offset", "of")).alias("kept"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    return (
        facts.join(shared, ["digest", "size"])
        .where("archive_id != kept.archive_id or offset != kept.offset or of != kept.of")
        .groupBy("archive_id", "of")
        .agg(F.collect_list(F.struct("offset", F.format_string("<urn:arc:%d:%d:%d>", "kept.archive_id", "kept.of", "kept.offset").alias("refers_to"))).alias("revisits"))
    )


def convert(archives: DataFrame, id_column: str = "archive_id", content_column: str = "content") -> DataFrame:
    """WARC archives (``archive_id`` long, ``content`` binary, gzip members) of ARC archives."""
    content = F.col(f"`{content_column}`")
    source = archives.select(F.col(f"`{id_column}`").cast("long").alias("archive_id"), F.xxhash64(content).alias("of"), content.alias("content"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = []
        for archive, of, content, known in zip(*(batch[c].to_pylist() for c in ("archive_id", "of", "content", "revisits"))):
            refers = {x["offset"]: x["refers_to"] for x in known or ()}
            made.append(b"".join(gzip.compress(warc_record(f"{archive}:{of}", r, refers.get(r.offset)), 1, mtime=0) for r in parse_arc(content)))
        return pa.RecordBatch.from_arrays([batch["archive_id"], pa.array(made, pa.binary())], ["archive_id", "content"])

    return map_slices(source.join(revisits(source), ["archive_id", "of"], "left"), run, "archive_id long, content binary")


def store(archives: DataFrame) -> DataFrame:
    """Write archives below the shared work folder and return the stored table."""
    path = work_path(archives.sparkSession, "archives")
    archives.write.parquet(path)
    return archives.sparkSession.read.parquet(path)


def read_records(archives: DataFrame) -> DataFrame:
    """Records of stored WARC archives, payload facts checked against the bytes.

    Columns: archive_id, record_id, record_type, url, date, payload_bytes,
    payload_digest (hex SHA-1) and refers_to (the archive id of a revisit's response).
    """
    columns = ("archive_id", "record_id", "record_type", "url", "date", "payload_bytes", "payload_digest", "refers_to")
    kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64())

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for archive, content in zip(batch["archive_id"].to_pylist(), batch["content"].to_pylist()):
            for h, block in parse_warc(content):
                digest = base64.b32decode(h["WARC-Payload-Digest"].removeprefix("sha1:"))
                payload = block[block.find(b"\r\n\r\n") + 4:] if h["WARC-Type"] == "response" else block
                if h["WARC-Type"] != "revisit" and hashlib.sha1(payload).digest() != digest:
                    raise ValueError(f"payload of {h['WARC-Record-ID']} doesn't match its digest")
                kept = re.match(r"<urn:arc:(-?\d+):", h.get("WARC-Refers-To", ""))
                rows.append((archive, h["WARC-Record-ID"], h["WARC-Type"], h["WARC-Target-URI"], h["WARC-Date"], int(h["X-Payload-Length"]), digest.hex(), int(kept[1]) if kept else None))
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], k) for i, k in enumerate(kinds)], list(columns))

    return map_slices(archives, run, "archive_id long, record_id string, record_type string, url string, date string, payload_bytes long, payload_digest string, refers_to long")
