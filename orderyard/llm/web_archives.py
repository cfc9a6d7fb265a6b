"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file begins with a version block that says which header line its
records have: version 1 ends the line with the record's length after address,
date and type; version 2 has result code, checksum, location, offset and file
name in between.  Records are found by these declared lengths alone.  Each one
becomes a WARC record with an identifier made from file name and offset, an ISO
timestamp, a type and a SHA-1 digest.

Of captures with the same payload one keeps it; the others become short revisit
records that refer to it.  Archives are read and written through Spark, so they
may lie in any store, and one task handles one archive file at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.llm.stash import lookup, stash

# Captures in one WARC file, and the end of every record.
RECORDS_PER_FILE = 4_000
RECORD_END = "\r\n\r\n"

# Payloads shorter than this are always kept.
LEAST_SHARED = 1_000

# Archive files whose revisits may be sent to every task.
LOOKUP_FILES = 10_000

# Fields of the header line that follow the address, by ARC version.
ARC_FIELDS = {b"1": 4, b"2": 9}

CAPTURES = ("path string, offset bigint, id string, uri string, date string,"
            " size bigint, digest string, rank bigint")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files of a folder as path and content, one row each."""
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def _plain(content: bytes) -> bytes:
    """Content of an archive file, unpacked if it is gzip (many members too)."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts) if parts else content


def arc_records(content: bytes) -> Iterator[tuple[int, dict, bytes]]:
    """Offset, header fields and content of every record of an ARC file.

    A last record shorter than its declared length is marked as truncated.  A
    line that is no header of the file's version is an error.
    """
    fields, at = ARC_FIELDS[b"1"], 0
    while True:
        while content[at:at + 1] in (b"\n", b"\r"):
            at += 1
        if at >= len(content):
            return
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)].rstrip(b"\r")
        first = line.startswith(b"filedesc:")
        parts = line.rsplit(b" ", 4 if first and line.count(b" ") < 9 else fields)
        if len(parts) < 5 or not parts[-1].isdigit() or end < 0:
            raise ValueError(f"no ARC header at offset {at}: {line[:80]!r}")
        body = content[end + 1:end + 1 + int(parts[-1])]
        if first:
            fields = ARC_FIELDS[body[:1]]
        else:
            yield at, {"uri": parts[0].decode("utf-8", "replace"),
                       "ip": parts[1].decode("ascii", "replace"),
                       "date": iso_date(parts[2].decode("ascii", "replace")),
                       "type": parts[3].decode("ascii", "replace"),
                       "truncated": len(body) < int(parts[-1])}, body
        at = end + 1 + int(parts[-1])


def iso_date(digits: str) -> str:
    """ISO timestamp of an ARC date; missing parts take their least value."""
    if not re.fullmatch(r"\d{4,14}", digits):
        digits = "1970"
    d = digits + "00000101000000"[len(digits):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """HTTP head (with its empty line) and payload; no head if it isn't HTTP."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    end = re.search(rb"\r?\n\r?\n", body)
    return (body[:end.end()], body[end.end():]) if end else (body, b"")


def _rank(head: bytes, name: str) -> int | None:
    found = re.search(rb"(?im)^%s:[ \t]*(-?\d+)[ \t]*\r?$" % re.escape(name.encode()),
                      head)
    return int(found[1]) if found else None


def _record_id(path: str, offset: int) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{path.rpartition('/')[2]}#{offset}"))


def _captures(rank_header: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                path, rows = path.as_py(), []
                for offset, header, body in arc_records(_plain(content.as_py())):
                    head, payload = split_http(body)
                    rows.append((path, offset, _record_id(path, offset), header["uri"],
                                 header["date"], len(payload),
                                 hashlib.sha1(payload).hexdigest(),
                                 _rank(head, rank_header)))
                if rows:
                    kinds = [pa.string(), pa.int64(), *[pa.string()] * 3, pa.int64(),
                             pa.string(), pa.int64()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)],
                        names=[f.split()[0] for f in CAPTURES.split(", ")])
    return scan


def revisits(captures: DataFrame, least: int) -> DataFrame:
    """Per archive file, the captures whose payload another capture keeps.

    The capture with the largest rank keeps it; a missing rank is smallest.
    """
    large = captures.filter(F.col("size") >= least)
    order = F.struct("rank", "path", "offset")
    kept = (large.groupBy("digest").agg(
        F.count("*").alias("n"), F.max(order).alias("top"),
        F.max_by(F.struct("id", "uri", "date"), order).alias("kept"))
        .filter("n > 1").drop("n"))
    return (large.join(kept, "digest").filter("id != kept.id")
            .groupBy("path").agg(F.collect_list(F.struct(
                "offset", "kept.id", "kept.uri", "kept.date")).alias("revisits")))


def _record(fields: dict[str, str | int | None], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None),
             f"Content-Length: {len(block)}"]
    return "\r\n".join([*lines, "", ""]).encode() + block


def _converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """WARC records of ARC files, with an information record for each new file."""
    written = 0
    for batch in batches:
        for path, content, revisited in zip(*batch.columns, strict=True):
            path, out, size = path.as_py(), [], 0
            shared = {r["offset"]: r for r in revisited.as_py() or ()}
            for offset, header, body in arc_records(_plain(content.as_py())):
                if written % RECORDS_PER_FILE == 0:
                    part = f"{TaskContext.get().partitionId()}-{written}"
                    out.append(_record({
                        "WARC-Type": "warcinfo", "WARC-Date": header["date"],
                        "WARC-Record-ID": f"<urn:uuid:{_record_id(path + part, 0)}>",
                        "Content-Type": "application/warc-fields"},
                        b"format: WARC File Format 1.1\r\n"))
                    written += 1
                out.append(_capture(path, offset, header, body, shared.get(offset)))
                written += 1
                size += len(out[-1])
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())],
                                                     names=["record"])
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())],
                                                 names=["record"])


def _capture(path: str, offset: int, header: dict, body: bytes,
             kept: dict | None) -> bytes:
    head, payload = split_http(body)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {"WARC-Type": "response" if head else "resource",
              "WARC-Target-URI": header["uri"], "WARC-Date": header["date"],
              "WARC-Record-ID": f"<urn:uuid:{_record_id(path, offset)}>",
              "WARC-IP-Address": header["ip"],
              "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": ("application/http; msgtype=response" if head
                               else header["type"]),
              "WARC-Truncated": "length" if header["truncated"] else None}
    if kept:
        # The length of the payload isn't in the block of a revisit.
        fields |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE,
                   "WARC-Refers-To": f"<urn:uuid:{kept['id']}>",
                   "WARC-Refers-To-Target-URI": kept["uri"],
                   "WARC-Refers-To-Date": kept["date"],
                   "WARC-Payload-Length": len(payload)}
        return _record(fields, head)
    return _record(fields, body)


def convert_arc(spark: SparkSession, arc_folder: str, warc_folder: str,
                rank_header: str, least: int = LEAST_SHARED) -> None:
    """Write the captures of all ARC files of a folder as gzipped WARC files.

    Captures with equal payloads of at least ``least`` bytes share the payload
    of the one with the largest number in the HTTP header ``rank_header``.
    """
    archives = read_archives(spark, arc_folder)
    captures = stash(archives.mapInArrow(_captures(rank_header), CAPTURES), "captures")
    shared = lookup(stash(revisits(captures, least), "revisits"), LOOKUP_FILES)
    (archives.join(shared, "path", "left").select("path", "content", "revisits")
     .mapInArrow(_converted, "record binary")
     .select(F.col("record").cast("string")).write
     .option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(warc_folder))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in small letters) and block of every WARC record."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in
                  (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, content[end + 4:at]


def _read_captures(rank_header: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in warc_records(_plain(content.as_py())):
                    if fields["warc-type"] == "warcinfo":
                        continue
                    head, payload = split_http(block)
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    if fields["warc-type"] == "revisit":
                        size = int(fields["warc-payload-length"])
                        digest = base64.b32decode(
                            fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    rows.append((fields["warc-record-id"], fields["warc-type"],
                                 fields["warc-target-uri"], fields["warc-date"],
                                 fields.get("warc-refers-to"), digest, size,
                                 _rank(head, rank_header)))
                if rows:
                    kinds = [*[pa.string()] * 6, pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)],
                        names=["id", "type", "uri", "date", "refers_to", "digest",
                               "size", "rank"])
    return read


def read_captures(spark: SparkSession, warc_folder: str, rank_header: str) -> DataFrame:
    """What the WARC files of a folder hold, one row for each capture.

    Columns: id, type, uri, date, refers_to (a record's id), digest (SHA-1 of
    the payload, hexadecimal), size (of the payload) and rank.
    """
    return read_archives(spark, warc_folder).mapInArrow(
        _read_captures(rank_header), "id string, type string, uri string, date string,"
        " refers_to string, digest string, size bigint, rank bigint")
