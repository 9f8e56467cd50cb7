"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file begins with a version block that names the fields of its record
headers; version 1 has five of them, version 2 ten.  Each record's declared
length leads to the next.  WARC has what ARC lacks, so identifiers, record
types, timestamps in its own form and payload digests are made up for each
record, the same on every run.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMALLEST = 100  # payload bytes from which a repeated payload is stored once
BATCH_BYTES = 8_000_000
GAP = b"\r\n\r\n"
_CONTROL = re.compile("[\x00-\x1f\x7f]")


class ArcRecord(NamedTuple):
    offset: int  # in the uncompressed archive
    fields: dict[str, str]  # by the names of the version block, in lower case
    block: bytes  # HTTP headers and payload, as far as the archive goes

    @property
    def payload(self) -> bytes:
        head, gap, body = self.block.partition(GAP)
        return body if gap and head.startswith(b"HTTP/") else self.block

    def header_number(self, name: str) -> int | None:
        """The whole number in an HTTP header; None without one that fits in 64 bits."""
        found = re.search(rb"(?im)^%b: *(-?\d{1,19})\r?$" % re.escape(name.encode()), self.block.partition(GAP)[0])
        number = int(found[1]) if found else None
        return number if number is not None and -(2**63) <= number < 2**63 else None


def _open(content: bytes) -> BinaryIO:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def arc_records(content: bytes) -> Iterator[ArcRecord]:
    """The records of one ARC file of either version, plain or compressed, without its version block."""
    names: list[str] = []
    archive, at = _open(content), 0
    while line := archive.readline():
        start, at = at, at + len(line)
        if not line.strip():
            continue
        # An old address may hold spaces, so fields are counted from the right.
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", max(len(names), 5) - 1)
        if not values[-1].isdigit():
            raise ValueError(f"no ARC record header at byte {start}: {line[:80]!r}")
        block = archive.read(int(values[-1]))
        at += len(block)
        if values[0].startswith("filedesc://") or not names:
            names = block.decode("utf-8", "replace").splitlines()[1].lower().split(" ")
        else:
            yield ArcRecord(start, dict(zip(names, values, strict=True)), block)


def safe_address(url: str) -> str:
    """An address that fits in one header line: control characters become percent codes."""
    return _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url)


def _record_id(archive: str, offset: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}>"


def _moment(arc_date: str) -> str:
    d = arc_date.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(archive: str, record: ArcRecord, first: dict | None) -> bytes:
    """The WARC form of a record; with ``first``, the earlier record of the same payload, a revisit without the payload."""
    http, payload = record.block.startswith(b"HTTP/"), record.payload
    kind = "revisit" if first else "response" if http else "resource"
    block = record.block[: len(record.block) - len(payload)] if first else record.block
    lines = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {_record_id(archive, record.offset)}",
        f"WARC-Date: {_moment(record.fields['archive-date'])}",
        f"WARC-Target-URI: {safe_address(record.fields['url'])}",
        f"WARC-IP-Address: {record.fields['ip-address']}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        f"Content-Type: {'application/http; msgtype=response' if http else record.fields['content-type']}",
        f"Content-Length: {len(block)}",
    ]
    if first:
        lines[2:2] = [
            "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_record_id(first['archive'], first['offset'])}",
        ]
    return "\r\n".join(lines).encode() + GAP + block


def _archives(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("archive"), "content")


def _in_batches(rows: Iterator[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about BATCH_BYTES from ``(bytes, row)`` pairs."""
    held, size = [], 0
    for weight, row in rows:
        held.append(row)
        size += weight + 200
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, first_by: str | None = None) -> None:
    """Write the ARC archives in folder ``arc_path`` as compressed WARC archives to the new folder ``warc_path``.

    Every file counts as an archive, except those whose names begin with ``_`` or ``.``.
    Of records with equal payloads of at least SMALLEST bytes, the earliest
    (then the first by archive and offset) keeps the payload and the others
    revisit it.  If ``first_by`` names an HTTP header, the record with the smallest
    whole number there comes before all others.  Only digests and places are compared and shuffled by key; an
    archive is rewritten by one task, a record at a time, so archives should be
    of moderate size (up to some hundred MB).  A last record cut short is kept
    as far as it goes.  Files are written and read by Spark's own sources, so
    any storage that Spark reaches will do.
    """
    places = pa.schema({"archive": pa.string(), "offset": pa.int64(), "rank": pa.int64(), "date": pa.string(), "digest": pa.binary()})

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, tuple]]:
            for batch in batches:
                for archive, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    for r in arc_records(content.as_py()):
                        if len(r.payload) >= SMALLEST:
                            rank = r.header_number(first_by) if first_by else None
                            yield 100, (archive, r.offset, rank, r.fields["archive-date"], hashlib.sha256(r.payload).digest())

        return _in_batches(rows(), places)

    archives = _archives(spark, arc_path)
    found = archives.mapInArrow(digests, "archive string, offset long, rank long, date string, digest binary").checkpoint()
    order = F.struct(F.col("rank").isNull(), "rank", "date", "archive", "offset")
    firsts = found.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = found.join(firsts.select("digest", "first"), "digest").where("first.archive != archive or first.offset != offset")
    revisits = again.groupBy("archive").agg(F.collect_list(F.struct("offset", "first.archive", F.col("first.offset").alias("at"))).alias("revisits"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, tuple]]:
            for batch in batches:
                for archive, content, known in zip(*(batch.column(i) for i in range(3)), strict=True):
                    first = {r["offset"]: {"archive": r["archive"], "offset": r["at"]} for r in known.as_py() or ()}
                    for r in arc_records(content.as_py()):
                        made = warc_record(archive.as_py(), r, first.get(r.offset))
                        yield len(made), (made,)

        return _in_batches(rows(), pa.schema({"record": pa.binary()}))

    records = archives.join(revisits, "archive", "left").select("archive", "content", "revisits").mapInArrow(convert, "record binary")
    # Two line ends close a WARC record, which is what separates the rows of a text file here.
    records.select(F.col("record").cast("string")).write.text(warc_path, compression="gzip", lineSep=GAP.decode())


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC archives in a folder.

    Columns: ``record_id``, ``record_type``, ``url``, ``date``, ``http`` (the
    HTTP headers), ``payload_bytes`` and ``payload_digest`` (SHA-256) as read,
    and ``refers_to``, the record whose payload a revisit shares; a revisit's
    own payload is not stored, so its digest is the one declared and its size null.
    """
    schema = pa.schema(
        {c: pa.string() for c in ("record_id", "record_type", "url", "date", "http")}
        | {"payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.string()}
    )

    def records(content: bytes) -> Iterator[tuple[int, tuple]]:
        archive = _open(content)
        while line := archive.readline():
            if not line.strip():
                continue
            fields = {}
            while text := archive.readline().decode("utf-8", "replace").strip():
                name, _, value = text.partition(":")
                fields[name.lower()] = value.strip()
            block = archive.read(int(fields["content-length"]))
            head, gap, body = block.partition(GAP)
            http, payload = (head.decode("latin-1"), body) if gap and head.startswith(b"HTTP/") else ("", block)
            kind = fields["warc-type"]
            stored = kind != "revisit"
            digest = hashlib.sha256(payload).hexdigest() if stored else fields["warc-payload-digest"].removeprefix("sha256:")
            row = (fields["warc-record-id"], kind, fields.get("warc-target-uri"), fields["warc-date"], http)
            yield 500, (*row, len(payload) if stored else None, digest, fields.get("warc-refers-to"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches((r for batch in batches for content in batch.column(0) for r in records(content.as_py())), schema)

    ddl = "record_id string, record_type string, url string, date string, http string, payload_bytes long, payload_digest string, refers_to string"
    return _archives(spark, path).select("content").mapInArrow(read, ddl)
