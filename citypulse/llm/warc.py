"""Deterministic sharded WARC archives.

Pages are range-sorted by id and written as WARC 1.1 records, each its own gzip
member. A task starts a new file when the current one reaches the roll size in
compressed bytes. Headers and digests are made anew from the payload. Files are
written under temporary names and renamed when complete; a table of the finished
files, written last, is the manifest, and readers only open files it names. The
same pages always give the same bytes, so a repeated task replaces a file with
its equal.

The first record of a payload to archive is a ``response``; equal payloads become
``revisit`` records that refer to it. The response is the one with the largest
page id.

Defined results:

- A null payload is archived as an empty one; a null url as ``urn:page:ID``.
- Rows that repeat the largest id of their payload are responses too.
- A page without an id is archived last in its file, as a response, and refers
  to nothing.
- No pages give no files and an empty manifest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.tables import Steps, read_corpus

ROLL_BYTES = 64 << 20
# Payload a task writes, up to this many tasks, and ids looked at to place each range.
PART_BYTES = 16 << 20
MOST_PARTS = 10_000
PART_SAMPLE = 40
ARCHIVE_DATE = "2026-01-01T00:00:00Z"
MANIFEST = pa.schema([("file", pa.string()), ("records", pa.int64()), ("file_bytes", pa.int64()), ("file_sha256", pa.string())])
RECORD = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
])


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, occurrence: int = 0) -> str:
    """An id that holds the page id, so that archives can refer to each other's records."""
    number = (1 << 127) if page_id is None else page_id & (1 << 64) - 1
    return f"<urn:uuid:{uuid.UUID(int=number | occurrence << 64)}>"


def _page_of(record_id: str) -> int | None:
    number = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    low = number & (1 << 64) - 1
    return None if number >> 127 else low - (1 << 64) * (low >> 63)


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "".join([f"{first}\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, occurrence: int = 0, date: str = ARCHIVE_DATE) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers and leaves out the payload."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"urn:page:{page_id}",
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Refers-To": _record_id(refers_to),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


class _File:
    """An archive file under a temporary name until it is complete."""

    def __init__(self, store: fs.FileSystem, folder: str, name: str):
        self.store, self.name, self.path = store, name, f"{folder}/{name}"
        self.draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
        self.out = store.open_output_stream(self.draft, compression=None)
        self.digest, self.size, self.records = hashlib.sha256(), 0, 0

    def add(self, data: bytes) -> None:
        member = gzip.compress(data, compresslevel=6, mtime=0)
        self.out.write(member)
        self.digest.update(member)
        self.size += len(member)
        self.records += 1

    def commit(self) -> dict:
        self.out.close()
        self.store.move(self.draft, self.path)
        return {"file": self.name, "records": self.records, "file_bytes": self.size, "file_sha256": self.digest.hexdigest()}


def _write_partition(uri: str, roll_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(uri)
        current, done, before, occurrence = None, 0, object(), 0
        for batch in batches:
            for part, page_id, url, html, refers_to in zip(*map(_values, batch.columns), strict=True):
                occurrence = occurrence + 1 if page_id == before else 0
                before = page_id
                current = current or _File(store, folder, f"pages-{part:05d}-{done:05d}.warc.gz")
                current.add(record(page_id, url, (html or "").encode(), refers_to, occurrence, date))
                if current.size >= roll_bytes:
                    yield pa.RecordBatch.from_pylist([current.commit()], schema=MANIFEST)
                    current, done = None, done + 1
        if current:
            yield pa.RecordBatch.from_pylist([current.commit()], schema=MANIFEST)

    return write


def _values(column: pa.Array) -> Iterator:
    """Python values one at a time, so that only one payload is decoded at once."""
    return (x.as_py() for x in column)


def _in_parts(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Deal ``rows`` to tasks by ranges of ``page_id``, with the range's number as ``part``.

    Spark's own range partitioning samples anew in each run, and files would end
    elsewhere. Here the ranges follow from the pages alone: they split the ids of
    smallest hash evenly. Rows without an id come last.
    """
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    parts = min(MOST_PARTS, math.ceil(size / PART_BYTES))
    sample = pages.where("page_id is not null").select("page_id").orderBy(F.xxhash64("page_id")).limit(PART_SAMPLE * parts)
    ids = sorted(r["page_id"] for r in sample.collect())
    bounds = ids[PART_SAMPLE::PART_SAMPLE] or ids[:1] or [0]
    splits = [-math.inf, *sorted({float(i) for i in bounds}), math.inf]
    ranges = Bucketizer(splits=splits, inputCol="page_id", outputCol="range", handleInvalid="keep")
    return ranges.transform(rows).withColumn("part", F.col("range").cast("int")).repartitionById(len(splits), "part")


def write_archives(pages: DataFrame, uri: str, roll_bytes: int = ROLL_BYTES, date: str = ARCHIVE_DATE) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) below ``uri``, a new folder
    all executors can reach, and return the manifest: one row a file."""
    store, folder = fs.FileSystem.from_uri(uri)
    store.create_dir(f"{folder}/archives", recursive=True)
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", F.col("html"), F.unhex(F.sha1(payload)).alias("digest"))
    # equal payloads: sums per payload combine before the shuffle and carry no text
    copies = pages.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    notes = pages.select("page_id", "digest").join(copies, "digest").where("page_id < kept").distinct()
    # texts and notes meet in one range sort, so each text is shuffled once
    both = pages.select("page_id", "url", "html", "digest", F.lit(None).cast("long").alias("refers_to")).unionByName(
        notes.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "digest", F.col("kept").alias("refers_to"))
        .withColumn("note", F.lit(0)), allowMissingColumns=True,
    )
    ordered = _in_parts(both, pages).sortWithinPartitions(
        F.col("page_id").asc_nulls_last(), "digest", F.col("note").asc_nulls_last(), "url"
    )
    schema = "file string, records long, file_bytes long, file_sha256 string"
    files = ordered.select("part", "page_id", "url", "html", "digest", "refers_to", "note").mapInArrow(
        _with_notes(f"{uri}/archives", roll_bytes, date), schema
    )
    files.write.parquet(f"{uri}/manifest")
    return pages.sparkSession.read.schema(schema).parquet(f"{uri}/manifest")


def _with_notes(uri: str, roll_bytes: int, date: str):
    """Give each page the response its payload refers to; the note precedes its pages."""
    write = _write_partition(uri, roll_bytes, date)

    def resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, refers_to = None, None
        for batch in batches:
            ids, digests, notes, refs = (batch.column(c).to_pylist() for c in ("page_id", "digest", "note", "refers_to"))
            keep, targets = [], []
            for i, (page_id, digest, note, ref) in enumerate(zip(ids, digests, notes, refs, strict=True)):
                if note is not None:
                    key, refers_to = (page_id, digest), ref
                else:
                    keep.append(i)
                    targets.append(refers_to if key == (page_id, digest) else None)
            rows = batch.select(["part", "page_id", "url", "html"]).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(targets, pa.int64())], ["part", "page_id", "url", "html", "refers_to"])

    return lambda batches: write(resolved(batches))


def _fields(stream) -> tuple[str, dict[str, str]]:
    first = stream.readline().decode().strip()
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return first, fields


def read_records(stream, with_payload: bool = True) -> Iterator[dict]:
    """Records of one archive. Raises ``ValueError`` if a digest does not match."""
    while True:
        first, fields = _fields(stream)
        if not first:
            return
        block = stream.read(int(fields["content-length"]))
        stream.read(4)
        if fields["warc-block-digest"] != f"sha1:{sha1_base32(block)}":
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        head, _, payload = block.partition(b"\r\n\r\n")
        size = int(next(x for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")).split(b":")[1])
        revisit = fields["warc-type"] == "revisit"
        if not revisit and fields["warc-payload-digest"] != f"sha1:{sha1_base32(payload)}":
            raise ValueError(f"damaged payload in {fields['warc-record-id']}")
        yield {
            "page_id": _page_of(fields["warc-record-id"]),
            "payload_bytes": size,
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
            "record_type": fields["warc-type"],
            "refers_to": _page_of(fields["warc-refers-to"]) if revisit else None,
            "url": fields["warc-target-uri"],
            "payload": payload if with_payload and not revisit else None,
        }


def read_archives(spark: SparkSession, uri: str, with_payload: bool = True) -> DataFrame:
    """Records of every file the manifest names, a file at a time in each task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(f"{uri}/archives")
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{folder}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, size = [], 0
                    for row in read_records(stream, with_payload):
                        rows.append(row)
                        size += len(row["payload"] or b"") + 200
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=RECORD)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORD)

    files = spark.read.parquet(f"{uri}/manifest").select("file")
    many = max(1, files.count())
    return files.repartition(many, "file").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every landed page, then read the archives back."""
    uri = Steps(spark, "warc").folder
    uri = uri if "://" in uri or uri.startswith("file:") else f"file://{uri}"
    write_archives(read_corpus(spark, data_dir, "pages"), uri)
    return read_archives(spark, uri, with_payload=False).drop("payload", "url")
