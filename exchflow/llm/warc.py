"""Web pages as WARC archives: written once with an index, read back by coalesced byte ranges.

Archives are standard ``.warc.gz`` files, one gzip member per record, so any WARC reader opens
them.  The index holds each record's archive, offset, length, URL and payload digest; selecting
records is a filter on the index, and only the selected byte ranges are read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.session import read_table, work_folder

REVISIT_BYTES = 100  # shorter payloads are stored again rather than referred to
ARCHIVE_BYTES = 1 << 30  # an archive is closed once it is this long
GAP_BYTES = 64 << 10  # ranges closer than this are read together
READ_BYTES = 8 << 20  # and up to this length
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "archive string, offset long, length long, page_id long, url string, record_type string, payload_digest string"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit record if ``refers_to`` names a page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    packer = zlib.compressobj(wbits=31)
    text = "\r\n".join(head).encode("utf-8", "surrogatepass")
    return packer.compress(text + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def decode_record(data: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA`` of one gzip member; a revisit has no payload of its own."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    said = dict(line.split(": ", 1) for line in http.decode("ascii").split("\r\n")[1:])
    number = lambda name: int(value) if (value := fields.get(name, "")[len(RECORD_ID) + 1 : -1]) else None
    full = fields["WARC-Type"] == "response"
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": len(payload) if full else int(said["Content-Length"]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if full else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if full else None,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) into archives in ``folder``; return the index.

    Of the rows with equal payloads of ``REVISIT_BYTES`` or more, the one with the smallest page_id
    is stored whole and the others refer to it.  A null html is an empty payload; a null page_id is
    written and referred to by nobody.  Each task writes archives of its own under new names, and
    the index, stored in ``folder/index``, lists those of the attempts that succeeded: a task that
    runs again leaves an unlisted file and no double record.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    copied = (
        rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    rows = rows.join(copied, "digest", "left").select(
        "page_id", "url", F.col("html").cast("binary").alias("payload"), "digest",
        F.when(F.col("first") != F.coalesce("page_id", F.lit(-1)), F.col("first")).alias("refers_to"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        out, name, at = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, payload, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                record = encode_record(page_id, url, payload, digest, refers_to, date)
                out.write(record)
                index.append((name, at, len(record), page_id, url, "response" if refers_to is None else "revisit", digest))
                at += len(record)
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index, strict=True), INDEX_TYPES, strict=True)], INDEX_NAMES)
        if out is not None:
            out.close()

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    rows.mapInArrow(run, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
INDEX_NAMES, INDEX_TYPES = zip(*((n, ARROW[t]) for n, t in (f.split() for f in INDEX_SCHEMA.split(", "))), strict=True)
RECORD_NAMES, RECORD_TYPES = zip(*((n, ARROW[t]) for n, t in (f.split() for f in RECORD_SCHEMA.split(", "))), strict=True)


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that the index rows ``selected`` name, with the fields of ``RECORD_SCHEMA``.

    The rows are sorted by archive and offset, and ranges that lie close together are read at once.
    """

    def reads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
        name, ranges = None, []
        for batch in batches:
            for archive, offset, length in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                end = ranges[-1][0] + ranges[-1][1] if ranges else 0
                if archive != name or offset - end > GAP_BYTES or offset + length - ranges[0][0] > READ_BYTES:
                    if ranges:
                        yield name, ranges
                    name, ranges = archive, []
                ranges.append((offset, length))
        if ranges:
            yield name, ranges

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        opened, name = None, None
        for archive, ranges in reads(batches):
            if archive != name:
                opened, name = store.open_input_file(f"{path}/{archive}"), archive
            start = ranges[0][0]
            data = opened.read_at(ranges[-1][0] + ranges[-1][1] - start, start)
            found = [decode_record(data[offset - start : offset - start + length]) for offset, length in ranges]
            yield pa.RecordBatch.from_arrays([pa.array([x[n] for x in found], t) for n, t in zip(RECORD_NAMES, RECORD_TYPES, strict=True)], RECORD_NAMES)

    tasks = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = selected.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return ordered.sortWithinPartitions("archive", "offset").mapInArrow(run, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole ``pages`` table, read every record back and report its payload and kind."""
    folder = work_folder(spark, "warc")
    index = write_archives(read_table(spark, root, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
