"""Web archives: write pages as WARC records, index them, and read selected records back.

Writing returns an index with one row per record: file, offset, length, URL and payload digest. Readers
filter that index first; the ranges they need are then sorted, and neighbouring ones are fetched in one read.
Records are separate gzip members, so any of them can be read alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginline.session import work_dir

REVISIT_LEAST_BYTES = 1000
TASK_BYTES = 32 << 20  # of archives that one task reads
READ_BYTES = 1 << 23
GAP_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "page_id long, url string, payload_digest string, record_type string, file string, offset long, length long"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"

INDEX_TYPES = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()), ("record_type", pa.string()),
     ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
)
RECORD_TYPES = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the record holding it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else f"urn:page:{page_id}"
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is not None:
        fields += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    fields += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The page fields of one record; raises ``ValueError`` if its payload does not match its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = fields["WARC-Type"]
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    http_fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return {
        "page_id": _page_number(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": kind,
        "refers_to": _page_number(fields.get("WARC-Refers-To")),
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if kind == "response" else None,
    }


def _page_number(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix("urn:page:")
    return int(number) if number.lstrip("-").isdigit() else None


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: of pages with one payload of enough bytes, all refer to the largest page_id."""
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest"))
    repeated = (
        keyed.where(F.octet_length("html") >= REVISIT_LEAST_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    refers_to = F.when(F.col("page_id") != F.col("holder"), F.col("holder"))
    return keyed.join(repeated, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write every page to WARC files under ``folder`` and return the stored index.

    Null html is an empty payload. Every page row gives a record, also rows that repeat an id or have none.
    Each batch of pages is one file, complete before its index rows leave the task; files of failed attempts
    are never in the index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        for batch in batches:
            name, offset, rows = f"pages-{uuid.uuid4().hex}.warc.gz", 0, []
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                for page in batch.to_pylist():
                    payload = page["html"].encode("utf-8")
                    record = record_bytes(page["page_id"], page["url"], payload, page["refers_to"], date)
                    member = gzip.compress(record, 5, mtime=0)
                    out.write(member)
                    kind = "response" if page["refers_to"] is None else "revisit"
                    digest = hashlib.sha1(payload).hexdigest()
                    rows.append(dict(zip(INDEX_TYPES.names, (page["page_id"], page["url"], digest, kind, name, offset, len(member)))))
                    offset += len(member)
            yield pa.RecordBatch.from_pylist(rows, INDEX_TYPES)

    index = f"{folder}/index"
    mark_revisits(pages).mapInArrow(write, INDEX_SCHEMA).write.parquet(index)
    return pages.sparkSession.read.parquet(index)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that the rows of ``index`` point to, in as many tasks as their bytes call for."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for run in joined_ranges(batch.to_pylist()):
                with store.open_input_file(f"{root}/{run[0]['file']}") as source:
                    start = run[0]["offset"]
                    data = source.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
                parts = (data[r["offset"] - start : r["offset"] - start + r["length"]] for r in run)
                yield pa.RecordBatch.from_pylist([parse_record(gzip.decompress(p)) for p in parts], RECORD_TYPES)

    tasks = (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    ordered = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
    return ordered.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD_SCHEMA)


def joined_ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Runs of sorted index rows near enough to each other to be fetched in one read."""
    run: list[dict] = []
    for row in rows:
        if run:
            end = run[-1]["offset"] + run[-1]["length"]
            apart = row["file"] != run[0]["file"] or row["offset"] - end > GAP_BYTES
            if apart or row["offset"] + row["length"] - run[0]["offset"] > READ_BYTES:
                yield run
                run = []
        run.append(row)
    if run:
        yield run


def archive_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every page, then read all records back: what each holds and which are revisits."""
    folder = folder or work_dir(spark, "archives")
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
