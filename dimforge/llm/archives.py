"""WARC archives of web pages with a two-level capture index.

Captures are written in the order of their keys: the host reversed, then path
and query (``http://www.example.com/a`` is ``com,example,www)/a``). An index
block holds the sorted entries of consecutive captures, compressed; the
directory keeps the first and last key of each block. A lookup searches the
directory, reads one block, searches it and reads just the record's bytes.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.scratch import Scratch, open_store

CAPTURES = "page_id long, url string, key string, payload_digest string, payload_bytes long, record binary"
DIRECTORY = ("first_key string, last_key string, captures long, index string, index_at long, index_bytes long, "
             "archive string, archive_at long, archive_bytes long")
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def capture_key(url: str | None) -> str:
    """Reversed host, then path and query; a text that is no URL is its own key."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    where = ",".join(reversed(host.split("."))) + (f":{port}" if port else "")
    return f"{where}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def warc_record(page_id: int | None, url: str | None, digest: str, size: int, payload: bytes | None,
                refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response with its payload, or (payload None) a revisit without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": "" if page_id is None else page_id,
        "Page-URL": json.dumps(url),
    }
    if payload is None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_id(refers_to, digest),
                   "Refers-To-Page-ID": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 4, mtime=0)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields of an uncompressed record, with the HTTP ones, and its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    fields |= {f"HTTP-{k}": v for k, v in (line.split(": ", 1) for line in http.decode().split("\r\n")[1:])}
    return fields, payload


def split_records(data: bytes) -> Iterator[bytes]:
    """The uncompressed records of consecutive compressed members."""
    while data:
        member = zlib.decompressobj(31)
        yield member.decompress(data) + member.flush()
        data = member.unused_data


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, date: str | None = None, block_captures: int = 3000,
                   block_bytes: int = 1 << 24, archive_bytes: int = 1 << 30, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html); returns the index directory.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is stored whole and the others refer to it; repeated rows of
    that page are stored whole as well. A null html is an empty payload, and
    pages without an id refer to others but are referred to only by each other.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    run = Scratch(pages.sparkSession, "archives")

    def capture(batches):
        for batch in batches:
            rows = []
            for page, url, html in zip(*(c.to_pylist() for c in batch.columns)):
                payload = html or b""
                digest = payload_digest(payload)
                rows.append((page, url, capture_key(url), digest, len(payload),
                             warc_record(page, url, digest, len(payload), payload, None, date)))
            columns = zip(*rows) if rows else [[]] * 6
            types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             [f.split()[0] for f in CAPTURES.split(", ")])

    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("binary"))
    captures = run.save(source.mapInArrow(capture, CAPTURES), "captures")
    shared = (captures.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest")
              .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Each revisit is told by a narrow row that sorts before its capture, so that no join moves the records.
    none = {"url": F.lit(None).cast("string"), "payload_bytes": F.lit(None).cast("long"), "record": F.lit(None).cast("binary")}
    revisits = (captures.select("key", "page_id", "payload_digest").join(shared.where("holder IS NOT NULL"), "payload_digest")
                .where(~F.col("page_id").eqNullSafe(F.col("holder"))).distinct().withColumns(none))
    ordered = (captures.withColumn("holder", F.lit(None).cast("long")).unionByName(revisits)
               .repartitionByRange("key", "page_id")
               .sortWithinPartitions("key", "page_id", "payload_digest", F.col("record").isNotNull()))

    def write(batches):
        name = uuid.uuid4().hex
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        number, out, index, at, index_at, entries, begin, told = 0, None, None, 0, 0, [], 0, None

        def close_block():
            nonlocal index_at
            data = zlib.compress(json.dumps(entries).encode(), 6)
            index.write(data)
            row = {"first_key": entries[0][0], "last_key": entries[-1][0], "captures": len(entries),
                   "index": f"{folder}/{name}.index", "index_at": index_at, "index_bytes": len(data),
                   "archive": f"{folder}/{name}-{number:04d}.warc.gz", "archive_at": begin, "archive_bytes": at - begin}
            index_at += len(data)
            return pa.RecordBatch.from_pylist([row])

        try:
            for batch in batches:
                for row in batch.to_pylist():
                    if row["record"] is None:
                        told = row
                        continue
                    index = index or store.open_output_stream(f"{path}/{name}.index")
                    out = out or store.open_output_stream(f"{path}/{name}-{number:04d}.warc.gz", compression=None)
                    data = row["record"]
                    if told and all(told[c] == row[c] for c in ("key", "page_id", "payload_digest")):
                        data = warc_record(row["page_id"], row["url"], row["payload_digest"], row["payload_bytes"], None,
                                           told["holder"], date)
                    out.write(data)
                    entries.append((row["key"], row["page_id"], at, len(data)))
                    at += len(data)
                    full = at >= archive_bytes
                    if full or len(entries) >= block_captures or at - begin >= block_bytes:
                        yield close_block()
                        entries, begin = [], at
                    if full:
                        out.close()
                        number, out, at, begin = number + 1, None, 0, 0
            if entries:
                yield close_block()
        finally:
            for stream in (out, index):
                if stream:
                    stream.close()

    directory = run.save(ordered.mapInArrow(write, DIRECTORY), "directory")
    run.drop(captures)
    return directory


def _range(uri: str, at: int, size: int) -> bytes:
    store, path = open_store(uri)
    with store.open_input_file(path) as file:
        return file.read_at(size, at)


def find_capture(directory: DataFrame, url: str) -> list[tuple[dict[str, str], bytes]]:
    """All records of a URL: header fields and payload, by range reads of one or a few index blocks."""
    key, found = capture_key(url), []
    for block in directory.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).collect():
        entries = json.loads(zlib.decompress(_range(block["index"], block.index_at, block.index_bytes)))
        for entry in entries[bisect_left(entries, key, key=lambda e: e[0]):]:
            if entry[0] != key:
                break
            found.append(parse_record(gzip.decompress(_range(block.archive, entry[2], entry[3]))))
    return found


def read_archives(directory: DataFrame) -> DataFrame:
    """Every record of the indexed archives; fails if a stored payload differs from its digest."""

    def read(batches):
        for batch in batches:
            for block in batch.to_pylist():
                entries = json.loads(zlib.decompress(_range(block["index"], block["index_at"], block["index_bytes"])))
                data, rows = _range(block["archive"], block["archive_at"], block["archive_bytes"]), []
                for _, record in zip(entries, split_records(data), strict=True):
                    head, payload = parse_record(record)
                    digest, stored = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "response"
                    if stored and payload_digest(payload) != digest:
                        raise ValueError(f"damaged payload in {block['archive']}")
                    refers_to = head.get("Refers-To-Page-ID")
                    rows.append((int(head["Page-ID"]) if head["Page-ID"] else None, json.loads(head["Page-URL"]),
                                 len(payload) if stored else int(head["HTTP-Content-Length"]), digest,
                                 head["WARC-Type"], int(refers_to) if refers_to else None))
                types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 [f.split()[0] for f in RECORDS.split(", ")])

    return directory.repartition(max(1, directory.count())).mapInArrow(read, RECORDS)


def archived_pages_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as archives and read every record back through the capture index."""
    run = Scratch(spark, "warc")
    directory = write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), f"{run.path}/files")
    return read_archives(directory).drop("url")
