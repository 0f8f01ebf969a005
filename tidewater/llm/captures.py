"""Web captures in WARC files with a two-level index for range reads.

Captures are sorted by URL key (host labels reversed, then the path), so each
task writes one archive and its part of the index.  The index holds the keys in
compressed blocks; a sparse directory names the first key and the place of each
block.  To find a capture, a reader searches the list of archives, then one
directory, then one block, and reads only the record's own bytes.
"""

from __future__ import annotations

import base64
import bisect
import datetime as dt
import functools
import gzip
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import session_conf, stage_table
from tidewater.storage import locate, make_folder, new_file

ARCHIVES = "first_key string, last_key string, archive string, index string, directory string, records bigint"
CAPTURES = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
#: Captures that a task reads.
READ = 10_000
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def url_key(url: Column, page_id: Column) -> Column:
    """Sort key of a capture: ``com,example,www)/path?query`` and the page's id."""
    host = F.lower(F.regexp_extract(url, r"^[^:]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[^:]*://[^/?#]*", "")
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.concat(F.coalesce(key, F.lit("-")), F.lit(" "), F.coalesce(page_id.cast("string"), F.lit("-")))


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'-' if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, first: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the first capture."""
    revisit = first is not None and first != page_id
    block = HTTP if revisit else HTTP + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {date}",
        "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest: sha1:" + base64.b32encode(digest).decode(),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {_name(first)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def write_captures(pages: DataFrame, folder: str, block_lines: int = 1000) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as WARC files below ``folder`` and return the list of archives.

    Pages with equal html share one payload: the smallest ``page_id`` gets a
    response record and the others revisit records that refer to it.  Null html
    is an empty payload; null urls sort first, under ``-``.  A repeated row of
    the smallest id is a response again, as nothing tells the rows apart, and so
    is a page without an id if no page with one has its payload.

    Each task writes its files under names of its own, and only files in the
    returned list count, so repeated or lost tasks leave no double records.
    """
    make_folder(folder)
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = f"{folder}/{uuid.uuid4().hex}"
        lines: list[tuple] = []
        directory, first, last, count, at, placed = [], None, None, 0, 0, 0
        firsts, last_told = {}, None
        with new_file(f"{base}.warc.gz") as archive, new_file(f"{base}.cdx") as index:

            def close_block() -> None:
                nonlocal placed
                block = zlib.compress(json.dumps(lines).encode())
                index.write(block)
                directory.append((lines[0][0], placed, len(block)))
                placed += len(block)
                lines.clear()

            for batch in batches:
                for key, page_id, url, payload, digest, found in zip(*(c.to_pylist() for c in batch.columns)):
                    if payload is None:  # tells of the page's first capture, and comes before it
                        firsts = {} if key != last_told else firsts
                        last_told, firsts[page_id, digest] = key, found
                        continue
                    record = _record(page_id, url, payload, digest, firsts.get((page_id, digest)) if key == last_told else None, date)
                    archive.write(record)
                    if len(lines) >= block_lines and key != last:  # equal keys stay in one block
                        close_block()
                    lines.append((key, at, len(record)))
                    first, last, count, at = key if first is None else first, key, count + 1, at + len(record)
            if lines:
                close_block()
        with new_file(f"{base}.directory") as out:
            out.write(json.dumps(directory).encode())
        if count:
            names = [x.split()[0] for x in ARCHIVES.split(", ")]
            row = [first, last, f"{base}.warc.gz", f"{base}.cdx", f"{base}.directory", count]
            yield pa.RecordBatch.from_pydict({name: [x] for name, x in zip(names, row)})

    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    page_id, url = F.col("page_id").cast("long"), F.col("url").cast("string")
    rows = pages.select(url_key(url, page_id).alias("key"), page_id.alias("page_id"), url.alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    shared = firsts.where("copies > 1").select("digest", "first")  # most payloads are alone and need no partner
    # Payloads move once, to their place in the archives; what is joined by digest has only their keys.
    told = rows.select("key", "page_id", "digest").join(shared, "digest").distinct()
    none = lambda kind: F.lit(None).cast(kind)
    told = told.select("key", "page_id", none("string").alias("url"), none("binary").alias("payload"), "digest", "first")
    both = rows.withColumn("first", none("long")).unionByName(told)
    with session_conf(pages.sparkSession, BATCH):
        placed = both.repartitionByRange("key").sortWithinPartitions("key", F.col("payload").isNotNull())
        return stage_table(placed.mapInArrow(run, ARCHIVES), "archives")


def _parse(record: bytes) -> tuple:
    """Page id, payload length and digest, type and first capture, from a record's own bytes."""
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    page = lambda name: None if name is None or name == _name(None) else int(name[len("<urn:page:") : -1])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response":
        import hashlib

        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return page(fields["WARC-Record-ID"]), len(payload) if kind == "response" else None, digest, kind, page(fields.get("WARC-Refers-To"))


def read_captures(archives: DataFrame, keys: DataFrame) -> DataFrame:
    """Read the captures of every key in ``keys`` (a column ``key`` made by ``url_key``).

    Repeated keys count once, and keys without a capture give no row.  A revisit
    takes its payload's length from the response it refers to.
    """
    shards = sorted(archives.select("first_key", "last_key", "archive", "index", "directory", "records").collect())
    starts = [s["first_key"] for s in shards]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @functools.lru_cache(4)
        def opened(path: str) -> pa.NativeFile:
            system, inner = locate(path)
            return system.open_input_file(inner)

        @functools.lru_cache(4)
        def directory(path: str) -> list:
            return json.loads(opened(path).read())

        @functools.lru_cache(4)
        def block(path: str, at: int, size: int) -> list:
            return json.loads(zlib.decompress(opened(path).read_at(size, at)))

        for batch in batches:
            found = []
            for key in batch["key"].to_pylist():
                shard = bisect.bisect_right(starts, key) - 1
                if shard < 0 or key > shards[shard]["last_key"]:
                    continue
                _, _, archive, index, sparse, _ = shards[shard]
                near = directory(sparse)
                lines = block(index, *near[bisect.bisect_right(near, key, key=lambda x: x[0]) - 1][1:])
                for line in lines[bisect.bisect_left(lines, key, key=lambda x: x[0]) :]:
                    if line[0] != key:
                        break
                    found.append(_parse(opened(archive).read_at(line[2], line[1])))
            columns = list(zip(*found)) if found else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[x.split()[0] for x in CAPTURES.split(", ")])

    tasks = 1 + sum(s["records"] for s in shards) // READ
    wanted = keys.select("key").distinct().repartitionByRange(tasks, "key").sortWithinPartitions("key")
    with session_conf(keys.sparkSession, BATCH):
        read = stage_table(wanted.mapInArrow(run, CAPTURES), "captures")
    full = read.where("record_type = 'response'").groupBy(F.col("page_id").alias("origin"), F.col("payload_digest").alias("same")).agg(F.max("payload_bytes").alias("full"))
    revisits = read.where("record_type = 'revisit'").join(full, (F.col("refers_to") == F.col("origin")) & (F.col("payload_digest") == F.col("same")))
    return read.where("record_type = 'response'").unionByName(revisits.withColumn("payload_bytes", F.col("full")).select(read.columns))
