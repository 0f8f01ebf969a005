"""Removal of long strings that repeat across documents.

A suffix array lists all suffixes in order, and neighbours with a long common
prefix are repeats.  Sorting every suffix of a corpus would move each byte many
times, so the array here is sparse: every string of the wanted length contains
at least one anchor, a place chosen by its own bytes alone, and only suffixes at
anchors are sorted, in buckets that tasks work on independently.

Inside a long repeat all occurrences of an anchor have the same surroundings:
these are not left-diverse and form no group of their own, so they are settled
by a hash.  Where surroundings differ, at the ends of repeats, the strings are
fetched and a stack-scan over their sorted suffixes and common prefixes gives
the maximal repeats with all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.text import blocks, hash_between, running_hash
from tidewater.session import session_conf, stage_table

SEED = 20  # bytes that choose an anchor
ANCHORS = "bucket int, seeds binary, contexts binary, docs binary, starts binary, sizes binary"
FOUND = "doc_id bigint, start bigint, end bigint, seed bigint"
BUCKET_BYTES = 16 << 20


def anchors(joined: bytes, starts: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Seed hash, context hash, start and end of each anchor's context.

    The context holds all strings of ``size`` bytes that chose the anchor, so
    the contexts of a text cover all its strings, each exactly once.
    """
    data = np.frombuffer(joined, np.uint8)
    width = size - SEED + 1
    if len(data) < size:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    running = running_hash(data)
    at = np.arange(len(data) - SEED + 1)
    seeds = hash_between(running, at, at + SEED)
    # Low bits hold the place: equal seeds fall to the first, and the least value tells where it is.
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    least = seeds >> bits << bits | at.astype(np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    chosen = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int64)
    lengths = np.diff(starts) - 1
    long = lengths >= size
    np.add.at(inside, starts[:-1][long], 1)
    np.add.at(inside, starts[:-1][long] + lengths[long] - size + 1, -1)
    valid = np.flatnonzero(np.cumsum(inside)[: len(chosen)] > 0)
    if not len(valid):
        return anchors(b"", starts, size)
    edge = np.flatnonzero(chosen[valid[1:]] != chosen[valid[:-1]]) + 1
    first = valid[np.concatenate([[0], edge])]
    end = valid[np.concatenate([edge - 1, [len(valid) - 1]])] + size
    return seeds[chosen[first]], hash_between(running, first, end), first, end


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where rows of sorted columns differ from the row before, and the end."""
    change = np.ones(len(columns[0]) + 1, bool)
    change[1:-1] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(change)


def _scan(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """Anchors of all documents in arrays, one row for each bucket and batch.

    Of equal contexts in a batch only the first document's is passed on; the
    others already repeat a smaller document, so their places are passed on as
    found, in rows without contexts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch["doc_id"].to_numpy(), []
            for first, _, joined, starts in blocks(batch["text"].cast(pa.binary()).to_pylist()):
                seeds, contexts, start, end = anchors(joined, starts, size)
                own = np.searchsorted(starts, start, side="right") - 1
                parts.append((seeds, contexts, ids[first + own], start - starts[own], end - starts[own]))
            if not parts:
                continue
            seeds, contexts, doc, start, end = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((doc, contexts))
            runs = _runs(contexts[order])
            least = np.repeat(doc[order][runs[:-1]], np.diff(runs)) if len(order) else doc
            later = np.zeros(len(doc), bool)
            later[order] = doc[order] > least
            bucket = (seeds % np.uint64(buckets)).astype(np.int32)
            for repeated in (False, True):
                some = np.flatnonzero(later == repeated)
                some = some[np.argsort(bucket[some], kind="stable")]
                edges = _runs(bucket[some]) if len(some) else []
                for a, b in zip(edges[:-1], edges[1:]):
                    rows = some[a:b]
                    arrays = [(seeds[rows] >> np.uint64(32)).astype("<u4"), contexts[rows], doc[rows], start[rows].astype("<u4"), (end - start)[rows].astype("<u2")]
                    values = [b"" if repeated and i < 2 else x.tobytes() for i, x in enumerate(arrays)]
                    yield pa.RecordBatch.from_arrays([pa.array([bucket[rows[0]]]), *[pa.array([v], pa.binary()) for v in values]], names=[c.split()[0] for c in ANCHORS.split(", ")])

    return docs.mapInArrow(run, ANCHORS)


def _settle(scanned: DataFrame, buckets: int) -> DataFrame:
    """Places that repeat a smaller document, and with a ``seed`` those whose surroundings differ."""

    def settled(rows: list[list]) -> Iterator[pa.RecordBatch]:
        seeds, contexts, doc, start, long = (np.concatenate([np.frombuffer(r[i], t) for r in rows]) for i, t in enumerate(("<u4", "<u8", "<i8", "<u4", "<u2")))
        order = np.lexsort((doc, contexts, seeds))
        seeds, contexts, doc, start, end = (x[order] for x in (seeds, contexts, doc, start, start.astype(np.int64) + long))
        same, group = _runs(seeds, contexts), _runs(seeds)
        first = np.repeat(doc[same[:-1]], np.diff(same))
        kinds = np.add.reduceat(np.isin(np.arange(len(doc)), same[:-1]), group[:-1])
        mixed = np.repeat((kinds > 1) & (np.maximum.reduceat(doc, group[:-1]) > np.minimum.reduceat(doc, group[:-1])), np.diff(group))
        done = doc > first
        for rows, seed in ((done, None), (mixed & ~done, seeds)):
            label = pa.nulls(int(rows.sum()), pa.int64()) if seed is None else pa.array(seed[rows].astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(doc[rows]), pa.array(start[rows].astype(np.int64)), pa.array(end[rows].astype(np.int64)), label], names=["doc_id", "start", "end", "seed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []

        def bucket_done() -> Iterator[pa.RecordBatch]:
            for out in settled(held) if held else ():
                if now is not None and out["seed"].null_count < len(out):  # seeds of different buckets stay apart
                    seed = pa.array(out["seed"].to_numpy(zero_copy_only=False).astype(np.int64) * buckets + now)
                    out = pa.RecordBatch.from_arrays([*out.columns[:3], seed], names=out.schema.names)
                yield out

        for batch in batches:
            for bucket, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != now:
                    yield from bucket_done()
                    now, held = bucket, []
                if row[0]:
                    held.append(row)
                else:
                    doc, start, long = (np.frombuffer(x, t).astype(np.int64) for x, t in zip(row[2:], ("<i8", "<u4", "<u2")))
                    yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(start + long), pa.nulls(len(doc), pa.int64())], names=["doc_id", "start", "end", "seed"])
        yield from bucket_done()

    return scanned.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(run, FOUND)


def maximal_repeats(strings: list[bytes], size: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats of at least ``size`` bytes: their length and all occurrences as (string, place).

    Scans the sorted suffixes with a stack of common-prefix intervals.  An
    interval whose occurrences all follow the same byte is part of a longer
    repeat and is left out; the start of a string counts as a byte of its own.
    """
    suffixes = sorted((s[i:], n, i) for n, s in enumerate(strings) for i in range(len(s) - size + 1))
    stack: list[list] = []  # common prefix, first suffix, preceding bytes
    before = lambda k: strings[suffixes[k][1]][suffixes[k][2] - 1] if suffixes[k][2] else -1 - k
    for k in range(1, len(suffixes) + 1):
        common = 0
        if k < len(suffixes):
            a, b = suffixes[k - 1][0], suffixes[k][0]
            if a[:size] == b[:size]:
                common = size
                while common < min(len(a), len(b)) and a[common] == b[common]:
                    common += 1
        first, bytes_before = k - 1, {before(k - 1)}
        while stack and stack[-1][0] > common:
            length, first, seen = stack.pop()
            seen |= bytes_before
            if len(seen) > 1:
                yield length, [x[1:] for x in suffixes[first:k]]
            bytes_before = seen
        if common:
            if stack and stack[-1][0] == common:
                stack[-1][2] |= bytes_before
            else:
                stack.append([common, first, bytes_before])


def _compare(places: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Places with a string that also starts in a smaller document, among anchors with mixed surroundings."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(row["seed"], doc, row["start"], text[row["start"] : row["end"]]) for doc, text, own in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["places"].to_pylist()) for row in own]
            seeds, ids, starts, strings = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(seeds, pa.int64()), pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(strings, pa.binary())], names=["seed", "doc_id", "start", "string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed, held = None, []

        def group_done() -> list[tuple]:
            found = []
            if len(held) > 1:
                for length, places in maximal_repeats([h[2] for h in held], size):
                    least = min(held[n][0] for n, _ in places)
                    found += [(held[n][0], held[n][1] + i, held[n][1] + i + length) for n, i in places if held[n][0] > least]
            return found

        for batch in batches:
            found = []
            for key, *row in zip(*(batch[c].to_pylist() for c in ("seed", "doc_id", "start", "string"))):
                if key != seed:
                    found += group_done()
                    seed, held = key, []
                held.append(row)
            yield _spans(found)
        yield _spans(group_done())

    by_doc = places.groupBy("doc_id").agg(F.collect_list(F.struct("seed", "start", "end")).alias("places"))
    strings = docs.join(by_doc, "doc_id").select("doc_id", "text", "places").mapInArrow(fetch, "seed bigint, doc_id bigint, start bigint, string binary")
    return strings.repartition("seed").sortWithinPartitions("seed", "doc_id").mapInArrow(run, "doc_id bigint, start bigint, end bigint")


def _spans(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "end"])


def repeated_spans(docs: DataFrame, size: int = 50) -> DataFrame:
    """Spans covered by strings of ``size`` bytes that also start in a document with a smaller id.

    One row ``doc_id, spans`` for each document that has any; spans may overlap.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
        scanned = _scan(docs, size, buckets)
        with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
            found = stage_table(_settle(scanned, buckets), "repeats")
        more = stage_table(_compare(found.where("seed is not null"), docs, size), "repeat-ends")
    spans = found.where("seed is null").select("doc_id", "start", "end").unionByName(more)
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _merged(spans: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Separate runs of covered bytes."""
    out: list[list[int]] = []
    for start, end in sorted((s["start"], min(s["end"], length)) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        elif start < end:
            out.append([start, end])
    return [tuple(x) for x in out]


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Texts without the bytes that repeat a smaller document, in UTF-8.

    ``docs`` has ``doc_id`` (whole numbers) and ``text``.  Every string of
    ``size`` bytes that also starts in a document with a smaller id is removed,
    judged on the texts as given.  Null texts count as empty.  Rows without an id
    stay whole and are no one's original.  If an id repeats, what is found in one
    of its rows holds for all of them.

    Returns ``doc_id, kept`` (bytes), ``n_bytes, n_removed, n_spans``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
                text = text or b""
                runs = _merged(spans, len(text))
                edges = [0, *(x for run in runs for x in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                counts.append((len(text), len(text) - len(kept[-1]), len(runs)))
            columns = [pa.array(c, pa.int64()) for c in (zip(*counts) if counts else ((), (), ()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.binary()), *columns], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    spans = repeated_spans(docs, size)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(spans, "doc_id", "left")
    return rows.select("doc_id", "text", "spans").mapInArrow(run, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def cut_texts(docs: DataFrame, schema: StructType) -> DataFrame:
    """Cut ``spans`` out of the text of ``doc`` and drop documents of which nothing but white space is left.

    ``doc`` holds a document's columns, which are returned as ``schema``.
    A character that a span covers only in part stays.  Null texts and texts
    without spans are returned as they are.
    """

    def whole(text: bytes, start: int, end: int) -> tuple[int, int]:
        while start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while start < end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        return start, end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = schema.names.index("text")
        for batch in batches:
            texts, gone = [], []
            columns = batch["doc"].flatten()
            for text, spans in zip(columns[at].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
                gone.append(False)
                if spans and text:
                    edges = [0, *(x for a, b in _merged(spans, len(text)) for x in whole(text, a, b)), len(text)]
                    text = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    gone[-1] = not text.strip()
                texts.append(text)
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=schema.names).filter(pc.invert(pa.array(gone, pa.bool_())))

    return docs.mapInArrow(run, schema)
