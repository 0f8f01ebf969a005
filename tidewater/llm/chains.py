"""Fuzzy repeated passages by collinear chaining of shared seeds.

Seeds are runs of words, chosen by their hashes: short ones, of which any seven
words shared by two documents hold a common one, and long ones, of which any 47
shared words do.  Each seed first links a document to the first document of the
corpus that has it, so a passage copied everywhere gives one match a copy.  Short
seeds stand between changed words.  Long ones lead to a document that has the whole
of a passage, also where its parts first stood in different documents.

Stretches of shared seeds in which this finds no passage are searched again, in every
earlier document that has two of their seeds about as far apart as a passage is long.
Of documents with the same words there, the first stands for all.

For each pair of documents the matches that keep their order in both are chained, at
a cost for the words skipped between them, with a Fenwick tree for the best chain so
far.  The words of each chain are then aligned, and of passages that cover the same
words of a document one is kept.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.text import mixed, runs_of, word_blocks
from tidewater.session import session_conf, stage_table

#: Words of a seed, and how many runs in a row give one: the least of them.
SHORT, LONG = (4, 4), (32, 16)
#: Matches at one distance are joined over at most this many words.
BRIDGE = 12
#: Words that a passage must add to those already covered by better ones.
NEW_WORDS = 10
#: ``uses`` is false for the first holder of each seed in a batch, and true for the others.
SEEDS = "bucket int, uses boolean, seeds int, data binary"
MATCHES = "doc_id bigint, source_id bigint, place int, source_place int, length int"
CHAINS = "doc_id bigint, source_id bigint, start int, end int, source_start int, source_end int"
PASSAGES = CHAINS + ", matched int, identity double"
STRETCHES = "doc_id bigint, start int, end int"
#: A short seed, and in ``upto`` a running sum of all runs of words before it in the text.
PLACED = "doc_id bigint, seed bigint, place int, upto bigint"
ID_FILTER = {"spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}
BUCKET_BYTES = 32 << 20
#: Hash without the bits that choose the bucket, document, first word and length of a seed.
_COLUMNS = ("<u8", "<i8", "<i4", "<i4")


def _batch(columns, ddl: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_()}
    fields = [x.split() for x in ddl.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def _packed(columns: list[np.ndarray]) -> bytes:
    """Columns of numbers, of which the first is sorted, with equal bytes of all numbers side by side."""
    columns = [np.diff(columns[0], prepend=np.uint64(0)), *columns[1:]]
    planes = [np.ascontiguousarray(c, t).view(np.uint8).reshape(len(c), -1).T.tobytes() for c, t in zip(columns, _COLUMNS)]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def _unpacked(n: int, data: bytes) -> list[np.ndarray]:
    sizes = [np.dtype(t).itemsize for t in _COLUMNS]
    planes = np.frombuffer(pa.decompress(data, n * sum(sizes), codec="zstd", asbytes=True), np.uint8).reshape(-1, n)
    edges = np.cumsum([0, *sizes])
    columns = [np.ascontiguousarray(planes[a:b].T).view(t).reshape(n) for a, b, t in zip(edges[:-1], edges[1:], _COLUMNS)]
    return [np.cumsum(columns[0], dtype=np.uint64), *columns[1:]]


def _least(values: np.ndarray, near: int, own: np.ndarray, width: int) -> np.ndarray:
    """Places of the least of every ``near`` values in a row; each value spans ``width`` items of one text, named by ``own``."""
    n = len(values) - near + 1
    if n < 1:
        return np.zeros(0, np.int64)
    bits = np.uint64(int(len(values)).bit_length())
    least = values >> bits << bits | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span < near:
        step = min(span, near - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    inside = own[:n] == own[width + near - 2 :]
    return np.unique(least[inside] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _seeds(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text, first word and length of each seed of a block of texts."""
    own, found = np.searchsorted(bounds, np.arange(len(hashes)), side="right") - 1, []
    for width, near in (SHORT, LONG):
        runs = runs_of(hashes, width)
        at = _least(runs, near, own, width)
        found.append((runs[at], own[at], at - bounds[own[at]], np.full(len(at), width)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _firsts(seeds: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of seeds by hash, document and place, and where in that order each hash begins."""
    order = np.lexsort((places, docs, seeds))
    sorted_seeds = seeds[order]
    return order, np.flatnonzero(np.concatenate([[True], sorted_seeds[1:] != sorted_seeds[:-1]])[: len(order)])


def seed_matches(docs: DataFrame, buckets: int) -> DataFrame:
    """Shared seeds: ``doc_id, source_id, place, source_place, length``, in words.

    Seeds travel in arrays, for each bucket and batch.  A bucket first reads the first
    holders in each batch, which name the first holder of all; the other holders then
    pass by, so that a seed in very many documents needs no more memory.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch["doc_id"].to_numpy(), []
            for first, _, hashes, bounds in word_blocks(batch["text"].cast(pa.binary()).to_pylist()):
                seeds, own, place, length = _seeds(hashes, bounds)
                parts.append((seeds, ids[first + own], place, length))
            if not parts:
                continue
            seeds, doc, place, length = (np.concatenate(x) for x in zip(*parts))
            bucket, seeds = (seeds >> np.uint64(40)).astype(np.int64) % buckets, seeds & np.uint64((1 << 40) - 1)
            order, start = _firsts(seeds | bucket.astype(np.uint64) << np.uint64(40), doc, place)
            uses = np.ones(len(order), bool)
            uses[start] = False
            for kind in (False, True):
                rows = order[uses == kind]
                edges = np.searchsorted(bucket[rows], np.arange(buckets + 1))
                for b in np.flatnonzero(np.diff(edges)):
                    at = rows[edges[b] : edges[b + 1]]
                    yield _batch([[int(b)], [kind], [len(at)], [_packed([c[at] for c in (seeds, doc, place, length)])]], SEEDS)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, known = None, [], None

        def matched(seeds: np.ndarray, doc: np.ndarray, place: np.ndarray, length: np.ndarray) -> pa.RecordBatch:
            first = np.searchsorted(known[0], seeds)
            source, source_place = known[1][first], known[2][first]
            later = doc > source
            return _batch([c[later] for c in (doc, source, place, source_place, length)], MATCHES)

        def firsts() -> tuple[np.ndarray, ...]:
            columns = [np.concatenate(c) for c in zip(*held)]
            order, start = _firsts(*columns[:3])
            return tuple(c[order[start]] for c in columns[:3])

        for batch in batches:
            for bucket, uses, n, data in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (uses or bucket != now):
                    known = firsts()
                    yield from (matched(*columns) for columns in held)
                    held = []
                now = bucket
                if uses:
                    yield matched(*_unpacked(n, data))
                else:
                    held.append(_unpacked(n, data))
        if held:
            known = firsts()
            yield from (matched(*columns) for columns in held)

    packed = docs.mapInArrow(scan, SEEDS).repartitionById(buckets, "bucket")
    return packed.sortWithinPartitions("bucket", "uses").mapInArrow(match, MATCHES)


def placed_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Short seeds of whole texts, or of their ranges of words in ``wanted`` if there is such a column."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        wanted = batch["wanted"].to_pylist() if "wanted" in batch.schema.names else None
        for first, _, hashes, bounds in word_blocks(batch["text"].cast(pa.binary()).to_pylist()):
            runs = runs_of(hashes, SHORT[0])
            own = np.searchsorted(bounds, np.arange(len(hashes)), side="right") - 1
            at = _least(runs, SHORT[1], own, SHORT[0])
            if wanted is not None:
                inside = np.zeros(len(hashes) + 1, bool)
                for a, ranges in zip(bounds[:-1], wanted[first:]):
                    for r in ranges:
                        inside[a + r["start"] : a + r["end"] - SHORT[0] + 1] = True
                at = at[inside[at]]
            upto = np.cumsum(runs, dtype=np.uint64)[at]
            yield _batch([ids[first + own[at]], runs[at].view(np.int64), at - bounds[own[at]], upto.view(np.int64)], PLACED)


def further_matches(docs: DataFrame, stretches: DataFrame, least: int) -> DataFrame:
    """Seeds that ``stretches`` of documents share with any earlier document that may have a passage of theirs.

    A passage has two seeds ``least`` words apart, from the start of one to the end
    of the other, or a little more.  Documents are compared if they share such a pair,
    so a common phrase that is shorter than a passage brings none together.  Documents
    with the same words from one seed to the other count once, as the first of them.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_documents(batches):
            doc, seed, place, upto = (rows[c].to_numpy() for c in ("doc_id", "seed", "place", "upto"))
            at = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) * (1 << 32) + place
            low, high = (np.searchsorted(at, at + n) for n in (least - SHORT[0], least + 2 * BRIDGE))
            one = np.repeat(np.arange(len(at)), high - low)
            two = np.arange(len(one)) + np.repeat(low - np.cumsum(high - low) + high - low, high - low)
            key = mixed(mixed(seed[one].view(np.uint64)) + seed[two].view(np.uint64)).view(np.int64)
            words = upto[two] - upto[one]
            _, new = np.unique(mixed(mixed(key) + words.view(np.uint64)) + mixed(doc[one]), return_index=True)
            yield _batch([c[new] for c in (doc[one], key, words)], "doc_id bigint, pair bigint, words bigint")

    def paired(seeds: DataFrame) -> DataFrame:
        return seeds.repartition("doc_id").sortWithinPartitions("doc_id", "place").mapInArrow(pairs, "doc_id bigint, pair bigint, words bigint")

    ranges = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("wanted"))
    ours = stage_table(docs.join(ranges, "doc_id").select("doc_id", "text", "wanted").mapInArrow(placed_seeds, PLACED), "open-seeds")
    known = stage_table(ours.select("seed").distinct(), "open-seed-names")
    theirs = stage_table(docs.mapInArrow(placed_seeds, PLACED).join(known, "seed", "left_semi").select(*ours.columns), "seed-holders")
    own = stage_table(paired(ours), "open-pairs")
    firsts = paired(theirs).join(own.select("pair"), "pair", "left_semi").groupBy("pair", "words").agg(F.min("doc_id").alias("source_id"))
    firsts = stage_table(firsts, "first-texts")
    # Words that stood before are a passage with their first holder; only new ones are compared with all others.
    same = own.join(firsts, ["pair", "words"])
    other = same.where("source_id = doc_id").select("doc_id", "pair").join(firsts, "pair")
    links = same.select("doc_id", "source_id").unionByName(other.select("doc_id", "source_id")).where("source_id < doc_id").distinct()

    # A seed that stands often in both texts is matched in order, and each time with its first place.
    nth = F.row_number().over(Window.partitionBy("doc_id", "seed").orderBy("place"))
    ours = ours.withColumn("nth", nth).withColumn("nth", F.explode(F.array_distinct(F.array(F.lit(1), "nth")))).drop("upto")
    theirs = theirs.select(F.col("doc_id").alias("source_id"), "seed", F.col("place").alias("source_place"), nth.alias("nth"))
    found = links.join(ours, "doc_id").join(theirs, ["source_id", "seed", "nth"])
    return found.select("doc_id", "source_id", "place", "source_place", F.lit(SHORT[0]).alias("length"))


def _whole_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``doc_id``, cut only between documents; a document has at most as many as seeds."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        if not len(ids):
            continue
        if held and held[-1]["doc_id"][-1].as_py() != ids[0]:
            yield pa.Table.from_batches(held)
            held = []
        cut = int(np.searchsorted(ids, ids[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def chain(places: np.ndarray, others: np.ndarray, lengths: np.ndarray, gap_cost: float, least: int) -> list[tuple[int, int, int, int]]:
    """Best chains of matches between two documents, as word ranges ``start, end, source_start, source_end``.

    Matches that follow each other at one distance are joined first.  A chain's
    score is the number of words in its matches less ``gap_cost`` for each word
    skipped in either document.
    """
    order = np.lexsort((places, places - others))
    x, y, size = (c[order].astype(np.int64) for c in (places, others, lengths))
    side = np.cumsum(np.concatenate([[0], (x - y)[1:] != (x - y)[:-1]])) << 32  # a number for each distance
    reach = np.maximum.accumulate(side + x + size)
    new = np.concatenate([[True], (side + x)[1:] > reach[:-1] + BRIDGE, [True]])
    at = np.flatnonzero(new)
    start, end = x[at[:-1]], (reach - side)[at[1:] - 1]
    shift = (y - x)[at[:-1]]
    parts = sorted(zip(start.tolist(), end.tolist(), (start + shift).tolist(), (end + shift).tolist()))

    ends = sorted({p[3] for p in parts})
    rank = {y: i + 1 for i, y in enumerate(ends)}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ends) + 1)
    score, before, waiting = [0.0] * len(parts), [-1] * len(parts), sorted(range(len(parts)), key=lambda i: parts[i][1])
    done = 0
    starts = np.searchsorted(ends, [p[2] + SHORT[0] for p in parts], side="right").tolist()
    for i, (a, b, c, d) in enumerate(parts):
        while done < len(waiting) and parts[waiting[done]][1] <= a + SHORT[0] and waiting[done] < i:  # ends before this one starts
            j = waiting[done]
            value, k = (score[j] + gap_cost * (parts[j][1] + parts[j][3]), j), rank[parts[j][3]]
            while k < len(tree):
                tree[k] = max(tree[k], value)
                k += k & -k
            done += 1
        best, k = (float("-inf"), -1), starts[i]
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - gap_cost * (a + c)
        score[i] = b - a + max(0.0, gain)
        before[i] = best[1] if gain > 0 else -1
    out, used = [], [False] * len(parts)
    for i in sorted(range(len(parts)), key=lambda i: -score[i]):
        if used[i]:
            continue
        k = first = i
        while k >= 0 and not used[k]:
            used[k], first, k = True, k, before[k]
        start, end, other, other_end = parts[first][0], parts[i][1], parts[first][2], parts[i][3]
        if end - start >= least and other_end - other >= least:
            out.append((start, end, other, other_end))
    return out


def shared_stretches(docs: np.ndarray, places: np.ndarray, lengths: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Document, start and end of its stretches of at least ``least`` words with shared seeds less than ``BRIDGE`` words apart."""
    side = np.cumsum(np.concatenate([[0], docs[1:] != docs[:-1]])) * (1 << 32)
    order = np.argsort(side + places, kind="stable")
    start = (side + places)[order]
    reach = np.maximum.accumulate(start + lengths[order])
    at = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1] + BRIDGE, [True]]))
    first, last = start[at[:-1]], reach[at[1:] - 1]
    wide = last - first >= least
    own = side[order][at[:-1]]
    return list(zip(*(c[wide].tolist() for c in (docs[order][at[:-1]], first - own, last - own))))


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Words in the best alignment of two sequences (their longest common subsequence), bit-parallel."""
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(a.tolist()):
        where[word] |= 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        both = row & where.get(word, 0)
        row = (row + both | row - both) & full
    return len(a) - row.bit_count()


def distinct_passages(passages: list[tuple], new_words: int = NEW_WORDS) -> list[tuple]:
    """Of one document's passages, the longest matches first, those that cover ``new_words`` words more than the ones before.

    Each gets the number of passages that it stands for, itself included.
    """
    kept, sources, covered = [], [], np.zeros(max(p[3] for p in passages), bool)
    for passage in sorted(passages, key=lambda p: (-p[6], p[1:])):
        start, end = passage[2:4]
        if np.count_nonzero(~covered[start:end]) >= new_words:
            covered[start:end] = True
            kept.append(passage)
            sources.append(1)
        else:
            shared = [min(end, k[3]) - max(start, k[2]) for k in kept]
            sources[int(np.argmax(shared))] += 1
    return [(*p, n) for p, n in zip(kept, sources)]


def repeated_passages(docs: DataFrame, least: int = 25, identity: float = 0.8, gap_cost: float = 0.3) -> DataFrame:
    """Passages that a document shares, nearly word for word, with one of a smaller id.

    ``docs`` has ``doc_id`` (whole numbers) and ``text``.  A passage is a chain of
    at least ``least`` words in both documents of which at least the share
    ``identity`` aligns; any 50 words in common reach that.  Whole texts are
    searched.  Rows without an id or text have no passages, nor have repeated
    rows of one id with each other.  How the rows are partitioned does not matter.

    Returns ``doc_id, source_id``, the word ranges ``start, end, source_start,
    source_end``, the aligned words ``matched``, their share ``identity``, and in
    ``sources`` how many passages from earlier documents the row stands for: those
    that add less than ``NEW_WORDS`` words to the passages of a document are not
    listed again, so its rows do not grow with the number of copies.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    matches = seed_matches(docs, int(total // BUCKET_BYTES) + 1)

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_documents(batches):
            doc, source, x, y, size = (rows[c].to_numpy() for c in ("doc_id", "source_id", "place", "source_place", "length"))
            edges = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (source[1:] != source[:-1]), [True]]))
            first = edges[:-1]
            wide = [np.maximum.reduceat(c + size, first) - np.minimum.reduceat(c, first) >= least for c in (x, y)]
            out = []
            for i in np.flatnonzero(wide[0] & wide[1]).tolist():
                a, b = edges[i], edges[i + 1]
                out += [(int(doc[a]), int(source[a]), *c) for c in chain(x[a:b], y[a:b], size[a:b], gap_cost, least)]
            out += [(d, None, a, b, None, None) for d, a, b in shared_stretches(doc, x, size, least)]
            yield _batch(zip(*out) if out else [[]] * 6, CHAINS)

    def uncovered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_documents(batches):
            values, out = zip(*(rows[c].to_pylist() for c in ("doc_id", "source_id", "start", "end"))), []
            for doc, own in groupby(values, key=lambda v: v[0]):
                own = list(own)
                covered = sorted(v[2:] for v in own if v[1] is not None)
                for first, last in (v[2:] for v in own if v[1] is None):
                    start = first
                    for a, b in [*covered, (last, last)]:
                        if min(a, last) - start >= NEW_WORDS:  # with as much around it as a passage needs
                            out.append((doc, max(first, start - least + NEW_WORDS), min(last, a + least - NEW_WORDS)))
                        start = max(start, b)
            yield _batch(zip(*out) if out else [[]] * 3, STRETCHES)

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, wanted = [], batch["wanted"].to_pylist()
            for first, _, hashes, bounds in word_blocks(batch["text"].cast(pa.binary()).to_pylist()):
                short = hashes.astype("<u4")
                for a, b, own in zip(bounds[:-1], bounds[1:], wanted[first:]):
                    out += [(w["chain"], w["side"], short[a + w["start"] : min(b, a + w["end"])].tobytes()) for w in own]
            yield _batch(zip(*out) if out else [[]] * 3, "chain bigint, side int, words binary")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.frombuffer(x, "<u4") for x in batch[c].to_pylist()] for c in ("ours", "theirs")]
            same = np.array([common_words(a, b) for a, b in zip(*sides)], np.int32)
            share = same / np.array([max(len(a), len(b), 1) for a, b in zip(*sides)], float)
            yield _batch([*(batch[c] for c in batch.schema.names[:6]), same, share], PASSAGES).filter(pa.array(share >= identity))

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_documents(batches):
            values = list(zip(*(rows[c].to_pylist() for c in rows.column_names)))
            out = [p for _, own in groupby(values, key=lambda v: v[0]) for p in distinct_passages(list(own))]
            yield _batch(zip(*out), PASSAGES + ", sources int")

    def chains_of(matches: DataFrame) -> DataFrame:
        found = matches.repartition("doc_id").sortWithinPartitions("doc_id", "source_id").mapInArrow(chained, CHAINS)
        with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
            return stage_table(found.withColumn("chain", F.monotonically_increasing_id()), "chains")

    def passages_of(chains: DataFrame) -> DataFrame:
        ends = [F.struct("chain", F.lit(i).alias("side"), F.col(a).alias("start"), F.col(b).alias("end")) for i, (a, b) in enumerate((("start", "end"), ("source_start", "source_end")))]
        wanted = chains.select("doc_id", ends[0].alias("want")).unionByName(chains.select(F.col("source_id").alias("doc_id"), ends[1].alias("want")))
        # A first document can be the source of most others: its ranges are dealt out in groups.
        wanted = wanted.groupBy("doc_id", (F.col("want.chain") % 64).alias("part")).agg(F.collect_list("want").alias("wanted"))
        wanted = stage_table(wanted, "chain-ends")
        with session_conf(spark, ID_FILTER | {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
            words = docs.join(wanted.where("part >= 0"), "doc_id").select("text", "wanted").mapInArrow(cut_out, "chain bigint, side int, words binary")
            words = stage_table(words, "chain-words")
            ours, theirs = (words.where(F.col("side") == i).select("chain", F.col("words").alias(name)) for i, name in enumerate(("ours", "theirs")))
            both = chains.join(ours, "chain").join(theirs, "chain").drop("chain")
            return stage_table(both.mapInArrow(aligned, PASSAGES), "aligned-passages")

    chains = chains_of(matches)
    passages = passages_of(chains.where("source_id is not null"))
    columns = ["doc_id", "source_id", "start", "end"]
    spans = passages.select(columns).unionByName(chains.where("source_id is null").select(columns))
    stretches = stage_table(spans.repartition("doc_id").sortWithinPartitions("doc_id").mapInArrow(uncovered, STRETCHES), "open-stretches")
    further = chains_of(further_matches(docs, stretches, least)).where("source_id is not null")
    passages = passages.unionByName(passages_of(further)).repartition("doc_id").sortWithinPartitions("doc_id")
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        return stage_table(passages.mapInArrow(selected, PASSAGES + ", sources int"), "passages")
