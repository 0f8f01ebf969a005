"""Exact Jaccard join of documents by their word shingles, with count-vector R-trees.

Shingles are hashed into groups and a document becomes the point of its group
counts.  Two sets share at most the sum of the smaller counts of each group, so
an R-tree, whose pages know the largest count of every group, leaves out whole
pages that cannot reach the overlap needed.  There are many more groups than a
common text has shingles, so most counts are 0 or 1 and the sum is close to the
true overlap.  A point stores one bit for each group; shingles beyond the first
of a group are counted together and added to the sum.  Long sets fill most groups,
so pairs of them are told apart by full counts.  The pairs left are checked on the
full texts.

One tree for a whole corpus would be searched by every document.  Instead there
is a tree for each rare shingle: two sets as similar as asked must share one of
their few rarest shingles, so only documents with such a key in common meet.
Equal sets take part once.  Each document first tries the most central document
it meets, then its nearest one by counts, which settles groups of near copies with
few checks; after that only documents that are not yet connected are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.graph import components
from tidewater.llm.text import mixed, shingle_sets
from tidewater.session import session_conf, stage_table

GROUPS, PAGE = 2048, 64
COUNTERS = 1 << 18
BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}
ID_FILTER = {"spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}
PROFILE = "doc_id bigint, n_shingles bigint, node bigint, point binary, fill binary, counts binary"


def _node(shingles: np.ndarray) -> int:
    """Fingerprint of a set."""
    return int(mixed(shingles.sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _texts(batch: pa.RecordBatch, name: str = "text") -> list:
    return batch[name].cast(pa.binary()).to_pylist()


def profiles(docs: DataFrame, width: int) -> DataFrame:
    """Size, fingerprint and point of each document's shingle set.

    Long sets fill most groups, so these also have ``fill``, a byte with the count of each group.
    Each task adds one row without a document: how many documents hold the
    shingles of each of a fixed number of counters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            rows = []
            for own in shingle_sets(_texts(batch), width):
                np.add.at(counts, (own % np.uint64(COUNTERS)).astype(np.int64), 1)
                held = np.bincount(((own >> np.uint64(32)) % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
                fill = np.minimum(held, 255).astype(np.uint8).tobytes() if len(own) > GROUPS else None
                rows.append((len(own), _node(own) if len(own) else None, np.packbits(held > 0).tobytes(), fill))
            sizes, nodes, points, fills = zip(*rows) if rows else ((), (), (), ())
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(points, pa.binary()), pa.array(fills, pa.binary()), pa.nulls(len(rows), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "node", "point", "fill", "counts"])
        last = {"doc_id": [None], "n_shingles": [None], "node": [None], "point": [None], "fill": [None], "counts": [counts.astype("<u4").tobytes()]}
        yield pa.RecordBatch.from_pydict(last, schema=pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("point", pa.binary()), ("fill", pa.binary()), ("counts", pa.binary())]))

    return docs.mapInArrow(run, PROFILE)


def _frequencies(counts: DataFrame) -> np.ndarray:
    """Sum of the tasks' counters: a few tasks add them up, then one adds those few rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for own in batch["counts"]:
                total += np.frombuffer(own.as_py(), "<u4")
        # Only small counts matter: larger ones all mean a common shingle.
        yield pa.RecordBatch.from_pydict({"counts": [np.minimum(total, (1 << 24) - 1).astype("<u4").tobytes()]})

    few = counts.select("counts").coalesce(16).mapInArrow(run, "counts binary")
    total = few.repartition(1).mapInArrow(run, "counts binary").first()
    return np.frombuffer(total["counts"], "<u4")


def rare_keys(docs: DataFrame, width: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """The rarest shingles of each set, enough that similar sets share one: ``key, node, size, reach``.

    If a key is the rarest shingle that two sets share, they have none of the
    rarer ones in common.  ``reach`` is the size of the largest set that can
    still be similar then.
    """
    known = docs.sparkSession.sparkContext.broadcast(frequencies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, nodes, sizes, reaches, seen = [], [], [], [], set()
            for own in shingle_sets(_texts(batch), width):
                node = _node(own) if len(own) else None
                if node is None or node in seen:
                    continue
                seen.add(node)
                wanted = len(own) - -(-len(own) * percent // 100) + 1
                # One order for all documents: rarer shingles first, then by hash.
                rank = known.value[(own % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) << np.uint64(40) | own >> np.uint64(24)
                rare = rank <= np.partition(rank, wanted - 1)[wanted - 1]
                first, rarer = own[rare], np.searchsorted(np.sort(rank[rare]), rank[rare])
                reaches.append(((100 + percent) * (len(own) - rarer) // percent - len(own)).astype(np.int32))
                keys.append(first)
                nodes.append(np.full(len(first), node, np.int64))
                sizes.append(np.full(len(first), len(own), np.int32))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes)), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(reaches))], names=["key", "node", "size", "reach"])

    return docs.select("text").mapInArrow(run, "key bigint, node bigint, size int, reach int")


def _groups(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[tuple[dict, np.ndarray]]:
    """Columns of a stream sorted by ``key``, in parts that never split a key, and where each key starts."""
    held: list[pa.RecordBatch] = []

    def whole(table: pa.Table) -> tuple[dict, np.ndarray]:
        key = table["key"].to_numpy()
        return {c: table[c] for c in table.column_names}, np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows and held[0]["key"][0] != batch["key"][batch.num_rows - 1]:
            table = pa.Table.from_batches(held)
            columns, starts = whole(table)
            yield whole(table.slice(0, int(starts[-2])))
            held = table.slice(int(starts[-2])).combine_chunks().to_batches()
    if held and sum(b.num_rows for b in held):
        yield whole(pa.Table.from_batches(held))


def shared_keys(keys: DataFrame) -> DataFrame:
    """The rows whose key another set within reach has; each task streams through its sorted keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row, whether it is known to stay, and the farthest reach and least size of its key so far.
        held, stays, farthest, least = None, False, 0, 0
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            key, node = table["key"].to_numpy(), table["node"].to_numpy()
            fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])])  # equal sets of different batches
            table, key = table.filter(pa.array(fresh)), key[fresh]
            size, reach = (table[c].to_numpy().astype(np.int64) for c in ("size", "reach"))
            same = key[1:] == key[:-1]
            group = np.concatenate([[0], np.cumsum(~same)])
            smallest, far = size[np.flatnonzero(np.concatenate([[True], ~same]))], np.maximum(reach, 0)
            if held is not None:
                smallest[0], far[0] = least, max(far[0], farthest)
            far = np.maximum.accumulate(group << 32 | far) & 0xFFFFFFFF
            keep = np.concatenate([[stays], same & (far[:-1] >= size[1:]) & (smallest[group[1:]] <= reach[1:])])
            keep[:-1] |= same & (size[1:] <= reach[:-1])
            yield from table.select(["key", "node", "size"]).slice(0, len(key) - 1).filter(pa.array(keep[:-1])).combine_chunks().to_batches()
            held = table.slice(len(key) - 1).combine_chunks().to_batches()[0]
            stays, farthest, least = bool(keep[-1]), int(far[-1]), int(smallest[-1])
        if stays:
            yield held.select(["key", "node", "size"])

    return keys.repartition("key").sortWithinPartitions("key", "size", "node").mapInArrow(run, "key bigint, node bigint, size int")


def distinct_groups(keys: DataFrame) -> DataFrame:
    """One key for each group of sets that share keys: ``key, node, size, shared``, the last being how many they share.

    A passage that texts have in common gives them many keys, which all lead to the same pairs.
    """
    # Ends, number and hash tell groups apart; those of two sets are known by their ends alone.
    members = [F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("sets"), F.bit_xor(F.xxhash64("node")).alias("hash")]
    groups = keys.groupBy("key").agg(*members).groupBy("first", "last", "sets", "hash").agg(F.min("key").alias("key"), F.count("*").alias("shared"))
    return keys.join(groups.select("key", "shared"), "key")


class CountTree:
    """An R-tree over group counts.

    A page has the largest count of every 16 groups, the most shingles beyond
    the first of a group, and the ranges of the sizes and components of its sets.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, components: np.ndarray) -> None:
        counts = np.bitwise_count(points.view("<u2"))
        beyond = sizes - counts.sum(axis=1, dtype=np.int64)
        self.levels = [(points.view("<u8"), beyond, sizes, sizes, components, components)]
        while len(counts) > PAGE:
            at = np.arange(0, len(counts), PAGE)
            counts = np.maximum.reduceat(counts, at)
            ranges = [f.reduceat(x, at) for f, x in zip((np.maximum, np.minimum, np.maximum, np.minimum, np.maximum), self.levels[-1][1:])]
            self.levels.append((counts, *ranges))

    def pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of sets of different components whose counts allow the similarity, with the most they can share."""
        yield from self._below(len(self.levels) - 1, *np.triu_indices(len(self.levels[-1][0])), percent)

    def _below(self, depth: int, a: np.ndarray, b: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        counts, beyond, low, high, first, last = self.levels[depth]
        apart = (first[a] != last[b]) | (last[a] != first[b])
        close = 100 * np.minimum(high[a], high[b]) >= percent * np.maximum(low[a], low[b])
        a, b = a[apart & close], b[apart & close]
        shared = np.minimum(counts[a], counts[b]) if depth else np.bitwise_count(counts[a] & counts[b])
        most = shared.sum(axis=1, dtype=np.int64) + np.minimum(beyond[a], beyond[b])
        keep = (100 + percent) * most >= percent * (low[a] + low[b])
        a, b = a[keep], b[keep]
        if not depth:
            yield a, b, most[keep]
            return
        inner = np.arange(PAGE)
        for i in range(0, len(a), 16):  # few pages at a time, for bounded memory
            x, y = np.broadcast_arrays(a[i : i + 16, None, None] * PAGE + inner[:, None], b[i : i + 16, None, None] * PAGE + inner)
            inside = (x <= y) & (y < len(self.levels[depth - 1][0]))
            yield from self._below(depth - 1, x[inside], y[inside], percent)


def _nearest(pairs: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each set with the one that it may resemble most."""
    best, other = np.zeros(len(sizes)), np.full(len(sizes), -1)
    for a, b, most in pairs:
        score = most / (sizes[a] + sizes[b])
        order = np.argsort(score, kind="stable")
        for x, y in ((a[order], b[order]), (b[order], a[order])):
            better = score[order] > best[x]
            best[x[better]], other[x[better]] = score[order][better], y[better]  # the last and highest one stays
    found = np.flatnonzero(other >= 0)
    yield found, other[found]


def open_pairs(rows: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of unconnected sets that share a key and whose counts allow the similarity.

    ``rows`` has ``key, rep, size, component, point``.  With ``nearest``, only
    the pair with the highest bound of each set and key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, starts in _groups(batches):
            rep, size, component = (columns[c].to_numpy() for c in ("rep", "size", "component"))
            points = np.frombuffer(b"".join(columns["point"].to_pylist()), np.uint8).reshape(-1, GROUPS // 8)
            found = [np.zeros((0, 2), np.int64)]
            for start, end in zip(starts[:-1], starts[1:]):
                if component[start] == component[end - 1]:  # sorted, so all are connected
                    continue
                sizes = size[start:end].astype(np.int64)
                pairs = CountTree(points[start:end], sizes, component[start:end]).pairs(percent)
                for a, b, *_ in _nearest(pairs, sizes) if nearest else pairs:
                    found.append(np.sort(np.stack([rep[start + a], rep[start + b]], 1), axis=1))
            pairs = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return rows.repartition("key").sortWithinPartitions("key", "component", "size", "rep").mapInArrow(run, "a bigint, b bigint").distinct()


def possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of representatives whose counts allow the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u8").reshape(-1, GROUPS // 64) for c in ("point_a", "point_b"))
            sizes = [batch[c].to_numpy() for c in ("size_a", "size_b")]
            beyond = [size - np.bitwise_count(p).sum(axis=1, dtype=np.int64) for size, p in zip(sizes, (x, y))]
            most = np.bitwise_count(x & y).sum(axis=1, dtype=np.int64) + np.minimum(*beyond)
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * most >= percent * (sizes[0] + sizes[1])))

    a, b = (nodes.select(F.col("rep").alias(x), F.col("point").alias(f"point_{x}"), F.col("n_shingles").alias(f"size_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").mapInArrow(run, "a bigint, b bigint")


def without_unlike(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` but for those of two long sets whose counts by group rule the similarity out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            long = pa.compute.and_(*(batch[c].is_valid() for c in ("fill_a", "fill_b")))
            yield batch.select(["a", "b"]).filter(pa.compute.invert(long))
            both = batch.filter(long)
            x, y = (np.frombuffer(b"".join(both[c].to_pylist()), np.uint8).reshape(-1, GROUPS) for c in ("fill_a", "fill_b"))
            sizes = [both[c].to_numpy() for c in ("size_a", "size_b")]
            beyond = [size - p.sum(axis=1, dtype=np.int64) for size, p in zip(sizes, (x, y))]  # what a byte can't count
            most = np.minimum(x, y).sum(axis=1, dtype=np.int64) + np.minimum(*beyond)
            yield both.select(["a", "b"]).filter(pa.array((100 + percent) * most >= percent * (sizes[0] + sizes[1])))

    a, b = (nodes.select(F.col("rep").alias(x), F.col("fill").alias(f"fill_{x}"), F.col("n_shingles").alias(f"size_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").mapInArrow(run, "a bigint, b bigint").distinct()


def similar(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of representatives ``a < b`` whose full texts are as similar as asked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([(own, _node(own) if len(own) else None) for own in shingle_sets(_texts(batch, c), width)] for c in ("text_a", "text_b"))
            good = []
            for (x, i), (y, j), node_a, node_b in zip(left, right, batch["node_a"].to_pylist(), batch["node_b"].to_pylist()):
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(i == node_a and j == node_b and 100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    spark = docs.sparkSession
    wanted = pairs.where("a < b").select(F.explode(F.array("a", "b")).alias("rep")).distinct()
    wanted = stage_table(wanted.join(nodes.select("rep", "node"), "rep").where("rep is not null"), "wanted")
    with session_conf(spark, ID_FILTER | BATCH | {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        texts = stage_table(docs.join(wanted.where("rep > -9223372036854775808"), docs["doc_id"] == wanted["rep"]).select("rep", "node", "text"), "texts")
        a, b = (texts.select(F.col("rep").alias(x), F.col("node").alias(f"node_{x}"), F.col("text").alias(f"text_{x}")) for x in "ab")
        return stage_table(pairs.join(a, "a").join(b, "b").mapInArrow(run, "a bigint, b bigint").distinct(), "similar")


def jaccard_join(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` (whole numbers) and ``text``; other columns are
    ignored.  Words stand between ASCII white space and A-Z are lower-cased.  A
    text with fewer than ``width`` words has one shingle, its whole sequence;
    null and blank texts have none and are linked with nothing.

    Returns ``doc_id, n_shingles, component_id`` for each row, where the
    component is the smallest id that links reach, the row's own included.
    Repeated rows are returned as often as they occur.  Rows without an id are
    linked through no one and have their set's smallest id, or null.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with session_conf(spark, BATCH):
        rows = stage_table(profiles(docs, width), "profiles")
        frequencies = _frequencies(rows.where("counts is not null"))
        keys = stage_table(shared_keys(rare_keys(docs, width, percent, frequencies)), "shared-keys")
    keys = stage_table(distinct_groups(keys), "groups")
    rows = rows.where("counts is null").drop("counts")
    nodes = stage_table(rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("rep"), F.first("point").alias("point"), F.first("fill").alias("fill"), F.first("n_shingles").alias("n_shingles")), "nodes")

    # Documents of about one size that share a key all try the one that shares most keys.
    degree = keys.groupBy("node").agg(F.sum("shared").alias("degree"))
    band = F.floor(F.log("size") / F.log(F.lit(100 / percent))).alias("band")
    met = keys.join(degree, "node").select("key", band, "node", F.struct("degree", "node").alias("self"))
    central = met.groupBy("key", "band").agg(F.max("self").alias("centre"))
    tries = met.join(central, ["key", "band"]).groupBy("node").agg(F.max("centre").alias("centre")).select("node", F.col("centre.node").alias("other")).where("node != other")
    reps = nodes.select("node", "rep")
    named = tries.join(reps, "node").join(reps.toDF("other", "other_rep"), "other")
    first = named.select(F.least("rep", "other_rep").alias("a"), F.greatest("rep", "other_rep").alias("b")).distinct()
    with session_conf(spark, BATCH):
        first = stage_table(without_unlike(possible(first, nodes, percent), nodes, percent), "first-pairs")
    links = similar(first, docs, nodes, width, percent)

    # What is still apart is compared by key: each set with its nearest, then all that is left.
    tried = first
    for nearest in (True, False):
        found = components(links).withColumnRenamed("node", "linked")
        placed = nodes.join(found, F.col("rep") == F.col("linked"), "left").where("rep is not null")
        placed = placed.select("node", "rep", "point", F.coalesce("component", "rep").alias("component"))
        marked = keys.join(placed.select("node", "component"), "node")
        unsettled = marked.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
        with session_conf(spark, BATCH):
            rows_left = keys.join(unsettled, "key").join(placed, "node").select("key", "rep", "size", "component", "point")
            rest = open_pairs(rows_left, percent, nearest).join(tried, ["a", "b"], "left_anti")
            rest = stage_table(without_unlike(rest, nodes, percent), "open-pairs")
        links = links.unionByName(similar(rest, docs, nodes, width, percent))
        tried = tried.unionByName(rest)

    found = components(links).withColumnRenamed("node", "linked")
    final = nodes.join(found, F.col("rep") == F.col("linked"), "left").select("node", F.coalesce("component", "rep").alias("component"))
    return rows.join(final, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
