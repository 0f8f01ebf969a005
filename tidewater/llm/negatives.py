"""Hard negatives: rows of another label that are nearly as close to an anchor as its own kind.

Scores are integer inner products, so all sums are exact.  Anchors and candidates are
multiplied as tiles by Strassen's recursion, seven products of half the size instead of
eight.  A tile's best rows go into heaps of fixed size, one for each anchor or for each
window of scores below one of its positives; heaps of different tiles merge, in a task
and then between tasks, so no task sees all candidates of an anchor.

Candidates are dealt to shards once.  Each task holds one shard and streams the blocks
of anchors past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import session_conf, stage_table

#: Candidates that a task holds, and the rows of a tile on either side.
SHARD, TILE, ANCHORS = 50_000, 4096, 256
#: Sides up to which a product is taken directly.
LEAF = 32
#: Below any score that can occur: an empty place in a heap.
NONE = -(1 << 62)
BLOCKS = "ids array<bigint>, labels array<int>, sizes array<int>, vectors array<bigint>, positive_ids array<bigint>, positive_scores array<bigint>"
FOUND = "anchor_id bigint, positive_id bigint, found_id bigint, positive_score bigint, score bigint"


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices by Strassen's recursion.

    An odd side gets a row or column of zeros.  Like all sums of 64-bit integers,
    the result is exact as long as it fits.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1, p2, p3 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    p4, p5 = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    p6, p7 = multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


class Heaps:
    """The ``size`` best rows for each of ``count`` places, higher scores first, then smaller ids."""

    def __init__(self, count: int, size: int) -> None:
        self.scores, self.ids = np.full((count, size), NONE), np.full((count, size), NONE)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a tile into the heaps of ``rows``; its ``ids`` ascend, and rows to leave out score ``NONE``."""
        size, scores, every = self.scores.shape[1], scores.copy(), np.arange(len(rows))
        best_scores, best_ids = [self.scores[rows]], [self.ids[rows]]
        for _ in range(min(size, len(ids))):
            at = scores.argmax(axis=1)  # the first of equal scores, so the smallest id
            best_scores.append(scores[every, at][:, None])
            best_ids.append(ids[at][:, None])
            scores[every, at] = NONE
        both, found = np.hstack(best_scores), np.hstack(best_ids)
        order = np.lexsort((found, -both))[:, :size]
        self.scores[rows], self.ids[rows] = np.take_along_axis(both, order, 1), np.take_along_axis(found, order, 1)


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows put together to blocks of at most ``size``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                flat = {c: part[c].flatten() for c in ("vector", "positive_ids", "positive_scores")}
                sizes = part["vector"].value_lengths()
                columns = [part["vec_id"], part["label"], sizes, *flat.values()]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in columns]
                yield pa.RecordBatch.from_arrays(lists, names=[c.split()[0] for c in BLOCKS.split(", ")])

    return rows.mapInArrow(run, BLOCKS)


def _matrix(sizes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Vectors as rows; what a shorter one lacks is 0."""
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    k = min(a.shape[1], b.shape[1])
    return multiply(a[:, :k], b[:, :k].T)


def _search(candidates: DataFrame, anchors: DataFrame, shards: int, search) -> DataFrame:
    """``search`` each block of anchors in each shard of candidates: ``FOUND``, the best of the shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, shard = [], None
        for batch in batches:
            for i, kind in enumerate(batch["kind"].to_pylist()):
                ids, labels, sizes, values, positive_ids, positive_scores = (batch[c.split()[0]][i].values.to_numpy(zero_copy_only=False) for c in BLOCKS.split(", "))
                vectors = _matrix(sizes, values)
                if kind == 0:  # all candidates of a shard come before the anchors
                    parts.append((ids, labels, vectors))
                    continue
                if shard is None:
                    shard, width = [], max((p[2].shape[1] for p in parts), default=0)
                    if parts:
                        every = [np.concatenate(x) for x in zip(*((a, b, np.pad(v, ((0, 0), (0, width - v.shape[1])))) for a, b, v in parts))]
                        order = np.argsort(every[0], kind="stable")
                        shard = [x[order] for x in every]
                if len(shard):
                    columns = search((ids, labels, vectors), shard, positive_ids.reshape(len(ids), -1), positive_scores.reshape(len(ids), -1))
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=[c.split()[0] for c in FOUND.split(", ")])

    held = candidates.select(F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("kind"), "*")
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("kind"), "*")
    dealt = held.unionByName(asked).repartitionById(shards, "shard").sortWithinPartitions("shard", "kind")
    return dealt.drop("shard").mapInArrow(run, FOUND)


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Merge the heaps of all shards: the first ``k`` of each key with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """The best negatives of each anchor below each of its positives.

    ``vectors`` and ``anchors`` have ``vec_id, label, vector``, with whole-number
    components; a vector that is shorter than others counts as 0 there.  An anchor's
    positives are the ``positives`` best other rows of its label.  For each of them the
    ``negatives`` best rows of other labels are returned whose score lies between
    ``least`` and ``most`` percent of the positive's.  Equal scores go by smaller id.
    Rows with a null id, label or vector take no part.
    """
    spark = vectors.sparkSession
    empty = F.array().cast("array<bigint>")
    clean = lambda df: df.select(F.col("vec_id").cast("bigint"), F.col("label").cast("int"), F.col("vector").cast("array<bigint>")).dropna()
    plain = lambda df: df.select("*", empty.alias("positive_ids"), empty.alias("positive_scores"))
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(TILE)}):
        candidates = stage_table(_blocks(plain(clean(vectors)), TILE), "candidate-blocks")
        rows = stage_table(clean(anchors), "anchors")
        first = stage_table(_blocks(plain(rows), ANCHORS), "anchor-blocks")
    shards = max(1, -(-(candidates.agg(F.sum(F.size("ids"))).first()[0] or 0) // SHARD))

    def same_label(asked, shard, *_):
        (ids, labels, vectors), (found, kinds, others) = asked, shard
        heaps = Heaps(len(ids), positives)
        for label in np.intersect1d(labels, kinds):
            mine, theirs = np.flatnonzero(labels == label), np.flatnonzero(kinds == label)
            for at in range(0, len(theirs), TILE):
                part = theirs[at : at + TILE]
                scores = _product(vectors[mine], others[part])
                scores[ids[mine][:, None] == found[part]] = NONE
                heaps.add(mine, scores, found[part])
        row, place = np.nonzero(heaps.scores > NONE)
        score = heaps.scores[row, place]
        return ids[row], heaps.ids[row, place], heaps.ids[row, place], score, score

    def other_labels(asked, shard, positive_ids, positive_scores):
        (ids, labels, vectors), (found, kinds, others) = asked, shard
        windows = positive_ids.shape[1]
        heaps, every = Heaps(len(ids) * windows, negatives), np.arange(len(ids))
        for at in range(0, len(found), TILE):
            scores = _product(vectors, others[at : at + TILE])
            other = labels[:, None] != kinds[at : at + TILE]
            for i in range(windows):
                own = positive_scores[:, i : i + 1]
                fits = other & (own != NONE) & (least * own <= 100 * scores) & (100 * scores <= most * own)
                heaps.add(every * windows + i, np.where(fits, scores, NONE), found[at : at + TILE])
        row, place = np.nonzero(heaps.scores > NONE)
        return ids[row // windows], positive_ids.ravel()[row], heaps.ids[row, place], positive_scores.ravel()[row], heaps.scores[row, place]

    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        near = stage_table(_search(candidates, first, shards, same_label), "near-positives")
    nearest = F.array_sort(F.collect_list(F.struct("rank", "found_id", "score")))
    own = _best(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(nearest.alias("best"))
    # Each anchor has as many windows; the empty ones take nothing.
    filled = lambda field: F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.coalesce(F.get(F.col(f"best.{field}"), i - 1), F.lit(NONE)))
    asked = rows.join(own, "vec_id").select("vec_id", "label", "vector", filled("found_id").alias("positive_ids"), filled("score").alias("positive_scores"))
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(TILE)}):
        second = stage_table(_blocks(asked, ANCHORS), "anchor-windows")
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        hard = stage_table(_search(candidates, second, shards, other_labels), "near-negatives")
    return _best(hard, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
