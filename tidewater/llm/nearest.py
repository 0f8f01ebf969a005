"""Exact top-k search by inner product with one ball tree for each shard.

A ball holds a group of vectors; the inner product of a query with any of them
is at most ``query . centre + |query| * radius``.  A search visits the child first
that is better for most queries of a block, and leaves out every ball that cannot
beat a query's kth score so far.  Each query searches one shard first, and the kth
score found there is the bar that all other shards start from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import stage_table

HITS = "query_id bigint, vec_id bigint, score bigint"
LEAF = 256
LOWEST = np.iinfo(np.int64).min


def ball_tree(ids: np.ndarray, points: np.ndarray) -> dict:
    """Split the points at the median of their widest direction until a ball holds at most ``LEAF``."""
    order, nodes = np.arange(len(ids)), []

    def build(start: int, end: int) -> int:
        own = points[order[start:end]].astype(float)
        centre = own.mean(axis=0)
        away = own - centre
        me = len(nodes)
        nodes.append([start, end, -1, -1, centre, float(np.sqrt((away**2).sum(axis=1).max()))])
        if end - start > LEAF and nodes[me][5] > 0:
            along = away @ (away[(away**2).sum(axis=1).argmax()])
            order[start:end] = order[start:end][np.argsort(along, kind="stable")]
            half = (start + end) // 2
            nodes[me][2], nodes[me][3] = build(start, half), build(half, end)
        return me

    build(0, len(ids))
    return {"ids": ids[order], "points": points[order], "floats": points[order].astype(float), "nodes": nodes}


def search(tree: dict, query_ids: np.ndarray, queries: np.ndarray, bar: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query, vector and score of each query's best ``k`` in one tree, without scores below ``bar``."""
    ids, points, nodes = tree["ids"], tree["points"], tree["nodes"]
    n = len(ids)
    largest = np.sqrt((queries.astype(float) ** 2).sum(axis=1).max() * np.einsum("ij,ij->i", tree["floats"], tree["floats"]).max())
    if largest * n >= 2**62:
        raise ValueError("components are too large for 64-bit scores")
    # One integer orders by score, then by smaller id: score * n + rank of the id from the end.
    rank = np.empty(n, np.int64)
    rank[np.argsort(ids, kind="stable")] = np.arange(n)[::-1]
    floats, exact = queries.astype(float), largest < 2**52
    lengths = np.sqrt((floats**2).sum(axis=1))
    best = np.full((len(queries), k), LOWEST, np.int64)
    centres, radii = np.stack([x[4] for x in nodes]), np.array([x[5] for x in nodes])
    bounds = floats @ centres.T + lengths[:, None] * radii
    bounds += 1e-6 + np.abs(bounds) * 1e-9  # rounding must not hide an equal score

    def visit(node: int, who: np.ndarray) -> None:
        least = best[who].min(axis=1)
        floor = np.maximum(bar[who], np.where(least == LOWEST, LOWEST, least // n))
        near = bounds[who, node] >= floor
        who, floor = who[near], floor[near]
        if not len(who):
            return
        start, end, left, right = nodes[node][:4]
        if left < 0:
            for a in range(start, end, 4 * LEAF):  # equal vectors can make a large leaf
                b = min(end, a + 4 * LEAF)
                scores = floats[who] @ tree["floats"][a:b].T if exact else queries[who] @ points[a:b].T
                hit = np.flatnonzero(scores.max(axis=1) >= floor)  # most queries find nothing new in most balls
                some, scores = who[hit], scores[hit].astype(np.int64)
                keys = scores * n + rank[a:b]
                keys[(scores < bar[some][:, None]) | (query_ids[some][:, None] == ids[a:b])] = LOWEST
                both = np.concatenate([best[some], keys], axis=1)
                best[some] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
            return
        # Queries stay together, so that each ball takes one product: most of them choose the way.
        first = 2 * np.count_nonzero(bounds[who, left] >= bounds[who, right]) >= len(who)
        for child in (left, right) if first else (right, left):
            visit(child, who)

    visit(0, np.arange(len(queries)))
    who, at = np.nonzero(best != LOWEST)
    keys = best[who, at]
    by_rank = np.empty(n, np.int64)
    by_rank[rank] = ids
    return query_ids[who], by_rank[keys % n], keys // n


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 32768, block_rows: int = 512) -> DataFrame:
    """The ``k`` vectors with the highest inner products for each query, exactly.

    Both frames have ``vec_id`` and ``vector`` (whole numbers, of one length).
    A vector is no candidate for the query with its own id.  Equal scores go to
    the smaller id.  Rows without an id or a vector take no part; of an id with
    several vectors, the smallest counts.  Scores must stay below 2**49, else
    the search stops with an error.

    Returns ``query_id, rank, vec_id, score``.  A task holds the tree of one shard,
    about ``shard_rows`` vectors, and the queries stream past it, ``block_rows`` at a
    time; only queries are sent to every shard.
    """
    clean = lambda df: df.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vectors, queries = stage_table(clean(vectors), "vectors"), stage_table(clean(queries), "query-vectors")
    shards = max(1, -(-vectors.count() // shard_rows))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    held = vectors.select(own.alias("shard"), F.lit(False).alias("asks"), "vec_id", "vector", F.lit(int(LOWEST)).alias("bar"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, tree = [], None
        for batch in batches:
            first = batch.num_rows - (pc.sum(batch["asks"]).as_py() or 0)  # a shard's vectors come before all queries
            if first:
                parts.append((batch["vec_id"].to_numpy()[:first], _matrix(batch["vector"].slice(0, first))))
            for at in range(first, batch.num_rows, block_rows):
                if tree is None and parts:
                    tree, parts = ball_tree(*(np.concatenate(x) for x in zip(*parts))), []
                if tree:
                    block = batch.slice(at, block_rows)
                    found = search(tree, block["vec_id"].to_numpy(), _matrix(block["vector"]), block["bar"].to_numpy(), k)
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    def searched(asked: DataFrame, wanted: Column) -> DataFrame:
        """Search each query in the shards ``wanted``."""
        sent = asked.select(F.explode(wanted).alias("shard"), F.lit(True).alias("asks"), "vec_id", "vector", "bar")
        dealt = held.unionByName(sent).repartitionById(shards, "shard").sortWithinPartitions("asks")
        return dealt.drop("shard").mapInArrow(run, HITS)

    near = stage_table(searched(queries.withColumn("bar", F.lit(int(LOWEST))), F.array(own)), "near-hits")
    bars = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("found"))
    asked = queries.join(bars.hint("merge"), F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "vector", F.coalesce("found", F.lit(int(LOWEST))).alias("bar"))
    others = F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), own)
    far = stage_table(searched(asked, others), "far-hits")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.unionByName(far).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
