"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import stage_table


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, component``.

    ``links`` has two columns of one type, in either direction; null ends and
    loops link nothing, and a node without links gives no row.  Two steps
    alternate until the links stay the same: every node's larger neighbours are
    linked to its smallest one, then its smaller neighbours are.  That halves
    long chains, so rounds grow with the logarithm of their length.  A node's
    links are never gathered: its smallest neighbour is a partial aggregate and
    the join that hands it on can be split when one node has most links.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = stage_table(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    sign = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
    before, now = None, sign(edges)
    while now[0] and now != before:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        edges = stage_table(larger, "links")
        least = edges.groupBy("node").agg(F.min("other").alias("low"))
        smaller = edges.join(least, "node").where("other != low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        edges = stage_table(smaller.unionByName(least.withColumnRenamed("low", "other")).distinct(), "links")
        before, now = now, sign(edges)
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.withColumnRenamed("other", "component").unionByName(roots)
