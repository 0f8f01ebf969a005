"""Global order, positions, top-k and range clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.session import stage


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows in ``order`` with their rank 1..n.

    ``orderBy().limit()`` is planned as a per-partition top-k merged on one
    task, which holds at most ``n`` rows per partition.
    """
    top = df.orderBy(*order).limit(n)
    # The window runs over at most n rows, in a single partition by design.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def number_rows(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Number all rows 1..N in a global order without moving them into one partition.

    The sorted data is range-partitioned by Spark and staged once so the
    partition boundaries stay fixed; only one count per partition is
    collected to compute offsets, and each row's position is its partition
    offset plus its index inside the partition.  Rows equal in every sort key
    get a per-row tiebreaker after the keys, so even a run of identical rows
    holding a large share of the data is split across range partitions.
    """
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    sorted_df = stage(tied.orderBy(*order, F.col("_tie")).drop("_tie"))
    spark = df.sparkSession
    tagged = sorted_df.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["_n"]
    # One row per partition: bounded by the partition count, not the data size.
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offset_df), "_pid")
        .withColumn(pos_col, F.col("_offset") + local + F.lit(1))
        .drop("_pid", "_mid", "_offset")
    )


def range_partition(df: DataFrame, n: int, keys: Sequence[Column | str]) -> DataFrame:
    """Cluster rows into at most ``n`` disjoint key ranges, sorted inside each range."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)


def _in_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows sorted over all partitions and staged, with ``_part`` and ``_at``, their place in that order."""
    return stage(df.orderBy(*order)).select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at"))


def _earlier(ranged: DataFrame, summary: Column, combine) -> DataFrame:
    """``_part, _earlier`` for each partition: what ``combine`` makes of the ``summary`` of those before it.

    The window has one row for each partition, whatever the number of rows.
    """
    parts = ranged.groupBy("_part").agg(summary.alias("_summary"))
    before = combine(F.col("_summary")).over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    return F.broadcast(parts.select("_part", before.alias("_earlier")))


def last_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the rows before each row, by ``order`` within ``keys``.

    With the order reversed it is the next value.  Rows are dealt to partitions
    by key and order together, so a key that holds most rows is spread over many
    tasks; what a partition needs from those before it is one row for each of them.
    """
    own = [F.col(k) for k in keys]
    ranged = _in_order(df, [*own, *order])
    last = F.max_by(F.struct(*own, value.alias("_found")), F.when(value.isNotNull(), F.col("_at")))
    earlier = _earlier(ranged, last, lambda summary: F.last(summary, ignorenulls=True))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col("_earlier")[k])
    here = Window.partitionBy("_part", *keys).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    # The window shuffles its rows, so what comes from other partitions is joined after it.
    near = ranged.withColumn("_near", F.last(value, ignorenulls=True).over(here)).join(earlier, "_part")
    return near.withColumn(name, F.coalesce("_near", F.when(same, F.col("_earlier._found")))).select(*df.columns, name)


def sum_before(df: DataFrame, order: Sequence[Column], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows before each row, by ``order``; 0 for the first."""
    ranged = _in_order(df, order)
    joined = ranged.join(_earlier(ranged, F.sum(amount), F.sum), "_part")
    here = F.sum(amount).over(Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1))
    total = F.coalesce("_earlier", F.lit(0)) + F.coalesce(here, F.lit(0))
    return joined.withColumn(name, total).select(*df.columns, name)
