"""Aggregations: pivots, once-per-id sums, first-per-key and stage counts.

All of them are expressed as built-in aggregates, so Spark runs a partial
(map-side) aggregation before the shuffle; a hot key costs one row per map
task in the shuffle, not all of its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import parse_number

# Exact type used when adding money values, so totals do not depend on the
# order in which partitions are combined.
SUM_TYPE = "decimal(38,10)"


def exact_sum(c: Column | str) -> Column:
    """Sum of doubles, in decimal where every value fits (then order independent), else as doubles."""
    col = F.col(c) if isinstance(c, str) else c
    exact = col.try_cast(SUM_TYPE)
    fits = F.coalesce(exact.cast("double") == col, F.lit(False)) | col.isNull()
    return F.coalesce(F.when(F.bool_and(fits), F.try_sum(exact)).cast("double"), F.sum(col))


def distinct_id_sum(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    value_col: str,
    out: str = "value",
    count_out: str | None = None,
) -> DataFrame:
    """Sum ``value_col`` once per distinct non-null ``id_col`` within each key group.

    An id with conflicting values counts with its largest value; rows with a
    null id and ids with only null values add nothing.  Every group appears,
    with 0 when nothing adds to it.  Two ids with equal values both count, so
    this is not ``SUM(DISTINCT value)``.

    Plan: aggregate to one row per (keys, id) first, then per keys.  Both steps
    are partial aggregates, so a brand holding a third of all rows is reduced
    map-side before it is shuffled.
    """
    idc = F.col(id_col)
    per_id = df.groupBy(*keys, id_col).agg(
        F.max(F.when(idc.isNotNull(), F.col(value_col))).alias("_value")
    )
    aggs = [F.coalesce(exact_sum("_value"), F.lit(0.0)).alias(out)]
    if count_out:
        aggs.append(F.count(id_col).alias(count_out))
    return per_id.groupBy(*keys).agg(*aggs)


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    attribute: str,
    value: str,
    values: Sequence[str],
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Long to wide: one row per key, one column per listed attribute value.

    Repeated settings are summed (exactly, in decimal), text values are read
    as doubles (non-numbers are null) and a cell with no numeric value is
    null.  The attribute values are passed in, so Spark needs no extra job to
    discover them, and the pivot is one hash aggregation with a partial step.
    """
    names = dict(names or {})
    num = parse_number(value)
    aggs = [exact_sum(F.when(F.col(attribute) == F.lit(v), num)).alias(names.get(v, v)) for v in values]
    return df.groupBy(*keys).agg(*aggs)


def group_max(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Collapse rows per key with the maximum of each column."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])


def concat_distinct(c: Column | str, sep: str = "|") -> Column:
    """Aggregate: a group's distinct non-null strings, sorted and joined; ``""`` if none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat_ws(sep, F.sort_array(F.collect_set(col)))


def dedupe_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep one row per key: the first in ``order`` (ascending).

    Written as ``min_by`` over a struct of the remaining columns, which Spark
    pre-aggregates map-side; unlike a ``row_number`` window it never gathers
    all rows of a hot key into one task.
    """
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*rest), F.struct(*order_cols)).alias("_first")
    )
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*df.columns)


def stage_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named stage with its row count, computed in a single job."""
    parts = [
        f.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
        for name, f in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
