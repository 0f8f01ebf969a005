"""Left outer equi-joins.  The physical strategy is Spark's: a side below
``spark.sql.autoBroadcastJoinThreshold`` (measured, and re-checked at run time
by adaptive execution) is broadcast; larger sides are shuffled, and adaptive
execution splits skewed join partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_on_canonical(left: DataFrame, right: DataFrame, key: str, canonical: Column | str) -> DataFrame:
    """Left join on ``left[key] == right[canonical]``; unmatched left rows stay."""
    canon = F.col(canonical) if isinstance(canonical, str) else canonical
    return left.join(right, left[key] == canon, "left")


def enrich_dimensions(df: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Chain code-to-name lookups.

    Each lookup is ``(dim, dim_code, df_code, out_name)``: the dimension's
    ``name``-like column (its second column) is attached as ``out_name``.  An
    unknown code gives null; a code listed n times gives n rows.
    """
    out = df
    for i, (dim, dim_code, df_code, out_name) in enumerate(lookups):
        value_col = [c for c in dim.columns if c != dim_code][0]
        d = dim.select(F.col(dim_code).alias(f"_code{i}"), F.col(value_col).alias(out_name))
        out = out.join(d, out[df_code] == d[f"_code{i}"], "left").drop(f"_code{i}")
    return out


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of two tables already aggregated by the same keys."""
    return left.join(right, list(keys), "left")


def pairs_within(df: DataFrame, group: Sequence[str], item: str, size: str, page: int = 500) -> DataFrame:
    """Every pair of items of a group once, the smaller first: ``group, <item>_a, <item>_b``.

    ``df`` has one row for each item of a group, and in ``size`` the number of its
    items.  A group of more than ``page`` items is cut into pages, and each pair of
    pages is joined apart, so that one large group is spread over many tasks.  Its
    items are sent once for each page; a small group's items are sent once.
    """
    pages = F.ceil(F.col(size) / page).cast("int")
    own = F.pmod(F.xxhash64(item), pages).cast("int")
    other = F.explode(F.sequence(F.lit(0), pages - 1))
    first = df.select(*group, F.col(item).alias(f"{item}_a"), own.alias("_page"), other.alias("_with"))
    second = df.select(*group, F.col(item).alias(f"{item}_b"), own.alias("_with"), other.alias("_page"))
    pairs = first.join(second, [*group, "_page", "_with"]).where(F.col(f"{item}_a") < F.col(f"{item}_b"))
    return pairs.select(*group, f"{item}_a", f"{item}_b")
