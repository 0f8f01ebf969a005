"""Projections, filters and reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, names: str) -> DataFrame:
    """Project the columns named in a comma-separated list; names are trimmed.

    An unknown name raises instead of being silently skipped.
    """
    wanted = [n.strip() for n in names.split(",") if n.strip()]
    missing = [n for n in wanted if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; available: {df.columns}")
    return df.select(*wanted)


def relabel_columns(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Order columns as ``labels`` lists them and rename each to its display label.

    Labels may hold CJK text, ``-``, ``%`` or brackets.
    """
    return df.select(*[F.col(f"`{src}`").alias(label) for src, label in labels.items()])


def filter_equals(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Keep rows whose columns equal the given constants (pushed to the scan)."""
    cond = F.lit(True)
    for c, v in values.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)


def drop_sentinel(df: DataFrame, column: str, sentinel: str = "NULL") -> DataFrame:
    """Drop rows whose column is null or equals a text placeholder (case-sensitive)."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != F.lit(sentinel)))


def fill_nulls(df: DataFrame, value: int | float, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in the chosen columns with a constant."""
    return df.fillna(value, subset=list(columns))


def explode_records(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per struct of an array column, its fields as columns.

    Null and empty arrays give no row.
    """
    return df.select(*keep, F.inline(F.col(column)))


def dotted_parts(name: Column) -> Column:
    """Parts of a dotted name after trailing dots are stripped (empty parts kept)."""
    return F.split(F.regexp_replace(name, r"\.+\z", ""), r"\.", -1)


def parse_dotted_keys(
    df: DataFrame,
    name: str,
    value: str,
    attributes: Sequence[str],
    out: tuple[str, str] = ("queue", "attribute"),
) -> DataFrame:
    """Split ``entity.attribute`` names, keeping two-part names with an allowed attribute.

    Null names, names with one part or three or more parts, and attributes not
    listed (case-sensitive, untrimmed) are dropped.  Output: entity, attribute
    and the value unchanged.
    """
    parts = dotted_parts(F.col(name))
    keep = F.col(name).isNotNull() & (F.size(parts) == 2) & parts.getItem(1).isin(list(attributes))
    return df.where(keep).select(
        parts.getItem(0).alias(out[0]), parts.getItem(1).alias(out[1]), F.col(value).alias(value)
    )
