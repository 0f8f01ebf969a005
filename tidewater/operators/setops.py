"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_prefer_new(new: DataFrame, old: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fresh rows plus the stored rows whose key the fresh rows lack.

    The anti join shuffles both sides by key (or broadcasts the fresh side
    when its measured size is small); no row of either side is collected.
    """
    kept_old = old.join(new.select(*keys).distinct(), list(keys), "left_anti")
    return new.unionByName(kept_old.select(*new.columns))
