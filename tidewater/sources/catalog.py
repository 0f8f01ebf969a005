"""Catalog table source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_table(spark: SparkSession, name: str, where: Mapping[str, object] | None = None) -> DataFrame:
    """Read a catalog table, or some of its partitions, after checking that it exists.

    Equality filters on partition columns prune the partitions read.
    """
    if not spark.catalog.tableExists(name):
        raise ValueError(f"table {name} does not exist")
    df = spark.table(name)
    for k, v in (where or {}).items():
        df = df.where(F.col(k) == F.lit(v))
    return df
