"""Database source over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table, or a subquery such as ``(SELECT ... WHERE ...) t``.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel id-range queries (the bounds only set the
    stride; rows outside them are still read by the first and last range).
    Without them a single task reads everything, which suits small tables only.
    """
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table_or_query,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table_or_query, properties=props)


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None):
    """``(min, max)`` of a numeric column, read by the database (one small row)."""
    row = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=dict(properties or {})
    ).collect()[0]
    return row[0], row[1]
