"""Delimited-text writers and readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.session import session_conf

# Spark accepts GBK and GB2312 only with the legacy Java charset table.
LEGACY_CHARSETS = {"spark.sql.legacy.javaCharsets": "true"}


def write_csv_report(
    df: DataFrame, path: str, order: Sequence[Column], encoding: str = "GB2312", header: bool = True
) -> None:
    """Overwrite ONE sorted CSV file with a header, in ``encoding``.

    Meant for small reports (one row per queue, say): the rows are brought
    into one partition first and sorted there, so the sort survives.
    Characters the charset lacks become ``?``.
    """
    with session_conf(df.sparkSession, LEGACY_CHARSETS):
        (
            df.repartition(1)
            .sortWithinPartitions(*order)
            .write.mode("overwrite")
            .option("header", str(header).lower())
            .option("encoding", encoding)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path)
        )


def write_csv_parts(df: DataFrame, path: str, quote: str = "'", header: bool = False) -> None:
    """Overwrite a folder of parallel CSV part files.

    Empty strings are written as an empty quoted field and nulls as nothing,
    so the two stay distinct; spaces are kept, and a quote inside a value is doubled.
    """
    (
        df.write.mode("overwrite")
        .option("quote", quote)
        .option("escape", quote)
        .option("header", str(header).lower())
        .option("emptyValue", quote + quote)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv_parts(
    spark: SparkSession, path: str, schema: T.StructType | str, quote: str = "'", header: bool = False
) -> DataFrame:
    """Read part files written by ``write_csv_parts`` back with their schema."""
    return (
        spark.read.schema(schema)
        .option("quote", quote)
        .option("escape", quote)
        .option("header", str(header).lower())
        .option("multiLine", "true")
        .option("lineSep", "\n")  # else a carriage return in a text can pass for the end of a line
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
