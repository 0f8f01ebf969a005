"""Delimited-text and JSON sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = True,
    schema: T.StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited text with a header.

    Without a schema the column types are inferred, which costs one extra
    pass over the files; jobs that run regularly should pass a schema.
    Standard quoting (a quote inside a field is doubled) is assumed.
    """
    reader = (
        spark.read.option("header", str(header).lower())
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read JSON lines (one document per line), inferring nested types unless a schema is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def infer_json_schema(df: DataFrame, column: str) -> T.StructType:
    """Schema of a column of JSON documents, inferred by Spark's JSON reader over all rows.

    The documents are staged as text files first, so inference runs in the
    JVM on every executor and no document passes through Python.
    """
    from tidewater.session import scratch_dir

    path = f"{scratch_dir(df.sparkSession, 'json-infer')}/docs"
    # One document per line: line breaks in valid JSON are whitespace between tokens.
    one_line = F.regexp_replace(F.col(column), r"[\r\n]+", " ")
    df.select(one_line.alias("value")).where(F.col("value").isNotNull()).write.text(path)
    # Broken documents are left out of inference instead of adding a corrupt-record column.
    return df.sparkSession.read.option("mode", "DROPMALFORMED").json(path).schema


def parse_json_strings(df: DataFrame, column: str, schema: T.StructType | str | None = None) -> Column:
    """A column of JSON strings as a typed struct.

    Text that does not fit the schema gives null fields instead of failing.
    Without a schema one is inferred from the whole column first.
    """
    target = schema if schema is not None else infer_json_schema(df, column)
    return F.from_json(F.col(column), target)
