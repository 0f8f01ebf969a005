"""An archive of the change log, partitioned by event hour, that holds every event once.

Copies of an event have the same time, so they fall in the same hour.  A batch is
therefore compared only with the stored positions of the hours that it holds, and
no state grows with the log.  The comparison also makes batches repeatable: what a
failed attempt has stored already is recognised and left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.dates import epoch_millis_to_timestamp
from tidewater.session import session_conf
from tidewater.storage import make_folder
from tidewater.streaming.changes import ENVELOPE, ENVELOPE_COLUMNS, POSITION

ARCHIVE_SCHEMA = f"{ENVELOPE}, phour string"


def event_hour(df: DataFrame) -> DataFrame:
    """Add ``phour``, the UTC hour of an event as text such as 2024101812; null without a time."""
    return df.withColumn("phour", F.date_format(epoch_millis_to_timestamp("ts_ms"), "yyyyMMddHH"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived events with their hour; a filter on ``phour`` reads only those partitions."""
    # By default Spark lists each partition's folder in a task of its own.
    with session_conf(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}):
        return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def archive_batch(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Append the events of a batch that the archive at ``path`` lacks."""
    make_folder(path)
    events = event_hour(batch.select(*ENVELOPE_COLUMNS))
    # The hours of a batch, a list that is bounded by time and not by events.
    hours = [r["phour"] for r in events.select("phour").distinct().collect()]
    if not hours:
        return
    known = ", ".join(f"'{hour}'" for hour in hours if hour) or "null"
    stored = read_archive(spark, path).where(f"phour in ({known})" + (" or phour is null" if None in hours else ""))
    fresh = events.dropDuplicates(POSITION).join(stored.select(*POSITION), POSITION, "left_anti")
    # Brings the rows of an hour together, so that they fill few files, and splits a busy hour.
    # Small partitions aren't merged: a backlog of many hours is many files, for all cores to write.
    with session_conf(fresh.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        fresh.hint("rebalance", "phour").write.mode("append").partitionBy("phour").parquet(path)


def start_archive(changes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that archives the change log at ``path``, by default every 3 seconds."""
    spark = changes.sparkSession
    writer = changes.writeStream.foreachBatch(lambda batch, _: archive_batch(spark, batch, path))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "3 seconds"})).start()
