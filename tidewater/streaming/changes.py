"""Row-change events: envelope, selection, classification and decoding.

Every function here is a plain DataFrame transformation, so it applies to a
batch read of the captured log and to a streaming read alike.

Envelope: ``db, table, event_type, log_index, log_offset, row_index, ts_ms,
before, after, statement``.  Row images are JSON text.  Events are ordered by
their log position ``(log_index, log_offset, row_index)``, never by arrival;
rows equal in position are copies of one event.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import epoch_millis_to_timestamp
from tidewater.operators.reshape import filter_equals
from tidewater.session import session_conf

ENVELOPE = (
    "db string, table string, event_type string, log_index bigint, log_offset bigint, row_index int, "
    "ts_ms bigint, before string, after string, statement string"
)
ENVELOPE_COLUMNS = [c.strip().split(" ")[0] for c in ENVELOPE.split(",")]
POSITION = ["log_index", "log_offset", "row_index"]

# Event types and the change kind each one stands for; other types are bookkeeping.
EVENT_KINDS = {
    "write_rows": "insert",
    "update_rows": "update",
    "delete_rows": "delete",
    "rows_query": "row_query",
    "query": "query",
}
ROW_EVENTS = ("write_rows", "update_rows", "delete_rows")


def read_changes(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Unbounded stream of change events captured as files, with the declared envelope.

    The schema is declared, never inferred.  ``file_glob`` selects the log's
    files inside a shared folder.
    """
    reader = spark.readStream.schema(ENVELOPE).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def changes_from_position(df: DataFrame, log_index: int, log_offset: int) -> DataFrame:
    """Events at or after ``(log_index, log_offset)``, compared as a pair.

    Written as plain comparisons so Parquet row groups before the start are
    skipped by the pushed-down filter.
    """
    li, lo = F.col("log_index"), F.col("log_offset")
    return df.where((li > F.lit(log_index)) | ((li == F.lit(log_index)) & (lo >= F.lit(log_offset))))


def before_position(df: DataFrame, log_index: int, log_offset: int) -> DataFrame:
    """Events strictly before ``(log_index, log_offset)``."""
    li, lo = F.col("log_index"), F.col("log_offset")
    return df.where((li < F.lit(log_index)) | ((li == F.lit(log_index)) & (lo < F.lit(log_offset))))


def whole_match(c: Column, pattern: str) -> Column:
    """Regular-expression match of the whole value (a null value never matches)."""
    return c.rlike(rf"\A(?:{pattern})\z")


def filter_change_tables(df: DataFrame, db_pattern: str, table_pattern: str) -> DataFrame:
    """Events of databases and tables whose names match the patterns in full."""
    return df.where(whole_match(F.col("db"), db_pattern) & whole_match(F.col("table"), table_pattern))


def only_table(df: DataFrame, db: str, table: str) -> DataFrame:
    """Events of exactly one table."""
    return filter_equals(df, {"db": db, "table": table})


def change_kind(event_type: Column) -> Column:
    expr = None
    for et, kind in EVENT_KINDS.items():
        expr = (F.when if expr is None else expr.when)(event_type == F.lit(et), F.lit(kind))
    return expr


def classify_changes(df: DataFrame) -> DataFrame:
    """Events labelled insert, update, delete, row_query or query; bookkeeping dropped."""
    return df.withColumn("kind", change_kind(F.col("event_type"))).where(F.col("kind").isNotNull())


def image_id(image: Column) -> Column:
    """The ``id`` of a JSON row image, or null (a streaming parse that reads one field)."""
    return F.from_json(image, "id bigint").getField("id")


def decode_image(
    df: DataFrame,
    image: Column,
    schema: str,
    keep: Sequence[str] = (),
    millis_fields: Sequence[str] = ("updated_at",),
) -> DataFrame:
    """Typed columns of a JSON row image (parsed once); epoch-millisecond fields
    become UTC timestamps.  Fields named in ``millis_fields`` must be declared
    ``bigint`` in ``schema``.  ``keep`` columns come first."""
    names = [f.strip().split(" ")[0] for f in schema.split(",")]
    parsed = df.select(*keep, F.from_json(image, schema).alias("_img"))
    return parsed.select(
        *keep,
        *[
            (epoch_millis_to_timestamp(F.col(f"_img.{n}")) if n in millis_fields else F.col(f"_img.{n}")).alias(n)
            for n in names
        ],
    )


def decode_charsets(df: DataFrame, db: str, table: str, schema: str, charsets: Mapping[str, str]) -> DataFrame:
    """Row images of one table with readable texts, where the log holds them as bytes in Base64.

    ``charsets`` names the charset of each such field; ``schema`` declares all fields.
    Bytes that a charset lacks become U+FFFD and fail nothing.  Null fields stay null
    and other tables' events stay as they are.
    """
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def readable(image: Column) -> Column:
        fields = F.from_json(image, schema)
        as_text = lambda n: F.decode(F.try_to_binary(fields[n], F.lit("base64")), charsets[n])
        return F.to_json(F.struct(*[(as_text(n) if n in charsets else fields[n]).alias(n) for n in names]))

    own = F.coalesce((F.col("db") == db) & (F.col("table") == table), F.lit(False))
    # Both settings are read when the expressions are built.
    with session_conf(df.sparkSession, {"spark.sql.legacy.javaCharsets": "true", "spark.sql.legacy.codingErrorAction": "true"}):
        return df.withColumns({c: F.when(own & F.col(c).isNotNull(), readable(F.col(c))).otherwise(F.col(c)) for c in ("before", "after")})


def row_touches(df: DataFrame, keys: Sequence[str] = ("db", "table")) -> DataFrame:
    """Each row event as the key changes it makes: ``keys, id, position, deleted, image``.

    Inserts and updates upsert the after image under its id; deletes remove
    the before image's id, and so does an update from one id to another.  A null
    image neither upserts nor removes; other event types touch nothing.
    """
    ids = df.where(F.col("event_type").isin(*ROW_EVENTS)).select(
        *keys,
        *POSITION,
        "event_type",
        "after",
        image_id(F.col("before")).alias("_bid"),
        image_id(F.col("after")).alias("_aid"),
    )
    et, bid, aid = F.col("event_type"), F.col("_bid"), F.col("_aid")
    upsert = F.when(
        et.isin("write_rows", "update_rows") & aid.isNotNull(),
        F.struct(aid.alias("id"), F.lit(False).alias("deleted"), F.col("after").alias("image")),
    )
    removal = F.when(
        bid.isNotNull() & ((et == F.lit("delete_rows")) | ((et == F.lit("update_rows")) & (bid != aid))),
        F.struct(bid.alias("id"), F.lit(True).alias("deleted"), F.lit(None).cast("string").alias("image")),
    )
    rows = ids.select(*keys, *POSITION, F.filter(F.array(upsert, removal), lambda t: t.isNotNull()).alias("_t"))
    # inline_outer plus a null filter: a plain inline would make the optimizer
    # add a "non-empty array" filter that re-parses both images before the shuffle.
    return rows.select(*keys, *POSITION, F.inline_outer("_t")).where(F.col("id").isNotNull())


def latest_touch(touches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest touch per key by ``(origin, log position)``.

    ``origin`` is 0 for seeded snapshot rows and 1 for events, so snapshot
    rows precede every event.  The aggregate is a partial (map-side) max, so a
    key changed constantly (a hot stock row) costs one row per task in the
    shuffle.  Copies of one event are equal and collapse.
    """
    t = touches if "origin" in touches.columns else touches.withColumn("origin", F.lit(1))
    latest = t.groupBy(*keys).agg(
        F.max(
            F.struct("origin", *POSITION, "deleted", "image")
        ).alias("_last")
    )
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in ["origin", *POSITION, "deleted", "image"]])
