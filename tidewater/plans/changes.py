"""Change-capture jobs over the captured row-change log of a source database.

Inputs: ``change_events`` (the log, one row per row image or statement) and
``account_snapshot`` (the initial copy of table ``shop.account``).  The jobs
select and decode events, replay them into keyed replicas (as streams in
micro-batches, or as one batch aggregation), and report on the log.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.operators.ordering import top_n
from tidewater.session import read_table, scratch_dir, session_conf, stage
from tidewater.streaming.changes import (
    ENVELOPE_COLUMNS,
    POSITION,
    ROW_EVENTS,
    before_position,
    changes_from_position,
    classify_changes,
    decode_charsets,
    decode_image,
    filter_change_tables,
    image_id,
    latest_touch,
    only_table,
    read_changes,
    row_touches,
)
from tidewater.streaming.hourly import read_archive, start_archive
from tidewater.streaming.replica import live_rows, read_replica, seed_replica, start_replication
from tidewater.streaming.sinks import CSV_READ_OPTIONS, run_to_end, stop_after_first_batch, stream_to_sink

ACCOUNT_IMAGE = "id bigint, first_name string, level string, balance double, updated_at bigint"
STOCK_IMAGE = "id bigint, sku string, qty bigint, updated_at bigint"
# Charsets of account texts where the source logs them as bytes.
ACCOUNT_CHARSETS = {"first_name": "UTF-8", "level": "GBK"}
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Log files taken per micro-batch: large enough to catch up quickly on a
# backlog, small enough to bound one batch's work.
FILES_PER_TRIGGER = 1000

ACCOUNT = ("shop", "account")
STOCK = ("shop", "stock")


def change_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_events").select(*ENVELOPE_COLUMNS)


def row_events(spark: SparkSession, folder: str) -> DataFrame:
    """Row events of the log; statements and bookkeeping are dropped at the scan."""
    return change_log(spark, folder).where(F.col("event_type").isin(*ROW_EVENTS)).drop("statement")


def change_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log read as a stream from ``<folder>/change_events.parquet``, a file or a folder of files."""
    # A stream takes a single file only by a pattern; this one fits no other name.
    return read_changes(spark, f"{folder.rstrip('/')}/change_events.[p]arquet", "parquet", max_files_per_trigger=max_files_per_trigger)


def account_images(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as ``id, image`` with ``updated_at`` in epoch milliseconds."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    ms = F.timestamp_diff("MILLISECOND", epoch, F.col("updated_at"))
    image = F.to_json(F.struct("id", "first_name", "level", "balance", ms.alias("updated_at")))
    return snapshot.select(F.col("id").cast("bigint").alias("id"), image.alias("image"))


def decode_accounts(rows: DataFrame) -> DataFrame:
    return decode_image(rows, F.col("image"), ACCOUNT_IMAGE)


# ---------------------------------------------------------------- selections


def changes_from_start(spark: SparkSession, folder: str) -> DataFrame:
    """Events from log position (3, 1000) on, inclusive; every table and type."""
    return changes_from_position(change_log(spark, folder), 3, 1000)


def filter_account_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Events of tables ``account`` in databases ``shop`` and ``shop_test`` (whole-name match)."""
    return filter_change_tables(change_log(spark, folder), "shop|shop_test", "account")


def classified_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Events labelled by kind; bookkeeping events dropped."""
    return classify_changes(change_log(spark, folder))


def decode_account_images(spark: SparkSession, folder: str) -> DataFrame:
    """Account row events as typed columns: the after image, or the before image of a delete."""
    ev = classify_changes(only_table(row_events(spark, folder), *ACCOUNT))
    image = F.when(F.col("event_type") == "delete_rows", F.col("before")).otherwise(F.col("after"))
    return decode_image(ev, image, ACCOUNT_IMAGE, keep=[*POSITION, "kind"])


# ------------------------------------------------------- batch replay of state


def compact_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The latest event per (db, table, id), deletes kept as tombstones."""
    latest = latest_touch(row_touches(row_events(spark, folder)), ["db", "table", "id"])
    return latest.select("db", "table", "id", *POSITION, "deleted", "image")


def stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows of table shop.stock after every change, from an empty start."""
    touches = row_touches(only_table(row_events(spark, folder), *STOCK)).drop("db", "table")
    latest = latest_touch(touches, ["id"]).where(~F.col("deleted"))
    return decode_image(latest, F.col("image"), STOCK_IMAGE)


def account_state(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Live account rows after applying ``events`` to ``snapshot`` (batch replay)."""
    seeded = account_images(snapshot).select(
        "id",
        F.lit(0).alias("origin"),
        *[F.lit(-1).cast(t).alias(c) for c, t in zip(POSITION, ["bigint", "bigint", "int"])],
        F.lit(False).alias("deleted"),
        "image",
    )
    touches = row_touches(only_table(events, *ACCOUNT)).drop("db", "table").withColumn("origin", F.lit(1))
    latest = latest_touch(seeded.unionByName(touches), ["id"]).where(~F.col("deleted"))
    return decode_accounts(latest)


def account_state_as_of(spark: SparkSession, folder: str, log_index: int = 6, log_offset: int = 0) -> DataFrame:
    """The account table as it stood just before log position (6, 0)."""
    events = before_position(row_events(spark, folder), log_index, log_offset)
    return account_state(read_table(spark, folder, "account_snapshot"), events)


def hottest_changed_keys(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ten table rows changed most often (distinct log positions per row)."""
    ev = row_events(spark, folder)
    key_id = F.when(F.col("after").isNull(), image_id(F.col("before"))).otherwise(image_id(F.col("after")))
    per_position = ev.select("db", "table", key_id.alias("id"), *POSITION).distinct()
    counts = per_position.groupBy("db", "table", "id").agg(F.count(F.lit(1)).alias("changes"))
    order = [
        F.col("changes").desc(),
        F.col("db").asc_nulls_first(),
        F.col("table").asc_nulls_first(),
        F.col("id").asc_nulls_first(),
    ]
    return top_n(counts, order, n).select("rank", "db", "table", "id", "changes")


def next_moves(holders: DataFrame, moves: DataFrame) -> DataFrame:
    """Add ``next``: the position of the first move, after ``pos``, of the id that a row holds (``current_id``).

    An as-of lookup without a range join: holders and moves are put in one
    frame partitioned by id and ordered by position descending, and a running
    ``last(ignorenulls)`` over the rows before each holder finds the nearest
    later move.  Each row is read once; no (holder, move) pairs are formed.
    """
    held = holders.where("current_id is not null")
    probes = held.select(F.col("current_id").alias("_id"), "pos", F.struct(*held.columns).alias("holder"))
    no_holder = F.lit(None).cast(probes.schema["holder"].dataType).alias("holder")
    rows = moves.select(F.col("from_id").alias("_id"), "pos", no_holder).unionByName(probes)
    is_move = F.col("holder").isNull()
    w = Window.partitionBy("_id").orderBy(F.col("pos").desc(), is_move).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("next", F.last(F.when(is_move, F.col("pos")), ignorenulls=True).over(w))
    gone = holders.where("current_id is null").withColumn("next", F.lit(None).cast(rows.schema["pos"].dataType))
    return found.where(~is_move).select("holder.*", "next").unionByName(gone)


def follow_moves(moves: DataFrame) -> DataFrame:
    """Where each move leads in the end: ``from_id, pos, current_id, hops``.

    ``moves`` has ``from_id, pos, to_id, ends``.  Every move is linked to its
    successor once; then each round joins the links with themselves, which
    doubles the steps they span, so a chain of n moves takes about log2(n) rounds.
    """
    steps = moves.select(
        "from_id",
        "pos",
        F.when(~F.col("ends"), F.col("to_id")).alias("current_id"),
        F.when(F.col("ends"), 0).otherwise(1).alias("hops"),
    )
    links = stage(next_moves(steps, moves))
    while not links.where("next is not null").isEmpty():
        ahead = links.select(
            F.col("from_id").alias("current_id"),
            F.col("pos").alias("next"),
            F.col("current_id").alias("then_id"),
            F.col("hops").alias("more"),
            F.col("next").alias("after"),
        )
        jumped = links.where("next is not null").join(ahead, ["current_id", "next"])
        jumped = jumped.select(
            "from_id", "pos", F.col("then_id").alias("current_id"), (F.col("hops") + F.col("more")).alias("hops"), F.col("after").alias("next")
        )
        links = stage(links.where("next is null").unionByName(jumped))
    return links.drop("next")


def id_lineage(ids: DataFrame, events: DataFrame) -> DataFrame:
    """Each row of ``ids`` (``id``) followed through the id-changing updates and deletes of ``events``.

    Returns ``snapshot_id, current_id, hops``; the current id of a deleted row is null.
    """
    bid, aid, et = image_id(F.col("before")), image_id(F.col("after")), F.col("event_type")
    moved = (et == "delete_rows") | ((et == "update_rows") & ~bid.eqNullSafe(aid))
    found = events.where(bid.isNotNull() & moved).select(
        bid.alias("from_id"), F.struct(*POSITION).alias("pos"), F.struct((et == "delete_rows").alias("ends"), aid.alias("to_id")).alias("move")
    )
    # One move for each id and position: repeated events count once.
    moves = stage(found.groupBy("from_id", "pos").agg(F.min("move").alias("move")).select("from_id", "pos", "move.*"))
    start = F.struct(*[F.lit(-1).cast(t).alias(c) for c, t in zip(POSITION, ["bigint", "bigint", "int"])])
    held = next_moves(ids.select(F.col("id").alias("snapshot_id"), F.col("id").alias("current_id"), start.alias("pos")), moves)
    ends = follow_moves(moves).select(F.col("from_id").alias("current_id"), F.col("pos").alias("next"), F.col("current_id").alias("last_id"), "hops")
    return held.join(ends, ["current_id", "next"], "left").select(
        "snapshot_id",
        F.when(F.col("next").isNull(), F.col("current_id")).otherwise(F.col("last_id")).alias("current_id"),
        F.coalesce("hops", F.lit(0)).cast("int").alias("hops"),
    )


def account_id_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot account followed through id-changing updates to its current id."""
    return id_lineage(read_table(spark, folder, "account_snapshot"), only_table(row_events(spark, folder), *ACCOUNT))


# ------------------------------------------------------------------ streams


def read_change_events(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The log read as a stream with its declared schema, appended to Parquet and read back."""
    base = scratch_dir(spark, "read-changes")
    stream = change_stream(spark, folder, files_per_trigger)
    q = stream_to_sink(stream, "parquet", f"{base}/out", f"{base}/checkpoint", {"availableNow": True})
    run_to_end(q)
    return spark.read.parquet(f"{base}/out").select(*ENVELOPE_COLUMNS)


def tail_changes_to_csv(
    spark: SparkSession,
    changes: DataFrame,
    out: str,
    checkpoint: str,
    start: tuple[int, int],
    db_pattern: str,
    table_pattern: str,
    trigger: dict | None = None,
):
    """Tail the log from ``start``, keep matching tables and append them to CSV files."""
    selected = filter_change_tables(changes_from_position(changes, *start), db_pattern, table_pattern)
    return stream_to_sink(selected, "csv", out, checkpoint, trigger)


def read_change_csv(spark: SparkSession, path: str) -> DataFrame:
    from tidewater.streaming.changes import ENVELOPE

    return spark.read.schema(ENVELOPE).options(**CSV_READ_OPTIONS).csv(path)


def change_events_to_csv(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Account and stock events of database shop from position (2, 0), as CSV files.

    Production runs use the default 3-second trigger; here the stream drains
    what is available and stops.
    """
    base = scratch_dir(spark, "changes-csv")
    q = tail_changes_to_csv(
        spark,
        change_stream(spark, folder, files_per_trigger),
        f"{base}/out",
        f"{base}/checkpoint",
        (2, 0),
        "shop",
        "account|stock",
        {"availableNow": True},
    )
    run_to_end(q)
    return read_change_csv(spark, f"{base}/out")


def resume_change_stream(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Copy the log to CSV, stopping after the first micro-batch and resuming from the checkpoint."""
    base = scratch_dir(spark, "resume")
    out, cp = f"{base}/out", f"{base}/checkpoint"
    first = stream_to_sink(
        change_stream(spark, folder, files_per_trigger), "csv", out, cp, {"processingTime": "1 second"}
    )
    stop_after_first_batch(first)
    rest = stream_to_sink(change_stream(spark, folder, files_per_trigger), "csv", out, cp, {"availableNow": True})
    run_to_end(rest)
    return read_change_csv(spark, out)


def change_volume_by_day(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Running count of distinct events per table, event type and UTC day.

    The stream drops repeated log positions (remembered in state across
    batches, however late a copy arrives) and keeps running counts; each
    batch writes the complete, small result table.
    """
    from tidewater.functions.dates import epoch_millis_to_date

    base = scratch_dir(spark, "volume")
    stream = change_stream(spark, folder, files_per_trigger).dropDuplicates(POSITION)
    counts = stream.groupBy("db", "table", "event_type", epoch_millis_to_date(F.col("ts_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("events")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/out")

    # Seen positions can outgrow executor memory: keep the state in RocksDB
    # (local disk, snapshotted to the checkpoint) rather than on the JVM heap.
    with session_conf(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE}):
        q = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(write)
            .option("checkpointLocation", f"{base}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    run_to_end(q)
    return spark.read.parquet(f"{base}/out").select("db", "table", "event_type", "day", "events")


def hourly_change_archive(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Every event of the log once, archived as it streams in, in a table partitioned by event hour."""
    base = scratch_dir(spark, "hourly-archive")
    run_to_end(start_archive(change_stream(spark, folder, files_per_trigger), f"{base}/events", f"{base}/checkpoint", {"availableNow": True}))
    return read_archive(spark, f"{base}/events")


def _replicas(spark: SparkSession, folder: str, tables, seeds, restart: bool, files_per_trigger: int) -> dict[tuple[str, str], str]:
    """Bring a replica of each table up to date with the log; returns the path of each."""
    base = scratch_dir(spark, "replicas")
    paths = {t: f"{base}/{t[0]}/{t[1]}" for t in tables}
    for t, images in seeds.items():
        seed_replica(images, paths[t])
    cp = f"{base}/_checkpoint"
    if restart:
        stream = change_stream(spark, folder, files_per_trigger)
        first = start_replication(stream, paths, cp, trigger={"processingTime": "1 second"})
        stop_after_first_batch(first)
    q = start_replication(change_stream(spark, folder, files_per_trigger), paths, cp, trigger={"availableNow": True})
    run_to_end(q)
    return paths


def _of_all(paths: dict[tuple[str, str], str], rows) -> DataFrame:
    """The ``rows`` of every replica, with their ``db`` and ``table``."""
    parts = [rows(p).select(F.lit(db).alias("db"), F.lit(table).alias("table"), "*") for (db, table), p in paths.items()]
    return functools.reduce(DataFrame.unionByName, parts)


def _replicate(spark: SparkSession, *how) -> DataFrame:
    """The live rows of all replicas that ``_replicas`` keeps."""
    return _of_all(_replicas(spark, *how), lambda path: live_rows(spark, path))


def apply_account_changes(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The account replica after streaming every change onto the snapshot."""
    snapshot = read_table(spark, folder, "account_snapshot")
    rows = _replicate(spark, folder, [ACCOUNT], {ACCOUNT: account_images(snapshot)}, False, files_per_trigger)
    return decode_accounts(rows)


def replicate_encoded_accounts(
    spark: SparkSession, snapshot: DataFrame, changes: DataFrame, charsets: Mapping[str, str] = ACCOUNT_CHARSETS
) -> DataFrame:
    """The account replica after streaming onto the snapshot a log whose texts are bytes, each field in its own charset."""
    base = scratch_dir(spark, "encoded-replica")
    seed_replica(account_images(snapshot), f"{base}/account")
    readable = decode_charsets(changes, *ACCOUNT, ACCOUNT_IMAGE, charsets)
    run_to_end(start_replication(readable, {ACCOUNT: f"{base}/account"}, f"{base}/checkpoint", {"availableNow": True}))
    return decode_accounts(live_rows(spark, f"{base}/account"))


def route_change_tables(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Replicas of shop.account, shop.stock and shop_test.account, each from empty."""
    return _replicate(spark, folder, [ACCOUNT, STOCK, ("shop_test", "account")], {}, False, files_per_trigger)


def replicate_change_tables(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """shop.account seeded from the snapshot and shop.stock from empty, then kept
    current by the change stream, stopped after one batch and resumed."""
    snapshot = read_table(spark, folder, "account_snapshot")
    return _replicate(spark, folder, [ACCOUNT, STOCK], {ACCOUNT: account_images(snapshot)}, True, files_per_trigger)


def replica_bucket_layout(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The bucket of each live replicated row and the log position of the event that wrote it, null for snapshot rows."""
    snapshot = read_table(spark, folder, "account_snapshot")
    paths = _replicas(spark, folder, [ACCOUNT, STOCK], {ACCOUNT: account_images(snapshot)}, False, files_per_trigger)
    position = [F.when(F.col("origin") == 1, F.col(c)).alias(c) for c in POSITION]
    return _of_all(paths, lambda path: read_replica(spark, path).where(~F.col("deleted")).select("id", "bucket", *position))


def snapshot_load(source: DataFrame, path: str, key: str = "id", n: int = 8) -> None:
    """Overwrite a path table with ``source`` clustered into ``n`` disjoint key ranges."""
    source.repartitionByRange(n, F.col(key)).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def account_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Seed copy of the account table, clustered by id into 8 ranges, read back."""
    path = f"{scratch_dir(spark, 'snapshot')}/shop/account"
    snapshot_load(read_table(spark, folder, "account_snapshot"), path, "id", 8)
    return spark.read.parquet(path).select("id", "first_name", "level", "balance", "updated_at")


# DuckDB statements stating what each query returns, over the same tables.
_ENV = 'db, "table", event_type, log_index, log_offset, row_index, ts_ms, before, after, statement'
_BID = "try_cast(json_extract_string(before, '$.id') as bigint)"
_AID = "try_cast(json_extract_string(after, '$.id') as bigint)"

TOUCHES_SQL = f"""
  with e as (select distinct db, "table", event_type, log_index, log_offset, row_index, before, after
             from change_events where event_type in ('write_rows', 'update_rows', 'delete_rows'))
  select db, "table", {_AID} as id, log_index, log_offset, row_index, false as deleted, after as image
  from e where event_type in ('write_rows', 'update_rows') and {_AID} is not null
  union all
  select db, "table", {_BID} as id, log_index, log_offset, row_index, true as deleted, null as image
  from e where {_BID} is not null
    and (event_type = 'delete_rows' or (event_type = 'update_rows' and {_BID} <> {_AID}))
"""

_LATEST_SQL = f"""
  select * from ({TOUCHES_SQL})
  qualify row_number() over (partition by db, "table", id
                             order by log_index desc, log_offset desc, row_index desc) = 1
"""


def decoded_sql(fields: str) -> str:
    cols = []
    for f in fields.split(","):
        name, typ = f.split()
        if name == "updated_at":
            cols.append(f"epoch_ms(try_cast(json_extract_string(image, '$.{name}') as bigint)) as {name}")
        else:
            cols.append(f"try_cast(json_extract_string(image, '$.{name}') as {typ}) as {name}")
    return ", ".join(cols)


CHANGES_FROM_POSITION_SQL = f"""
select {_ENV} from change_events where log_index > 3 or (log_index = 3 and log_offset >= 1000)
"""

FILTER_CHANGE_TABLES_SQL = f"""
select {_ENV} from change_events
where regexp_full_match(db, 'shop|shop_test') and regexp_full_match("table", 'account')
"""

CLASSIFY_CHANGES_SQL = f"""
select {_ENV}, case event_type when 'write_rows' then 'insert' when 'update_rows' then 'update'
  when 'delete_rows' then 'delete' when 'rows_query' then 'row_query' when 'query' then 'query' end as kind
from change_events where event_type in ('write_rows', 'update_rows', 'delete_rows', 'rows_query', 'query')
"""

DECODE_ACCOUNT_IMAGES_SQL = f"""
with e as (select *, case when event_type = 'delete_rows' then before else after end as image,
  case event_type when 'write_rows' then 'insert' when 'update_rows' then 'update' else 'delete' end as kind
  from change_events where db = 'shop' and "table" = 'account'
  and event_type in ('write_rows', 'update_rows', 'delete_rows'))
select log_index, log_offset, row_index, kind,
  {decoded_sql('id bigint, first_name varchar, level varchar, balance double, updated_at bigint')}
from e
"""

COMPACT_CHANGE_LOG_SQL = f"""
select db, "table", id, log_index, log_offset, row_index, deleted, image from ({_LATEST_SQL})
"""

STOCK_LEVELS_SQL = f"""
select {decoded_sql('id bigint, sku varchar, qty bigint, updated_at bigint')}
from ({_LATEST_SQL}) where db = 'shop' and "table" = 'stock' and not deleted
"""


def _account_state_sql(event_filter: str) -> str:
    return f"""
with s as (select id, 0 as origin, -1 as log_index, -1 as log_offset, -1 as row_index, false as deleted,
             to_json(struct_pack(id := id, first_name := first_name, level := level, balance := balance,
                                 updated_at := epoch_ms(updated_at))) as image
           from account_snapshot),
t as (select id, 1 as origin, log_index, log_offset, row_index, deleted, image
      from ({TOUCHES_SQL.replace('from change_events where', 'from change_events where ' + event_filter + ' and')})
      where db = 'shop' and "table" = 'account'),
l as (select * from (select * from s union all select * from t)
      qualify row_number() over (partition by id order by origin desc, log_index desc, log_offset desc,
                                 row_index desc) = 1)
select {decoded_sql('id bigint, first_name varchar, level varchar, balance double, updated_at bigint')}
from l where not deleted
"""


APPLY_ACCOUNT_CHANGES_SQL = _account_state_sql("true")
ACCOUNT_STATE_AS_OF_SQL = _account_state_sql("(log_index < 6 or (log_index = 6 and log_offset < 0))")

HOTTEST_CHANGED_KEYS_SQL = f"""
with k as (select distinct db, "table", case when after is null then {_BID} else {_AID} end as id,
             log_index, log_offset, row_index
           from change_events where event_type in ('write_rows', 'update_rows', 'delete_rows')),
c as (select db, "table", id, count(*) as changes from k group by all)
select (row_number() over (order by changes desc, db asc nulls first, "table" asc nulls first,
                                   id asc nulls first))::int as rank, db, "table", id, changes
from c order by rank limit 10
"""

CHANGE_VOLUME_BY_DAY_SQL = """
with d as (select distinct db, "table", event_type, log_index, log_offset, row_index, ts_ms from change_events)
select db, "table", event_type, epoch_ms(ts_ms)::date as day, count(*) as events from d group by all
"""

# Without the bucket, which is the layout's own choice.
REPLICATED_POSITIONS_SQL = f"""
with t as (select "table", id, log_index, log_offset, row_index, deleted from ({_LATEST_SQL}) where db = 'shop'),
s as (select 'account' as "table", id, null, null, null, false from account_snapshot
      where id not in (select id from t where "table" = 'account'))
select 'shop' as db, * exclude (deleted) from (select * from t union all select * from s)
where "table" in ('account', 'stock') and not deleted
"""

ROUTE_CHANGE_TABLES_SQL = f"""
select db, "table", id, image from ({_LATEST_SQL})
where not deleted and ((db = 'shop' and "table" in ('account', 'stock')) or (db = 'shop_test' and "table" = 'account'))
"""

READ_CHANGE_EVENTS_SQL = f"select {_ENV} from change_events"
RESUME_CHANGE_STREAM_SQL = READ_CHANGE_EVENTS_SQL

CHANGE_EVENTS_TO_CSV_SQL = f"""
select {_ENV} from change_events
where (log_index > 2 or (log_index = 2 and log_offset >= 0))
  and regexp_full_match(db, 'shop') and regexp_full_match("table", 'account|stock')
"""

# An event's copies are equal in all columns.
HOURLY_CHANGE_ARCHIVE_SQL = f"""
select distinct {_ENV}, strftime(epoch_ms(ts_ms), '%Y%m%d%H') as phour from change_events
"""

ACCOUNT_SNAPSHOT_LOAD_SQL = "select id, first_name, level, balance, updated_at from account_snapshot"


# Jobs of this module that take (spark, folder) and return a result.
JOBS = (
    "changes_from_start",
    "filter_account_tables",
    "classified_changes",
    "decode_account_images",
    "compact_change_log",
    "stock_levels",
    "account_state_as_of",
    "hottest_changed_keys",
    "account_id_lineage",
    "read_change_events",
    "change_events_to_csv",
    "resume_change_stream",
    "change_volume_by_day",
    "apply_account_changes",
    "route_change_tables",
    "replicate_change_tables",
    "replica_bucket_layout",
    "hourly_change_archive",
    "account_snapshot_load",
)
