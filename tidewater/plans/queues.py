"""Scheduler queue capacity report and its building blocks.

Inputs: ``queue_settings`` (``name = <queue>.<attribute>``, text ``value``),
``owner_docs`` (documents listing business group to queue assignments) and
``queue_aliases`` (old or alternative queue names and their targets).

The report lists, per queue, its capacity, maximum capacity and priority with
the business groups that own it.  Owner queue names are mapped to canonical
top-level queues: aliases are resolved first, then tier suffixes are removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numbers import parse_number
from tidewater.functions.codes import strip_tokens
from tidewater.operators.aggregates import concat_distinct, pivot_sum, stage_counts
from tidewater.operators.joins import join_on_canonical
from tidewater.operators.ordering import top_n
from tidewater.operators.reshape import dotted_parts, drop_sentinel, explode_records, parse_dotted_keys, relabel_columns
from tidewater.session import read_table, stage

Watch = Callable[[str, DataFrame], DataFrame]

# Setting attributes the report uses.
REPORT_ATTRIBUTES = ("capacity", "maximum-capacity", "priority")

# Report column labels, in report order: queue name, default capacity %,
# maximum capacity %, priority, business groups.
REPORT_LABELS = {
    "queue": "queueName(队列名)",
    "capacity": "capacity(默认容量%)",
    "maximum_capacity": "maximumCapacity(最大容量%)",
    "priority": "priority(优先级)",
    "busnames": "busNames(业务组)",
}


def settings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "queue_settings").select("name", "value")


def owner_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "owner_docs").select("doc_id", "busqueues")


def report_settings(settings_df: DataFrame) -> DataFrame:
    """Kept setting rows as (queue, attribute, value)."""
    return parse_dotted_keys(settings_df, "name", "value", REPORT_ATTRIBUTES)


def _number(c):
    return parse_number(c)


def pivot_settings(kept: DataFrame) -> DataFrame:
    """One row per queue; each attribute column is the exact sum of its numeric values."""
    names = {a: a.replace("-", "_") for a in REPORT_ATTRIBUTES}
    return pivot_sum(kept, ["queue"], "attribute", "value", REPORT_ATTRIBUTES, names)


def alias_targets(aliases: DataFrame) -> DataFrame:
    """One row per alias: the target listed with the lowest position."""
    return aliases.groupBy("alias").agg(F.min_by("target", "ord").alias("_alias_target"))


def _unwatched(stage: str, rows: DataFrame) -> DataFrame:
    return rows


def canonical_owners(owner_df: DataFrame, aliases: DataFrame, watch: Watch = _unwatched) -> DataFrame:
    """Owner elements without placeholder owners, each with its canonical queue.

    Canonical queue: a null name becomes ``""``; an exact alias match becomes
    its target; then every ``_vip``, ``_normal`` and ``_manual`` is removed.
    The alias table is small; Spark broadcasts it when its measured size is
    under the broadcast threshold and shuffles otherwise.
    """
    entries = drop_sentinel(watch("owner_entries", explode_records(owner_df, "busqueues")), "busname", "NULL")
    named = entries.withColumn("_qn", F.coalesce(F.col("queuename"), F.lit("")))
    joined = named.join(alias_targets(aliases), named["_qn"] == F.col("alias"), "left")
    canonical = strip_tokens(F.coalesce(F.col("_alias_target"), F.col("_qn")))
    return watch("owner_entries_kept", joined.select("busname", "queuename", canonical.alias("canonical_queue")))


# Declared schema of an owner document stored as a JSON line.
OWNER_DOC_SCHEMA = "doc_id bigint, busqueues array<struct<busname: string, queuename: string>>"


def owner_list_from_json(spark: SparkSession, path: str) -> DataFrame:
    """Every business group to queue assignment of owner documents stored as JSON lines."""
    from tidewater.sources.files import scan_json

    return explode_records(scan_json(spark, path, OWNER_DOC_SCHEMA), "busqueues").select("busname", "queuename")


def queue_owner_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every business group to queue assignment in the owner documents, repeats kept."""
    return explode_records(owner_docs(spark, folder), "busqueues").select("busname", "queuename")


def parse_setting_names(spark: SparkSession, folder: str) -> DataFrame:
    """Setting rows the report uses, split into queue and attribute."""
    return report_settings(settings(spark, folder))


def pivot_queue_settings(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per queue with summed capacity, maximum capacity and priority."""
    return pivot_settings(report_settings(settings(spark, folder)))


def canonical_owner_queues(spark: SparkSession, folder: str) -> DataFrame:
    """Owner elements with real owners, each mapped to its canonical top-level queue."""
    return canonical_owners(owner_docs(spark, folder), read_table(spark, folder, "queue_aliases"))


def _report_queues(spark: SparkSession, folder: str) -> DataFrame:
    return report_settings(settings(spark, folder)).select("queue").distinct()


def business_group_queues(spark: SparkSession, folder: str) -> DataFrame:
    """Per business group: distinct canonical queues it claims and how many exist."""
    claims = canonical_owner_queues(spark, folder).select("busname", "canonical_queue").distinct()
    known = _report_queues(spark, folder).withColumn("_known", F.lit(1))
    joined = claims.join(known, claims["canonical_queue"] == known["queue"], "left")
    return joined.groupBy("busname").agg(
        F.count(F.lit(1)).alias("queues_listed"), F.count("_known").alias("queues_matched")
    )


def top_priority_queues(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty queues with the highest summed priority (ties by queue name)."""
    wide = pivot_queue_settings(spark, folder).where(F.col("priority").isNotNull())
    ranked = top_n(wide.select("queue", "priority"), [F.col("priority").desc(), F.col("queue").asc()], 20)
    return ranked.select("rank", "queue", "priority")


def queues_without_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Report queues no business group claims, with their summed capacity."""
    wide = pivot_queue_settings(spark, folder)
    claimed = canonical_owner_queues(spark, folder).select(F.col("canonical_queue").alias("queue")).distinct()
    return wide.join(claimed, "queue", "left_anti").select("queue", "capacity")


def capacity_report_rows(spark: SparkSession, folder: str, watch: Watch = _unwatched) -> DataFrame:
    """One row per queue: capacity, maximum capacity, priority and owning groups.

    ``watch`` gets the name and the rows of each stage, and returns the rows.
    """
    kept = watch("kept_setting_rows", report_settings(watch("settings_rows", settings(spark, folder))))
    wide = watch("queues", pivot_settings(kept))
    # Distinct (group, queue) pairs: the report needs each group once per queue,
    # and de-duplicating first keeps a queue listed by millions of documents
    # from skewing the join.
    owners = canonical_owners(owner_docs(spark, folder), read_table(spark, folder, "queue_aliases"), watch)
    owners = owners.select("busname", "canonical_queue").distinct()
    joined = join_on_canonical(wide, owners, "queue", owners["canonical_queue"])
    report = joined.groupBy("queue").agg(
        F.max("capacity").alias("capacity"),
        F.max("maximum_capacity").alias("maximum_capacity"),
        F.max("priority").alias("priority"),
        concat_distinct("busname").alias("busnames"),
    )
    return watch("report_rows", report)


def capacity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The capacity report with its display labels, as written to the report file."""
    return relabel_columns(capacity_report_rows(spark, folder), REPORT_LABELS)


def queue_report_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage of the capacity report, computed in one job."""
    raw = settings(spark, folder)
    kept = report_settings(raw)
    entries = explode_records(owner_docs(spark, folder), "busqueues")
    owners = canonical_owner_queues(spark, folder)
    # Rows of the left join of queues with kept entries, counted without
    # building it: each queue contributes its matching entries, or one row.
    per_queue = owners.groupBy("canonical_queue").agg(F.count(F.lit(1)).alias("_n"))
    queues = kept.groupBy("queue").agg(F.count(F.lit(1)).alias("_settings"))
    matched = queues.join(per_queue, queues["queue"] == per_queue["canonical_queue"], "left")
    counts = {
        "kept_setting_rows": F.sum("_settings"),
        "queues": F.count(F.lit(1)),
        "report_rows": F.count(F.lit(1)),
        "joined_rows": F.sum(F.coalesce("_n", F.lit(1))),
    }
    totals = matched.agg(*[F.coalesce(n, F.lit(0)).alias(name) for name, n in counts.items()])
    report = totals.select(F.inline(F.array(*[F.struct(F.lit(name).alias("stage"), F.col(name).alias("rows")) for name in counts])))
    return stage_counts({"settings_rows": raw, "owner_entries": entries, "owner_entries_kept": owners}).unionByName(report)


def settings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Setting rows the report cannot use, each with the first check it fails."""
    raw = settings(spark, folder)
    name = F.col("name")
    parts = dotted_parts(name)
    reason = (
        F.when(name.isNull(), F.lit("null_name"))
        .when(F.size(parts) < 2, F.lit("no_dot"))
        .when(F.size(parts) > 2, F.lit("too_many_parts"))
        .when(
            parts.getItem(1).isin(list(REPORT_ATTRIBUTES))
            & F.col("value").isNotNull()
            & _number("value").isNull(),
            F.lit("bad_value"),
        )
    )
    return raw.select("name", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


# DuckDB statements stating what each query returns, over the same tables.
_KEPT_SQL = """
  select string_split(regexp_replace(name, '\\.+$', ''), '.')[1] as queue,
         string_split(regexp_replace(name, '\\.+$', ''), '.')[2] as attribute, value
  from queue_settings
  where name is not null
    and len(string_split(regexp_replace(name, '\\.+$', ''), '.')) = 2
    and string_split(regexp_replace(name, '\\.+$', ''), '.')[2] in ('capacity', 'maximum-capacity', 'priority')
"""

_WIDE_SQL = f"""
  select queue,
    sum(case when attribute = 'capacity' then try_cast(trim(value) as double) end::decimal(38,10))::double as capacity,
    sum(case when attribute = 'maximum-capacity' then try_cast(trim(value) as double) end::decimal(38,10))::double
      as maximum_capacity,
    sum(case when attribute = 'priority' then try_cast(trim(value) as double) end::decimal(38,10))::double as priority
  from ({_KEPT_SQL}) group by queue
"""

_OWNERS_SQL = """
  with e as (select unnest(busqueues, recursive := true) from owner_docs),
  a as (select alias, arg_min(target, ord) as t from queue_aliases group by alias)
  select e.busname, e.queuename,
    replace(replace(replace(coalesce(a.t, coalesce(e.queuename, '')), '_vip', ''), '_normal', ''), '_manual', '')
      as canonical_queue
  from e left join a on coalesce(e.queuename, '') = a.alias
  where e.busname is not null and e.busname <> 'NULL'
"""

PARSE_SETTING_NAMES_SQL = _KEPT_SQL
PIVOT_QUEUE_SETTINGS_SQL = _WIDE_SQL
CANONICAL_OWNER_QUEUES_SQL = _OWNERS_SQL
QUEUE_OWNER_LIST_SQL = "select unnest(busqueues, recursive := true) from owner_docs"

BUSINESS_GROUP_QUEUES_SQL = f"""
with c as (select distinct busname, canonical_queue from ({_OWNERS_SQL})),
q as (select distinct queue from ({_KEPT_SQL}))
select busname, count(*) as queues_listed, count(q.queue) as queues_matched
from c left join q on c.canonical_queue = q.queue group by busname
"""

TOP_PRIORITY_QUEUES_SQL = f"""
select (row_number() over (order by priority desc, queue asc))::int as rank, queue, priority
from ({_WIDE_SQL}) where priority is not null
order by priority desc, queue asc limit 20
"""

QUEUES_WITHOUT_OWNER_SQL = f"""
select queue, capacity from ({_WIDE_SQL})
where queue not in (select canonical_queue from ({_OWNERS_SQL}))
"""

QUEUE_REPORT_STAGE_COUNTS_SQL = f"""
with q as (select distinct queue from ({_KEPT_SQL})), o as ({_OWNERS_SQL})
select 'settings_rows' as stage, count(*) as rows from queue_settings
union all select 'kept_setting_rows', count(*) from ({_KEPT_SQL})
union all select 'queues', count(*) from q
union all select 'owner_entries', count(*) from (select unnest(busqueues) from owner_docs)
union all select 'owner_entries_kept', count(*) from o
union all select 'joined_rows', count(*) from q left join o on q.queue = o.canonical_queue
union all select 'report_rows', count(*) from q
"""

SETTINGS_QUARANTINE_SQL = """
with p as (select name, value, string_split(regexp_replace(name, '\\.+$', ''), '.') as parts from queue_settings)
select name, value,
  case when name is null then 'null_name'
       when len(parts) < 2 then 'no_dot'
       when len(parts) > 2 then 'too_many_parts'
       when parts[2] in ('capacity', 'maximum-capacity', 'priority') and value is not null
            and try_cast(trim(value) as double) is null then 'bad_value' end as reason
from p where reason is not null
"""

CAPACITY_REPORT_SQL = f"""
with w as ({_WIDE_SQL}), o as ({_OWNERS_SQL})
select queue as "queueName(队列名)", max(capacity) as "capacity(默认容量%)",
  max(maximum_capacity) as "maximumCapacity(最大容量%)", max(priority) as "priority(优先级)",
  coalesce(string_agg(distinct busname, '|' order by busname), '') as "busNames(业务组)"
from w left join o on w.queue = o.canonical_queue group by queue
"""


def write_capacity_report(spark: SparkSession, folder: str, path: str, encoding: str = "GB2312") -> dict[str, int]:
    """Write the capacity report as one CSV file sorted by priority (highest first),
    ties by queue name, in ``encoding``.  The report holds one row per queue.

    Returns the number of rows at each stage, counted while they were written.
    """
    from tidewater.sinks.csvfiles import write_csv_report

    seen: dict[str, Observation] = {}

    def watch(stage: str, rows: DataFrame) -> DataFrame:
        seen[stage] = Observation(stage)
        return rows.observe(seen[stage], F.count(F.lit(1)).alias("rows"))

    report = relabel_columns(capacity_report_rows(spark, folder, watch), REPORT_LABELS)
    prio, queue = REPORT_LABELS["priority"], REPORT_LABELS["queue"]
    write_csv_report(report, path, [F.col(f"`{prio}`").desc(), F.col(f"`{queue}`").asc()], encoding)
    # A stage that Spark could skip, for want of rows elsewhere, has no count.
    return {stage: counted.get.get("rows", 0) for stage, counted in seen.items()}


def capacity_report_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write the capacity report file (one GB2312 CSV) and read it back with its labels.

    An owner list that is empty in the report reads back as an empty string.
    """
    from tidewater.session import scratch_dir, session_conf
    from tidewater.sinks.csvfiles import LEGACY_CHARSETS

    path = f"{scratch_dir(spark, 'capacity-report')}/report"
    write_capacity_report(spark, folder, path)
    schema = ", ".join(
        f"`{label}` {'string' if key in ('queue', 'busnames') else 'double'}" for key, label in REPORT_LABELS.items()
    )
    with session_conf(spark, LEGACY_CHARSETS):
        rows = spark.read.schema(schema).option("header", "true").option("encoding", "GB2312").option(
            "escape", '"'
        ).csv(path)
        owners = REPORT_LABELS["busnames"]
        # The file is small (one row per queue); read it now, while the charset setting is on.
        return stage(rows.withColumn(owners, F.coalesce(F.col(f"`{owners}`"), F.lit(""))))

CAPACITY_REPORT_FILE_SQL = CAPACITY_REPORT_SQL


# Jobs of this module that take (spark, folder) and return a result.
JOBS = (
    "parse_setting_names",
    "pivot_queue_settings",
    "canonical_owner_queues",
    "queue_owner_list",
    "business_group_queues",
    "top_priority_queues",
    "queues_without_owner",
    "queue_report_stage_counts",
    "settings_quarantine",
    "capacity_report",
    "capacity_report_file",
)
