"""Holiday calendar built from monthly responses of a holiday web service.

Each stored response (``holiday_responses``: year, month, fetched_at, body)
is JSON ``{error_code, reason, result: {data: {year_month, holiday}}}`` where
``holiday`` is itself JSON text: a list of holidays, each with a name and a
list of ``{date, status}`` entries.  Status 1 is a day off, 2 a make-up
workday.  Failed, empty or malformed responses are skipped without failing the
job; a bad entry costs only its own row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.jsonfn import is_json_value
from tidewater.functions.dates import normalize_date
from tidewater.operators.aggregates import dedupe_first
from tidewater.operators.setops import union_prefer_new
from tidewater.session import read_table, stage

# Suffix marking a make-up workday in the festival name.
MAKEUP_SUFFIX = "-补班"

# Default load range of the holiday dimension.
FIRST_YEAR, LAST_YEAR = 2012, 2027

_BODY_SCHEMA = "error_code string, result struct<data: struct<year_month: string, holiday: string>>"
_HOLIDAY_SCHEMA = "array<struct<name: string, list: array<struct<date: string, status: string>>>>"


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holiday_responses").select("year", "month", "fetched_at", "body")


def usable_flag(body):
    """True when the body is JSON with error_code 0."""
    return is_json_value(body) & (F.get_json_object(body, "$.error_code") == F.lit("0"))


def unpack_responses(resp: DataFrame) -> DataFrame:
    """One row per valid list entry of every usable response, before de-duplication.

    A response is usable when its body is JSON with error_code 0 and its
    holiday text is null or parses as the holiday list.  Entries with an
    impossible date or a status other than 1 or 2 are skipped one by one.
    """
    parsed = resp.where(is_json_value("body")).select(
        "year", "month", "fetched_at", F.from_json("body", _BODY_SCHEMA).alias("_b")
    ).select(
        "year",
        "month",
        "fetched_at",
        F.col("_b.error_code").alias("_code"),
        F.col("_b.result.data.holiday").alias("_text"),
    )
    with_list = parsed.select(
        "year", "month", "fetched_at", "_code", "_text", F.from_json("_text", _HOLIDAY_SCHEMA).alias("_hol")
    )
    usable = with_list.where(
        (F.col("_code") == F.lit("0")) & (F.col("_text").isNull() | (F.col("_hol").isNotNull() & F.json_array_length("_text").isNotNull()))
    )
    holidays = usable.select("year", "month", "fetched_at", F.posexplode("_hol").alias("holiday_pos", "_h"))
    entries = holidays.select(
        "year",
        "month",
        "fetched_at",
        "holiday_pos",
        F.col("_h.name").alias("_name"),
        F.posexplode("_h.list").alias("list_pos", "_e"),
    )
    status = F.col("_e.status")
    dt_type = F.when(status == F.lit("1"), F.lit(1)).when(status == F.lit("2"), F.lit(2))
    out = entries.select(
        "year",
        "month",
        "fetched_at",
        F.col("holiday_pos").cast("int").alias("holiday_pos"),
        F.col("list_pos").cast("int").alias("list_pos"),
        normalize_date(F.col("_e.date")).alias("dt"),
        dt_type.alias("dt_type"),
        F.when(dt_type == 2, F.concat(F.col("_name"), F.lit(MAKEUP_SUFFIX))).otherwise(F.col("_name")).alias(
            "festival_name"
        ),
    )
    return out.where(F.col("dt").isNotNull() & F.col("dt_type").isNotNull())


def first_per_date(entries: DataFrame) -> DataFrame:
    """One entry per date: the first by year, month, fetch time, holiday and list position."""
    return dedupe_first(
        entries.select("dt", "dt_type", "festival_name", "year", "month", "fetched_at", "holiday_pos", "list_pos"),
        ["dt"],
        ["year", "month", "fetched_at", "holiday_pos", "list_pos"],
    ).select("dt", "dt_type", "festival_name", "year", "month")


def fresh_rows(spark: SparkSession, folder: str) -> DataFrame:
    return first_per_date(unpack_responses(responses(spark, folder)))


def unpack_holiday_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept entry of every usable response, with its positions."""
    return unpack_responses(responses(spark, folder))


def first_holiday_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """The holiday entries reduced to one per date, first occurrence winning."""
    return fresh_rows(spark, folder)


def holiday_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dates where freshly fetched data disagrees with the stored dimension."""
    fresh = fresh_rows(spark, folder)
    stored = read_table(spark, folder, "holiday_dates").select("dt", "dt_type", "festival_name")
    j = fresh.alias("f").join(stored.alias("s"), "dt")
    differs = ~F.col("f.dt_type").eqNullSafe(F.col("s.dt_type")) | ~F.col("f.festival_name").eqNullSafe(
        F.col("s.festival_name")
    )
    return j.where(differs).select(
        "dt",
        F.col("s.dt_type").alias("stored_type"),
        F.col("f.dt_type").alias("fresh_type"),
        F.col("s.festival_name").alias("stored_name"),
        F.col("f.festival_name").alias("fresh_name"),
    )


def holiday_days_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Days off and make-up workdays per calendar month of the date itself."""
    d = F.to_date("dt")
    fresh = fresh_rows(spark, folder).select(F.year(d).alias("year"), F.month(d).alias("month"), "dt_type")
    return fresh.groupBy("year", "month").agg(
        F.count(F.when(F.col("dt_type") == 1, 1)).alias("days_off"),
        F.count(F.when(F.col("dt_type") == 2, 1)).alias("makeup_days"),
    )


def month_grid(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Every (year, month) of an inclusive year range; empty when reversed."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    return years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))


def failed_holiday_months(
    spark: SparkSession, folder: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Months of the load range without a usable response, with the attempts stored."""
    resp = responses(spark, folder)
    per_month = resp.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(usable_flag(F.col("body")).cast("int")).alias("_ok"),
    )
    grid = month_grid(spark, first_year, last_year)
    j = grid.join(per_month, ["year", "month"], "left")
    return j.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0).select(
        "year", "month", F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts")
    )


def workday_calendar(
    spark: SparkSession, folder: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Every date of the range marked holiday, makeup, weekend or weekday."""
    import datetime as dt

    first = dt.date(first_year, 1, 1)
    n_days = max(0, (dt.date(last_year, 12, 31) - first).days + 1)
    start = F.lit(first.isoformat()).cast("date")
    day = F.date_add(start, F.col("id").cast("int"))
    days = spark.range(n_days).select(F.date_format(day, "yyyy-MM-dd").alias("dt"))
    fresh = fresh_rows(spark, folder).select("dt", "dt_type", "festival_name")
    j = days.join(fresh, "dt", "left")
    dow = F.dayofweek(F.to_date("dt"))
    kind = (
        F.when(F.col("dt_type") == 1, F.lit("holiday"))
        .when(F.col("dt_type") == 2, F.lit("makeup"))
        .when(dow.isin(1, 7), F.lit("weekend"))
        .otherwise(F.lit("weekday"))
    )
    return j.select(
        "dt", kind.isin("makeup", "weekday").alias("is_workday"), kind.alias("kind"), "festival_name"
    )


def merged_dimension(
    resp: DataFrame, stored: DataFrame, loaded_at: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Fresh rows of the year range, stamped ``loaded_at``, replacing stored rows by date."""
    in_range = resp.where(F.col("year").between(first_year, last_year))
    fresh = first_per_date(unpack_responses(in_range)).select(
        "dt", F.lit(loaded_at).alias("add_time"), "dt_type", "festival_name"
    )
    return union_prefer_new(fresh, stored.select("dt", "add_time", "dt_type", "festival_name"), ["dt"])


def refresh_holiday_dimension(
    spark: SparkSession,
    resp: DataFrame,
    dimension_path: str,
    loaded_at: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Merge fresh responses into the stored dimension at ``dimension_path``.

    The merged rows are staged (checkpointed to shared storage) before the
    stored dimension is overwritten, because the merge reads the table it
    replaces.  Re-running with the same responses writes the same rows.  A
    missing stored dimension counts as empty.
    """
    try:
        stored = spark.read.parquet(dimension_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        stored = spark.createDataFrame([], "dt string, add_time string, dt_type int, festival_name string")
    merged = stage(merged_dimension(resp, stored, loaded_at, first_year, last_year))
    merged.write.mode("overwrite").parquet(dimension_path)
    return spark.read.parquet(dimension_path)


def holiday_dimension_rows(spark: SparkSession, folder: str, loaded_at: str = "2025-01-01 00:00:00") -> DataFrame:
    """The merged dimension computed from the tables, without writing it."""
    return merged_dimension(responses(spark, folder), read_table(spark, folder, "holiday_dates"), loaded_at)


# DuckDB statements stating what each query returns, over the same tables.
UNPACK_HOLIDAY_RESPONSES_SQL = """
with r as (
  select year, month, fetched_at, json_extract_string(body, '$.result.data.holiday') as h
  from holiday_responses
  where json_valid(body) and json_extract_string(body, '$.error_code') = '0'),
p as (select year, month, fetched_at,
        from_json(h, '[{"name":"VARCHAR","list":[{"date":"VARCHAR","status":"VARCHAR"}]}]') as hol
      from r where h is null or json_valid(h)),
hs as (select year, month, fetched_at, unnest(hol) as hh, generate_subscripts(hol, 1) - 1 as holiday_pos from p),
es as (select year, month, fetched_at, holiday_pos, hh.name as name, unnest(hh.list) as e,
         generate_subscripts(hh.list, 1) - 1 as list_pos from hs),
v as (select year, month, fetched_at, holiday_pos::int as holiday_pos, list_pos::int as list_pos,
        strftime(try_strptime(e.date, '%Y-%m-%d'), '%Y-%m-%d') as dt,
        case e.status when '1' then 1 when '2' then 2 end as dt_type, name from es)
select year, month, fetched_at, holiday_pos, list_pos, dt, dt_type,
  case when dt_type = 2 then name || '-补班' else name end as festival_name
from v where dt is not null and dt_type is not null
"""

FIRST_HOLIDAY_PER_DATE_SQL = f"""
select dt, dt_type, festival_name, year, month from ({UNPACK_HOLIDAY_RESPONSES_SQL})
qualify row_number() over (partition by dt order by year, month, fetched_at, holiday_pos, list_pos) = 1
"""

HOLIDAY_DATE_CONFLICTS_SQL = f"""
select f.dt, s.dt_type as stored_type, f.dt_type as fresh_type, s.festival_name as stored_name,
  f.festival_name as fresh_name
from ({FIRST_HOLIDAY_PER_DATE_SQL}) f join holiday_dates s using (dt)
where f.dt_type is distinct from s.dt_type or f.festival_name is distinct from s.festival_name
"""

HOLIDAY_DAYS_PER_MONTH_SQL = f"""
select year(dt::date)::int as year, month(dt::date)::int as month,
  count(*) filter (where dt_type = 1) as days_off, count(*) filter (where dt_type = 2) as makeup_days
from ({FIRST_HOLIDAY_PER_DATE_SQL}) group by all
"""

FAILED_HOLIDAY_MONTHS_SQL = """
with g as (select y::int as year, m::int as month from range(2012, 2028) t(y), range(1, 13) u(m)),
r as (select year, month, count(*) as attempts,
        max(case when json_valid(body) and json_extract_string(body, '$.error_code') = '0' then 1 else 0 end) as ok
      from holiday_responses group by all)
select g.year, g.month, coalesce(r.attempts, 0) as attempts
from g left join r using (year, month) where coalesce(r.ok, 0) = 0
"""

WORKDAY_CALENDAR_SQL = f"""
with d as (select strftime(x, '%Y-%m-%d') as dt, dayofweek(x) as dow
           from generate_series(date '2012-01-01', date '2027-12-31', interval 1 day) t(x)),
k as (select d.dt, f.festival_name,
        case when f.dt_type = 1 then 'holiday' when f.dt_type = 2 then 'makeup'
             when d.dow in (0, 6) then 'weekend' else 'weekday' end as kind
      from d left join ({FIRST_HOLIDAY_PER_DATE_SQL}) f using (dt))
select dt, kind in ('makeup', 'weekday') as is_workday, kind, festival_name from k
"""

HOLIDAY_DIMENSION_SQL = f"""
with f as (select dt, '2025-01-01 00:00:00' as add_time, dt_type, festival_name
           from ({FIRST_HOLIDAY_PER_DATE_SQL.replace(
               'from holiday_responses',
               'from (select * from holiday_responses where year between 2012 and 2027) holiday_responses')}))
select * from f
union all
select dt, add_time, dt_type, festival_name from holiday_dates where dt not in (select dt from f)
"""


# Jobs of this module that take (spark, folder) and return a result.
JOBS = (
    "unpack_holiday_responses",
    "first_holiday_per_date",
    "holiday_date_conflicts",
    "holiday_days_per_month",
    "failed_holiday_months",
    "workday_calendar",
    "holiday_dimension_rows",
)
