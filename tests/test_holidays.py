import json

import pytest

from tests.conftest import assert_matches_sql, table_dir
from tidewater.plans import holidays

TABLES = ["holiday_responses", "holiday_dates"]
CASES = [
    (holidays.unpack_holiday_responses, holidays.UNPACK_HOLIDAY_RESPONSES_SQL),
    (holidays.first_holiday_per_date, holidays.FIRST_HOLIDAY_PER_DATE_SQL),
    (holidays.holiday_date_conflicts, holidays.HOLIDAY_DATE_CONFLICTS_SQL),
    (holidays.holiday_days_per_month, holidays.HOLIDAY_DAYS_PER_MONTH_SQL),
    (holidays.failed_holiday_months, holidays.FAILED_HOLIDAY_MONTHS_SQL),
    (holidays.workday_calendar, holidays.WORKDAY_CALENDAR_SQL),
    (holidays.holiday_dimension_rows, holidays.HOLIDAY_DIMENSION_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, data):
    folder = table_dir(data)
    assert_matches_sql(job(spark, folder), folder, sql, TABLES)


def _body(entries):
    hol = [{"name": n, "list": [{"date": d, "status": s} for d, s in lst]} for n, lst in entries]
    return json.dumps({"error_code": 0, "result": {"data": {"holiday": json.dumps(hol)}}})


def test_bad_responses_are_skipped_and_rerun_adds_nothing(spark, scratch):
    import datetime as dt

    t = dt.datetime(2018, 1, 1)
    rows = [
        (2018, 1, t, _body([("A", [("2018-1-1", "1")]), ("B", [("2018-2-11", "2")])])),
        (2018, 2, t, _body([("C", [("2018-2-11", 1), ("2018-02-15", 1), ("2018-2-30", 1), ("2018-2-16", 3)])])),
        (2018, 3, t, '{"error_code":1}'),
        (2018, 4, t, ""),
        (2018, 5, t, "<html>502</html>"),
    ]
    resp = spark.createDataFrame(rows, "year int, month int, fetched_at timestamp_ntz, body string")
    path = f"{scratch}/dim"
    stored = spark.createDataFrame([("2018-01-01", "old", 1, "Old"), ("2009-01-01", "old", 1, "Kept")],
                                   "dt string, add_time string, dt_type int, festival_name string")
    stored.write.parquet(path)
    first = holidays.refresh_holiday_dimension(spark, resp, path, "2025-01-01 00:00:00")
    first_rows = sorted(map(tuple, first.collect()))
    got = sorted((r[0], r[2], r[3]) for r in first_rows)
    assert got == [("2009-01-01", 1, "Kept"), ("2018-01-01", 1, "A"), ("2018-02-11", 2, "B-补班"),
                   ("2018-02-15", 1, "C")]
    again = holidays.refresh_holiday_dimension(spark, resp, path, "2025-01-01 00:00:00")
    assert sorted(map(tuple, again.collect())) == first_rows
