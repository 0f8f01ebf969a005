import json

import pytest

from tests.conftest import assert_matches_sql, duck_rows, table_dir
from tidewater.plans import changes

TABLES = ["change_events", "account_snapshot"]
CASES = [
    (changes.changes_from_start, changes.CHANGES_FROM_POSITION_SQL),
    (changes.filter_account_tables, changes.FILTER_CHANGE_TABLES_SQL),
    (changes.classified_changes, changes.CLASSIFY_CHANGES_SQL),
    (changes.decode_account_images, changes.DECODE_ACCOUNT_IMAGES_SQL),
    (changes.stock_levels, changes.STOCK_LEVELS_SQL),
    (changes.account_state_as_of, changes.ACCOUNT_STATE_AS_OF_SQL),
    (changes.hottest_changed_keys, changes.HOTTEST_CHANGED_KEYS_SQL),
    (changes.change_volume_by_day, changes.CHANGE_VOLUME_BY_DAY_SQL),
    (changes.read_change_events, changes.READ_CHANGE_EVENTS_SQL),
    (changes.change_events_to_csv, changes.CHANGE_EVENTS_TO_CSV_SQL),
    (changes.resume_change_stream, changes.RESUME_CHANGE_STREAM_SQL),
    (changes.apply_account_changes, changes.APPLY_ACCOUNT_CHANGES_SQL),
    (changes.account_snapshot_load, changes.ACCOUNT_SNAPSHOT_LOAD_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, data):
    folder = table_dir(data)
    assert_matches_sql(job(spark, folder), folder, sql, TABLES)


def _json_rows(rows, image_at):
    out = []
    for r in rows:
        r = list(r)
        if r[image_at] is not None:
            r[image_at] = json.dumps(json.loads(r[image_at]), sort_keys=True)
        out.append(tuple(r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql,image_at",
    [
        (changes.compact_change_log, changes.COMPACT_CHANGE_LOG_SQL, 7),
        (changes.route_change_tables, changes.ROUTE_CHANGE_TABLES_SQL, 3),
    ],
    ids=["compact_change_log", "route_change_tables"],
)
def test_image_results_match_duckdb(spark, job, sql, image_at, data):
    folder = table_dir(data)
    _, expected = duck_rows(folder, sql, TABLES)
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert _json_rows(got, image_at) == _json_rows(expected, image_at)


def test_streams_read_a_log_stored_as_a_folder(spark, scratch):
    from tidewater.plans import changes
    from tidewater.session import read_table

    folder = table_dir("sf0.001")
    read_table(spark, folder, "change_events").repartition(3).write.parquet(f"{scratch}/change_events.parquet")
    read_table(spark, folder, "account_snapshot").write.parquet(f"{scratch}/account_snapshot.parquet")
    for job in (changes.apply_account_changes, changes.change_events_to_csv):
        one, many = (sorted(map(str, job(spark, f).collect())) for f in (folder, scratch))
        assert one == many and one
