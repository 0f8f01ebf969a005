"""Streams over a change log split into several files, so each runs several
micro-batches (one file per batch) and restarts in the middle."""

import json
import os
import shutil

import pyarrow.parquet as pq
import pytest

from tests.conftest import duck_rows, table_dir
from tidewater.plans import changes


@pytest.fixture()
def split_log(scratch):
    src = table_dir("odd")
    log = pq.read_table(f"{src}/change_events.parquet")
    n = log.num_rows
    os.mkdir(f"{scratch}/change_events.parquet")
    for i in range(4):
        pq.write_table(log.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4), f"{scratch}/change_events.parquet/part-{i}.parquet")
    pq.write_table(log, f"{scratch}/change_events_old.parquet")  # another table, not read
    shutil.copy(f"{src}/account_snapshot.parquet", f"{scratch}/account_snapshot.parquet")
    return scratch


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_resume_over_several_batches_keeps_every_row_once(spark, split_log):
    got = _rows(changes.resume_change_stream(spark, split_log, 1))
    _, expected = duck_rows(table_dir("odd"), changes.READ_CHANGE_EVENTS_SQL, ["change_events"])
    assert got == sorted(expected, key=repr)


def test_replicas_over_several_batches_match_one_batch_replay(spark, split_log):
    state = {r.id: r for r in changes.apply_account_changes(spark, split_log, 1).collect()}
    _, expected = duck_rows(table_dir("odd"), changes.APPLY_ACCOUNT_CHANGES_SQL, ["change_events", "account_snapshot"])
    assert {r[0]: tuple(r) for r in expected} == {k: tuple(v) for k, v in state.items()}
    routed = {(r.db, r.table, r.id): json.loads(r.image) for r in changes.route_change_tables(spark, split_log, 1).collect()}
    _, exp_routed = duck_rows(table_dir("odd"), changes.ROUTE_CHANGE_TABLES_SQL, ["change_events"])
    assert routed == {(r[0], r[1], r[2]): json.loads(r[3]) for r in exp_routed}
    replicated = changes.replicate_change_tables(spark, split_log, 1)
    accounts = {r.id for r in replicated.collect() if r.table == "account"}
    assert accounts == set(state)


@pytest.mark.parametrize(
    "job,sql",
    [
        (changes.change_volume_by_day, changes.CHANGE_VOLUME_BY_DAY_SQL),
        (changes.change_events_to_csv, changes.CHANGE_EVENTS_TO_CSV_SQL),
        (changes.read_change_events, changes.READ_CHANGE_EVENTS_SQL),
    ],
    ids=["change_volume_by_day", "change_events_to_csv", "read_change_events"],
)
def test_stream_results_do_not_depend_on_batching(spark, split_log, job, sql):
    _, expected = duck_rows(table_dir("odd"), sql, ["change_events"])
    assert _rows(job(spark, split_log, 1)) == sorted(expected, key=repr)
