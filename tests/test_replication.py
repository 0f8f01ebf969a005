import glob
import json
import os

import pytest

from tests.conftest import assert_matches_sql, table_dir
from tidewater.plans import changes
from tidewater.session import stage


def _ev(db, table, kind, li, lo, before=None, after=None, ri=0):
    return (db, table, kind, li, lo, ri, 1704067200000 + li, before, after, None)


def _img(i, name):
    return json.dumps({"id": i, "first_name": name})


# Literal change sequence: an insert, an update, a delete, a key change, a late
# update of a deleted row and a replay of the first batch.
BATCH1 = [_ev("shop", "account", "write_rows", 2, 100, after=_img(3, "c")),
          _ev("shop", "account", "update_rows", 2, 200, _img(1, "a"), _img(1, "a2"))]
BATCH2 = [_ev("shop", "account", "delete_rows", 3, 4, before=_img(2, "b")),
          _ev("shop", "account", "update_rows", 3, 50, _img(3, "c"), _img(4, "c")),
          _ev("shop", "account_bak", "write_rows", 3, 60, after=_img(9, "x")),
          _ev("shop", None, "query", 3, 70)]
LATE = [_ev("shop", "account", "update_rows", 2, 300, _img(2, "b"), _img(2, "late"))]
EXPECTED = {1: "a2", 4: "c"}


def _files(path):
    """Each bucket's files, by the rows that are read now."""
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/rows/**/*.parquet", recursive=True)}


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_bucket_layout_holds_the_positions_of_live_rows(spark, data):
    folder = table_dir(data)
    layout = changes.replica_bucket_layout(spark, folder)
    assert layout.columns == ["db", "table", "id", "bucket", "log_index", "log_offset", "row_index"]
    assert_matches_sql(layout.drop("bucket"), folder, changes.REPLICATED_POSITIONS_SQL, ["account_snapshot", "change_events"])


def _replayed_accounts(events):
    """Last image of each account that an event touched, None once deleted."""
    last = {}
    for e in sorted(events, key=lambda e: (e.log_index, e.log_offset, e.row_index)):
        before, after = (json.loads(x) if x else {} for x in (e.before, e.after))
        moved = after.get("id") is not None and after["id"] != before.get("id")
        if before.get("id") is not None and (e.event_type == "delete_rows" or e.event_type == "update_rows" and moved):
            last[before["id"]] = None
        if after.get("id") is not None and e.event_type != "delete_rows":
            last[after["id"]] = after
    return last


def _brute_lineage(snapshot_ids, events):
    moves = []
    for e in events:
        if e.db != "shop" or e.table != "account":
            continue
        b = json.loads(e.before).get("id") if e.before else None
        a = json.loads(e.after).get("id") if e.after else None
        if e.event_type == "update_rows" and b is not None and b != a:
            moves.append(((e.log_index, e.log_offset, e.row_index), b, a, False))
        elif e.event_type == "delete_rows" and b is not None:
            moves.append(((e.log_index, e.log_offset, e.row_index), b, None, True))
    moves = sorted(set(moves), key=lambda m: m[0])
    out = {}
    for s in snapshot_ids:
        cur, hops = s, 0
        for _pos, b, a, ends in moves:
            if cur is None:
                break
            if b == cur:
                if ends:
                    cur = None
                else:
                    cur, hops = a, hops + 1
        out[s] = (cur, hops)
    return out


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_lineage_matches_brute_force(spark, data):
    folder = table_dir(data)
    events = changes.change_log(spark, folder).where("event_type in ('update_rows', 'delete_rows')").collect()
    ids = [r.id for r in spark.read.parquet(f"{folder}/account_snapshot.parquet").select("id").collect()]
    expected = _brute_lineage(ids, events)
    got = {r.snapshot_id: (r.current_id, r.hops) for r in changes.account_id_lineage(spark, folder).collect()}
    assert got == expected


def test_replicate_seeds_snapshot_and_survives_restart(spark):
    folder = table_dir("odd")
    got = {(r.db, r.table, r.id): json.loads(r.image) for r in changes.replicate_change_tables(spark, folder).collect()}
    routed = {(r.db, r.table, r.id): json.loads(r.image) for r in changes.route_change_tables(spark, folder).collect()}
    # Every routed stock row is in the replica, and account rows come from snapshot or events.
    assert {k: v for k, v in routed.items() if k[1] == "stock"} == {k: v for k, v in got.items() if k[1] == "stock"}
    accounts = {k[2]: v for k, v in got.items() if k[1] == "account"}
    state = {r.id: r for r in changes.apply_account_changes(spark, folder).collect()}
    assert set(accounts) == set(state)
    events = changes.change_log(spark, folder).where("db = 'shop' and `table` = 'account' and event_type in ('write_rows', 'update_rows', 'delete_rows')")
    last = _replayed_accounts(events.collect())
    assert {i: image for i, image in accounts.items() if i in last} == {i: image for i, image in last.items() if image}


def test_lineage_of_a_long_chain_takes_few_rounds(spark, monkeypatch):
    # Made-up log: account 0 changes its id 300 times, account 1000 is deleted after one change.
    image = lambda i: f'{{"id": {i}}}'
    rows = [("update_rows", 1, i, 0, image(i), image(i + 1)) for i in range(300)]
    rows += [("update_rows", 2, 0, 0, image(1000), image(1001)), ("delete_rows", 2, 1, 0, image(1001), None)]
    events = spark.createDataFrame(rows, "event_type string, log_index long, log_offset long, row_index int, before string, after string")
    staged = []
    monkeypatch.setattr(changes, "stage", lambda df: staged.append(1) or stage(df))
    ids = spark.createDataFrame([(0,), (1000,), (5000,)], "id long")
    got = {tuple(r) for r in changes.id_lineage(ids, events).collect()}
    assert got == {(0, 300, 300), (1000, None, 1), (5000, 5000, 0)}
    assert len(staged) <= 12
