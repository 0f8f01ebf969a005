import json
import random

import pytest
from tidewater.operators.ordering import last_before, sum_before
from tidewater.session import session_conf
from pyspark.sql import functions as F
TABLES = ["account_snapshot", "change_events", "holiday_responses"]


def _replayed_versions(snapshot, events):
    """Every version as (id, since, until, name), by replaying the log one event after the other."""
    held, done = {i: (None, name) for i, name in snapshot}, []
    for at, kind, before, after in sorted(set(events)):
        old, new = (json.loads(x) if x else None for x in (before, after))
        gone = old["id"] if old and (kind == "delete_rows" or new and new["id"] != old["id"]) else None
        for i in {gone, new["id"] if new and kind != "delete_rows" else None} - {None}:
            if i in held:
                done.append((i, held[i][0], at, held.pop(i)[1]))
        if new and kind != "delete_rows":
            held[new["id"]] = (at, new["first_name"])
    return done + [(i, since, None, name) for i, (since, name) in held.items()]


def test_neighbours_are_found_across_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, "a", "b", "b", "b"]), i, i if rng.random() < 0.3 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, i int, v int").repartition(5)
    expected, last = {}, {}
    for k, i, v in rows:
        expected[i] = last.get(k)
        last[k] = last[k] if v is None and k in last else v
    with session_conf(spark, {"spark.sql.shuffle.partitions": "37", "spark.sql.adaptive.enabled": "false"}):
        got = {r.i: r.before for r in last_before(df, ["k"], [F.col("i").asc()], F.col("v"), "before").collect()}
        sums = {r.i: r.below for r in sum_before(df.select("i"), [F.col("i").asc()], "i", "below").collect()}
    assert got == expected
    assert sums == {i: i * (i - 1) // 2 for i in range(500)}


def test_rows_are_shuffled_without_what_other_partitions_add(spark):
    df = spark.createDataFrame([("a", 1, 5), (None, 2, None), ("a", 3, None)], "k string, i int, v int")
    found = last_before(df, ["k"], [F.col("i").asc()], F.col("v"), "before")
    assert {r.i: r.before for r in found.collect()} == {1: None, 2: None, 3: 5}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Window")  # printed from the last step to the first
