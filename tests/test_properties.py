"""Results that must not depend on partitioning or input order."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators.aggregates import dedupe_first, distinct_id_sum
from tidewater.streaming.changes import ENVELOPE, latest_touch, row_touches

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

order_rows = st.lists(
    st.tuples(
        st.sampled_from(["b1", "b2", "b3"]),
        st.one_of(st.none(), st.sampled_from(["a", "b", "c", "long-id-1", "long-id-2"])),
        st.one_of(st.none(), st.sampled_from([0.1, 0.2, 0.3, 100.0, 250.5])),
    ),
    max_size=40,
)


def _brute_once_per_id(rows):
    out = {}
    for brand in {r[0] for r in rows}:
        per_id = {}
        for b, i, v in rows:
            if b == brand and i is not None and v is not None:
                per_id[i] = max(per_id.get(i, v), v)
        out[brand] = round(sum(per_id.values()), 6)
    return out


@SETTINGS
@given(rows=order_rows, parts=st.integers(1, 5))
def test_once_per_id_sum_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "barnd string, orderid string, price double").repartition(parts)
    got = {r.barnd: round(r.v, 6) for r in distinct_id_sum(df, ["barnd"], "orderid", "price", "v").collect()}
    assert got == _brute_once_per_id(rows)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 4), st.integers(0, 50), st.text(max_size=3)), max_size=40),
       parts=st.integers(1, 5))
def test_first_per_key_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, o int, v string").repartition(parts)
    got = {r.k: (r.o, r.v) for r in dedupe_first(df, ["k"], ["o", "v"]).collect()}
    expected = {}
    for k, o, v in rows:
        if k not in expected or (o, v) < expected[k]:
            expected[k] = (o, v)
    assert got == expected


events = st.lists(
    st.tuples(
        st.sampled_from(["write_rows", "update_rows", "delete_rows", "query"]),
        st.integers(1, 3),
        st.integers(0, 30),
        st.integers(1, 4),
        st.integers(1, 4),
    ),
    max_size=30,
    unique_by=lambda e: (e[1], e[2]),
)


def _envelope(evs):
    rows = []
    for kind, li, lo, b, a in evs:
        before = json.dumps({"id": b, "v": lo}) if kind in ("update_rows", "delete_rows") else None
        after = json.dumps({"id": a, "v": lo}) if kind in ("write_rows", "update_rows") else None
        rows.append(("shop", "account", kind, li, lo, 0, 0, before, after, None))
    return rows


def _brute_state(evs):
    state = {}
    for kind, li, lo, b, a in sorted(evs, key=lambda e: (e[1], e[2])):
        if kind == "delete_rows" or (kind == "update_rows" and b != a):
            state.pop(b, None)
        if kind in ("write_rows", "update_rows"):
            state[a] = lo
    return state


@SETTINGS
@given(evs=events, parts=st.integers(1, 4), replay=st.booleans())
def test_latest_state_ignores_order_and_replays(spark, evs, parts, replay):
    rows = _envelope(evs)
    rows = list(reversed(rows)) + (rows if replay else [])
    df = spark.createDataFrame(rows, ENVELOPE).repartition(parts)
    latest = latest_touch(row_touches(df).drop("db", "table"), ["id"]).where("not deleted")
    got = {r.id: json.loads(r.image)["v"] for r in latest.collect()}
    assert got == _brute_state(evs)
