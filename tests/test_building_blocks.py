"""Small literal cases for building blocks, including odd rows."""

import json

import pytest

from tidewater.operators.reshape import filter_equals, parse_dotted_keys, select_columns
from tidewater.operators.schema import add_missing_columns, conform_schema, stringify_nested
from tidewater.plans.holidays import month_grid
from tidewater.sinks.csvfiles import read_csv_parts, write_csv_parts
from tidewater.streaming.changes import ENVELOPE, changes_from_position, classify_changes, filter_change_tables


def test_select_columns_trims_and_rejects_unknown(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "orderid int, barnd string, price double")
    assert select_columns(df, " orderid, price ").columns == ["orderid", "price"]
    with pytest.raises(ValueError):
        select_columns(df, "orderid, ' price'")


def test_filter_equals_and_dotted_keys(spark):
    df = spark.createDataFrame(
        [("etl.capacity", "1"), ("etl.Capacity", "2"), (" etl.priority", "3"), ("a.b.priority", "4"),
         ("x..", "5"), (None, "6"), ("ads.priority...", None)],
        "name string, value string",
    )
    got = sorted(tuple(r) for r in parse_dotted_keys(df, "name", "value", ["capacity", "priority"]).collect())
    assert got == [(" etl", "priority", "3"), ("ads", "priority", None), ("etl", "capacity", "1")]
    assert filter_equals(df, {"value": "1"}).count() == 1


def test_csv_parts_keep_empty_strings_nulls_spaces_and_quotes(spark, scratch):
    # Made-up text values exercising the quote character, newlines and spaces.
    rows = [("", None, " a "), ("it's", '="00""1"', "l1\nl2"), (None, "", "x,y")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    write_csv_parts(df, f"{scratch}/p", quote="'")
    back = read_csv_parts(spark, f"{scratch}/p", "a string, b string, c string", quote="'")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_month_grid_ranges(spark):
    assert month_grid(spark, 2018, 2018).count() == 12
    assert month_grid(spark, 2018, 2019).count() == 24
    assert month_grid(spark, 2019, 2018).count() == 0


def test_conform_schema_align_casts_and_orders(spark):
    src = spark.createDataFrame([("k1", "5", {"x": 1}, "extra")], "k string, v string, m map<string,int>, e string")
    out = conform_schema(src, "v bigint, k string, m string, missing array<int>", align=True)
    assert out.columns == ["v", "k", "m", "missing", "cd_maps"]
    row = out.collect()[0]
    assert (row.v, row.k, row.missing) == (5, "k1", None)
    assert json.loads(row.m) == {"x": 1} and json.loads(row.cd_maps) == {"e": "extra"}
    assert dict(add_missing_columns(src, "zz array<double>").dtypes)["zz"] == "array<double>"
    assert stringify_nested(src).dtypes[2] == ("m", "string")


def test_change_selection_on_literal_events(spark):
    rows = [
        ("shop", "account", "write_rows", 2, 0, 0, 1, None, '{"id":1}', None),
        ("shop", "account_bak", "write_rows", 3, 5, 0, 1, None, '{"id":2}', None),
        ("shop_test", "account", "delete_rows", 1, 9, 0, 1, '{"id":3}', None, None),
        (None, None, "query", 4, 0, 0, None, None, None, "select 1"),
        ("shop", "stock", "xid", 5, 0, 0, 1, None, None, None),
    ]
    df = spark.createDataFrame(rows, ENVELOPE)
    assert [r.log_index for r in changes_from_position(df, 3, 5).collect()] == [3, 4, 5]
    kept = filter_change_tables(df, "shop|shop_test", "account")
    assert sorted(r.db for r in kept.collect()) == ["shop", "shop_test"]
    kinds = sorted(r.kind for r in classify_changes(df).collect())
    assert kinds == ["delete", "insert", "insert", "query"]


def test_dedupe_and_union_prefer_new(spark):
    from tidewater.operators.aggregates import dedupe_first
    from tidewater.operators.setops import union_prefer_new

    fresh = spark.createDataFrame([("2018-01-01", "A", 1), ("2018-01-01", "B", 0), ("2018-02-11", "C", 0)],
                                  "dt string, name string, pos int")
    first = dedupe_first(fresh, ["dt"], ["pos"]).select("dt", "name")
    assert sorted(map(tuple, first.collect())) == [("2018-01-01", "B"), ("2018-02-11", "C")]
    old = spark.createDataFrame([("2018-01-01", "old"), ("2009-01-01", "kept")], "dt string, name string")
    merged = sorted(map(tuple, union_prefer_new(first, old, ["dt"]).collect()))
    assert merged == [("2009-01-01", "kept"), ("2018-01-01", "B"), ("2018-02-11", "C")]


def test_parse_json_strings_infers_over_all_rows(spark):
    from tidewater.sources.files import parse_json_strings

    df = spark.createDataFrame([('{"a": 1,\n "b": {"c": "x"}}',), ('{"a": 2, "d": [1]}',), (None,), ("{bad",)], "j string")
    rows = df.select(parse_json_strings(df, "j").alias("p")).collect()
    assert rows[0].p.a == 1 and rows[0].p.b.c == "x" and rows[1].p.d == [1] and rows[2].p is None
    assert rows[0].p.asDict().keys() == {"a", "b", "d"}
