import datetime as dt
import json

import pytest

TABLES = ["drift_docs"]


def _strip_nulls(v):
    if isinstance(v, dict):
        return {k: _strip_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [_strip_nulls(x) for x in v]
    return v


def _as_object(text):
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def test_conform_schema_on_a_literal_document(spark):
    from tidewater.operators.schema import conform_schema

    text = '{"city":"Oslo","temps":[3,null,5],"wind":{"from":"N","gust":null},"station":12}'
    src = spark.read.json(spark.sparkContext.parallelize([text]))
    row = conform_schema(src, "city string, temps array<bigint>, humidity double").collect()[0].asDict()
    assert (row["city"], json.loads(row["temps"]), row["humidity"]) == ("Oslo", [3, None, 5], None)
    assert json.loads(row["cd_maps"]) == {"station": 12, "wind": {"from": "N"}}


def test_overflow_drops_null_fields_at_every_depth(spark):
    from tidewater.functions.jsonfn import is_json_object
    from tidewater.operators.schema import json_object, json_overflow

    deep = '{"a":{"b":{"c":{"d":{"e":{"f":null,"g":1,"h":null}}}}},"n":null,"s":"x\\":null,\\"y","l":[null,{"z":null}]}'
    df = spark.createDataFrame([(deep,), ('{"a":1} junk',), ('{"a":1},{"b":2}',), ("[1]",)], "t string")
    rows = df.select(json_overflow(json_object("t"), []).alias("o"), is_json_object("t").alias("ok")).collect()
    assert json.loads(rows[0].o) == {"a": {"b": {"c": {"d": {"e": {"g": 1}}}}}, "s": 'x":null,"y', "l": [None, {}]}
    assert [r.ok for r in rows] == [True, False, False, False]


def test_rows_to_json_keeps_microseconds(spark):
    from tidewater.functions.jsonfn import row_to_json

    df = spark.createDataFrame([(1, " 名 ", None, dt.datetime(2024, 1, 2, 3, 4, 5, 123456))],
                               "id long, first_name string, level string, updated_at timestamp_ntz")
    text = df.select(row_to_json("id", "first_name", "level", "updated_at").alias("j")).collect()[0].j
    assert json.loads(text) == {"id": 1, "first_name": " 名 ", "updated_at": "2024-01-02 03:04:05.123456"}
