import pytest

from tests.conftest import assert_matches_sql, table_dir
from tidewater.plans import queues

TABLES = ["queue_settings", "owner_docs", "queue_aliases"]
CASES = [
    (queues.parse_setting_names, queues.PARSE_SETTING_NAMES_SQL),
    (queues.pivot_queue_settings, queues.PIVOT_QUEUE_SETTINGS_SQL),
    (queues.canonical_owner_queues, queues.CANONICAL_OWNER_QUEUES_SQL),
    (queues.queue_owner_list, queues.QUEUE_OWNER_LIST_SQL),
    (queues.business_group_queues, queues.BUSINESS_GROUP_QUEUES_SQL),
    (queues.top_priority_queues, queues.TOP_PRIORITY_QUEUES_SQL),
    (queues.queues_without_owner, queues.QUEUES_WITHOUT_OWNER_SQL),
    (queues.queue_report_stage_counts, queues.QUEUE_REPORT_STAGE_COUNTS_SQL),
    (queues.settings_quarantine, queues.SETTINGS_QUARANTINE_SQL),
    (queues.capacity_report, queues.CAPACITY_REPORT_SQL),
    (queues.capacity_report_file, queues.CAPACITY_REPORT_FILE_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, data):
    folder = table_dir(data)
    assert_matches_sql(job(spark, folder), folder, sql, TABLES)


def test_capacity_report_on_literal_rows(spark, scratch):
    import pyspark.sql.types as T

    settings = spark.createDataFrame(
        [("etl.capacity", "30"), ("etl.capacity", "10"), ("etl.maximum-capacity", "80"), ("etl.priority", "2"),
         ("etl.state", "RUNNING"), ("etl.night.capacity", "99"), ("ads.capacity", "25"), ("ads.priority", "5"),
         ("idle.capacity", "35"), ("nodot", "1"), ("etl.", "7"), (None, "1")],
        "name string, value string",
    )
    elem = T.StructType([T.StructField("busname", T.StringType()), T.StructField("queuename", T.StringType())])
    docs = spark.createDataFrame(
        [(1, [("Sales", "etl_vip"), ("Finance", "etl_normal"), ("Sales", "etl_manual"), ("Growth", "promo_vip"),
              ("NULL", "idle"), ("Orphan", None), (None, "idle")]), (2, None), (3, [])],
        T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("busqueues", T.ArrayType(elem))]),
    )
    aliases = spark.createDataFrame([("promo_vip", "ads", 1), ("promo_vip", "etl", 2)], "alias string, target string, ord int")
    for name, df in [("queue_settings", settings), ("owner_docs", docs), ("queue_aliases", aliases)]:
        df.write.parquet(f"{scratch}/{name}.parquet")
    rows = {r["queue"]: r for r in queues.capacity_report_rows(spark, scratch).collect()}
    assert rows["etl"]["capacity"] == 40.0 and rows["etl"]["maximum_capacity"] == 80.0
    assert rows["etl"]["busnames"] == "Finance|Sales"
    assert rows["ads"]["busnames"] == "Growth" and rows["ads"]["maximum_capacity"] is None
    assert rows["idle"]["busnames"] == ""
    assert set(rows) == {"etl", "ads", "idle"}
    reasons = {(r.name, r.reason) for r in queues.settings_quarantine(spark, scratch).collect()}
    assert reasons == {("etl.night.capacity", "too_many_parts"), ("nodot", "no_dot"), ("etl.", "no_dot"), (None, "null_name")}


def test_capacity_report_file_is_one_sorted_gb2312_file(spark, scratch):
    import glob

    folder = table_dir("sf0.01")
    queues.write_capacity_report(spark, folder, f"{scratch}/report")
    files = glob.glob(f"{scratch}/report/part-*.csv")
    assert len(files) == 1
    text = open(files[0], "rb").read().decode("gb2312")
    lines = text.splitlines()
    assert lines[0].split(",") == list(queues.REPORT_LABELS.values())
    prios = [float(x.split(",")[3]) if x.split(",")[3] else float("-inf") for x in lines[1:]]
    assert prios == sorted(prios, reverse=True)
    assert len(lines) - 1 == queues.capacity_report(spark, folder).count()


def test_owner_list_from_json_lines(spark, scratch):
    import os

    path = f"{scratch}/owners"
    os.makedirs(path)
    with open(f"{path}/part-0.json", "w") as fh:
        fh.write('{"doc_id": 1, "busqueues": [{"busname": "Sales", "queuename": "etl_vip"}, '
                 '{"busname": "NULL", "queuename": null}]}\n{"doc_id": 2, "busqueues": null}\n'
                 '{"doc_id": 3, "busqueues": []}\n')
    got = sorted(map(tuple, queues.owner_list_from_json(spark, path).collect()), key=repr)
    assert got == sorted([("Sales", "etl_vip"), ("NULL", None)], key=repr)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_writing_the_report_counts_its_stages(spark, scratch, data):
    counted = queues.write_capacity_report(spark, table_dir(data), f"{scratch}/report")
    expected = {r.stage: r.rows for r in queues.queue_report_stage_counts(spark, table_dir(data)).collect()}
    del expected["joined_rows"]  # the report joins each owner once per queue
    assert counted == expected


def test_a_line_break_after_the_last_dot_is_a_part(spark, scratch):
    spark.createDataFrame([("root.capacity.\n", "1"), ("root.capacity..", "1")], "name string, value string").write.parquet(f"{scratch}/queue_settings.parquet")
    assert [(r.name, r.reason) for r in queues.settings_quarantine(spark, scratch).collect()] == [("root.capacity.\n", "too_many_parts")]
