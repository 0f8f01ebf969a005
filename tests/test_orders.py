import pytest

from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, table_dir
from tidewater.plans import orders
from tidewater.session import session_conf

CASES = [
    (orders.brand_order_value, orders.BRAND_ORDER_VALUE_SQL),
    (orders.brand_type_order_value, orders.BRAND_TYPE_ORDER_VALUE_SQL),
    (orders.brand_value_comparison, orders.BRAND_VALUE_COMPARISON_SQL),
    (orders.brand_type_share, orders.BRAND_TYPE_SHARE_SQL),
    (orders.brand_pair_order_value, orders.BRAND_PAIR_ORDER_VALUE_SQL),
    (orders.sorted_orders, orders.SORTED_ORDERS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, data):
    folder = table_dir(data)
    assert_matches_sql(job(spark, folder), folder, sql, ["order_lines"])


def test_once_per_order_on_literal_rows(spark):
    from tidewater.operators.aggregates import distinct_id_sum

    rows = [
        # one order on three lines, and a second order of the same value
        ("oak", "7", 40.0), ("oak", "7", 40.0), ("oak", "7", 15.0), ("oak", "8", 40.0),
        # an order id shared with another brand
        ("elm", "7", 2.5),
        # null id, null value, and values that no decimal type holds
        ("ash", None, 9.0), ("ash", "9", None),
        ("fir", "1", 1e30), ("fir", "2", 1e-12),
    ]
    df = spark.createDataFrame(rows, "brand string, order string, price double")
    got = {r.brand: (r.v, r.n) for r in distinct_id_sum(df, ["brand"], "order", "price", "v", "n").collect()}
    assert got == {"oak": (80.0, 2), "elm": (2.5, 1), "ash": (0.0, 1), "fir": (1e30, 2)}


def test_pairs_of_a_large_group_are_spread_over_tasks(spark):
    from tidewater.operators.joins import pairs_within

    # Made-up orders: one with 1,500 brands, and some with two or three.
    rows = [("big", f"b{i:04}", 1500) for i in range(1500)] + [("x", "p", 3), ("x", "q", 3), ("x", "r", 3), ("y", "q", 2), ("y", "p", 2), ("z", "p", 1)]
    pairs = pairs_within(spark.createDataFrame(rows, "o string, b string, n long"), ["o"], "b", "n", page=100)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        counts = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
        assert max(counts) < 0.3 * sum(counts)
        assert sum(counts) == 1500 * 1499 // 2 + 4
    assert pairs.distinct().count() == sum(counts)
    assert {tuple(r) for r in pairs.where("o != 'big'").collect()} == {("x", "p", "q"), ("x", "p", "r"), ("x", "q", "r"), ("y", "p", "q")}


def test_comparison_of_extreme_prices(spark, scratch):
    rows = [("a", "1", "x", 1e30), ("b", "1", "x", float("inf")), ("c", "1", "x", 1e-12), ("c", "1", "y", 2e-12), ("c", "1", "z", 2e-12), ("d", "1", None, None)]
    spark.createDataFrame(rows, "barnd string, type string, orderid string, price double").write.parquet(f"{scratch}/order_lines.parquet")
    got = {r.barnd: tuple(r)[1:] for r in orders.brand_value_comparison(spark, scratch).collect()}
    assert got == {"a": (1e30,) * 3, "b": (float("inf"),) * 3, "c": (pytest.approx(5e-12), pytest.approx(3e-12), pytest.approx(5e-12)), "d": (0.0,) * 3}
