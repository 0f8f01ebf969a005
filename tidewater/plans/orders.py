"""Order-line value reports.

Order lines repeat their order's total value on every line, so a plain sum
counts an order once per line.  These reports count each order once per group
(brand, or brand and line type), taking the order's largest stated value when
its lines disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.aggregates import distinct_id_sum, exact_sum
from tidewater.operators.joins import join_on_keys, pairs_within
from tidewater.operators.ordering import number_rows
from tidewater.session import read_table

ORDER_COLUMNS = ["barnd", "type", "orderid", "price"]


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines").select(*ORDER_COLUMNS)


def brand_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand: total value of the orders that contain it, each order once."""
    return distinct_id_sum(
        order_lines(spark, folder), ["barnd"], "orderid", "price", out="order_value", count_out="orders"
    )


def brand_type_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand and line type: total value of the orders in the group, each order once."""
    return distinct_id_sum(order_lines(spark, folder), ["barnd", "type"], "orderid", "price", out="order_value")


def brand_value_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand: plain line sum, sum of distinct prices and once-per-order value.

    The three figures differ when orders span several lines; the gap shows how
    much a naive sum double counts.  Each sum has one row per brand,
    so joining them is cheap.
    """
    lines = order_lines(spark, folder)
    total = lambda rows, name: rows.groupBy("barnd").agg(F.coalesce(exact_sum("price"), F.lit(0.0)).alias(name))
    per_line, per_price = total(lines, "line_sum"), total(lines.select("barnd", "price").distinct(), "distinct_price_sum")
    per_order = distinct_id_sum(lines, ["barnd"], "orderid", "price", out="order_value")
    return per_line.join(per_price, "barnd").join(per_order, "barnd").select("barnd", "line_sum", "distinct_price_sum", "order_value")


def brand_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each line type's share of its brand's once-per-order value.

    Both aggregates are small (one row per brand or brand and type), so the
    final join on brand is cheap whatever the input size.
    """
    lines = order_lines(spark, folder)
    per_type = distinct_id_sum(lines, ["barnd", "type"], "orderid", "price", out="type_value")
    per_brand = distinct_id_sum(lines, ["barnd"], "orderid", "price", out="brand_value")
    joined = join_on_keys(per_type, per_brand, ["barnd"])
    share = F.when(F.col("brand_value") != 0, F.col("type_value") / F.col("brand_value"))
    return joined.select("barnd", "type", "type_value", "brand_value", share.alias("share"))


def brand_pair_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of brands: the orders that contain both, and their total value, each order once."""
    lines = order_lines(spark, folder).where("orderid is not null")
    per_brand = lines.groupBy("orderid", "barnd").agg(F.max("price").alias("price"))
    value = F.coalesce(F.max("price"), F.lit(0.0))
    orders = per_brand.groupBy("orderid").agg(value.alias("value"), F.count("*").alias("brands")).where("brands > 1")
    pairs = pairs_within(per_brand.select("orderid", "barnd").join(orders, "orderid"), ["orderid", "value"], "barnd", "brands")
    return pairs.groupBy("barnd_a", "barnd_b").agg(F.count("*").alias("orders"), exact_sum("value").alias("order_value"))


def sorted_order():
    """Global order of order lines: price descending (nulls last), then
    orderid, brand and type ascending (nulls first)."""
    return [
        F.col("price").desc_nulls_last(),
        F.col("orderid").asc_nulls_first(),
        F.col("barnd").asc_nulls_first(),
        F.col("type").asc_nulls_first(),
    ]


def sorted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """All order lines in global price order, each with its 1-based position."""
    numbered = number_rows(order_lines(spark, folder), sorted_order(), "pos")
    return numbered.select("pos", *ORDER_COLUMNS)


# DuckDB statements stating what each report returns, over the same tables.
_PER_ID = """
    select {keys}, orderid, max(case when orderid is not null then price end) as v
    from order_lines group by {keys}, orderid
"""

BRAND_ORDER_VALUE_SQL = f"""
select barnd, coalesce(sum(v::decimal(38,10)), 0)::double as order_value, count(orderid) as orders
from ({_PER_ID.format(keys='barnd')}) group by barnd
"""

BRAND_TYPE_ORDER_VALUE_SQL = f"""
select barnd, type, coalesce(sum(v::decimal(38,10)), 0)::double as order_value
from ({_PER_ID.format(keys='barnd, type')}) group by barnd, type
"""

BRAND_VALUE_COMPARISON_SQL = f"""
with ov as (
  select barnd, coalesce(sum(v::decimal(38,10)), 0)::double as order_value
  from ({_PER_ID.format(keys='barnd')}) group by barnd),
ls as (
  select barnd, coalesce(sum(price::decimal(38,10)), 0)::double as line_sum,
         coalesce(sum(distinct price::decimal(38,10)), 0)::double as distinct_price_sum
  from order_lines group by barnd)
select ls.barnd, line_sum, distinct_price_sum, order_value from ls join ov using (barnd)
"""

BRAND_TYPE_SHARE_SQL = f"""
with t as (
  select barnd, type, coalesce(sum(v::decimal(38,10)), 0)::double as type_value
  from ({_PER_ID.format(keys='barnd, type')}) group by barnd, type),
b as (
  select barnd, coalesce(sum(v::decimal(38,10)), 0)::double as brand_value
  from ({_PER_ID.format(keys='barnd')}) group by barnd)
select t.barnd, t.type, type_value, brand_value,
       case when brand_value <> 0 then type_value / brand_value end as share
from t left join b using (barnd)
"""

BRAND_PAIR_ORDER_VALUE_SQL = """
with v as (select orderid, coalesce(max(price), 0) as value from order_lines where orderid is not null group by orderid),
b as (select distinct orderid, barnd from order_lines where orderid is not null)
select x.barnd as barnd_a, y.barnd as barnd_b, count(*) as orders, sum(value::decimal(38,10))::double as order_value
from b x join b y on x.orderid = y.orderid and x.barnd < y.barnd join v on v.orderid = x.orderid group by all
"""

SORTED_ORDERS_SQL = """
select row_number() over (order by price desc nulls last, orderid asc nulls first,
                                   barnd asc nulls first, type asc nulls first) as pos,
       barnd, type, orderid, price
from order_lines
"""


# Jobs of this module that take (spark, folder) and return a result.
JOBS = (
    "brand_order_value",
    "brand_type_order_value",
    "brand_value_comparison",
    "brand_type_share",
    "brand_pair_order_value",
    "sorted_orders",
)
