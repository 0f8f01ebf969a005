import pyarrow.parquet as pq

from tests.conftest import table_dir
from tidewater.__main__ import main


def test_cli_writes_a_job_result(spark, scratch):
    assert main(["brand_order_value", table_dir("sf0.01"), "--output", f"{scratch}/out"]) == 0
    assert pq.read_table(f"{scratch}/out").column_names == ["barnd", "order_value", "orders"]
