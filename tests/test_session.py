import os
import time

from tidewater.session import passing_tables, scratch_dir, session_conf, stage, stage_table


def test_session_conf_restores_previous_values(spark):
    key, unset_key = "spark.sql.shuffle.partitions", "spark.sql.legacy.javaCharsets"
    before = spark.conf.get(key)
    with session_conf(spark, {key: "3", unset_key: "true"}):
        assert spark.conf.get(key) == "3" and spark.conf.get(unset_key) == "true"
    assert spark.conf.get(key) == before
    assert spark.conf.get(unset_key, "false") == "false"


def test_scratch_dirs_are_unique_and_below_the_checkpoint_folder(spark):
    a, b = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    root = "file:///" + spark.sparkContext.getCheckpointDir().removeprefix("file:").lstrip("/")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_stage_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id", "id * 2 as twice")
    staged = stage(df)
    assert sorted(r.twice for r in staged.collect()) == [2 * i for i in range(10)]
    assert "Range" not in staged._jdf.queryExecution().optimizedPlan().toString()


def test_staged_tables_keep_no_shuffled_files(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    shuffled = lambda: {name for f in disk.getAllFiles().mkString("\n").split("\n") if (name := os.path.basename(f)).startswith("shuffle_")}
    before = shuffled()
    rows = stage_table(spark.range(1000).repartition(3, "id"), "numbers")
    until = time.time() + 10
    while shuffled() - before and time.time() < until:  # files are removed in the background
        time.sleep(0.1)
    assert not shuffled() - before
    assert rows.count() == 1000


def test_passing_tables_leave_with_their_block(spark):
    with passing_tables(spark, "numbers") as passing:
        rows = passing(spark.range(10), "rows")
        kept = stage_table(rows, "kept")
        folder = os.path.dirname(os.path.dirname(rows.inputFiles()[0].removeprefix("file://")))
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)
    assert kept.count() == 10
