import glob
import os
import weakref
import zipfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.conftest import table_dir
from tidewater.sinks.archive import _zip_writer, export_zip_csv, read_zip_csv, repack_csv_parts


ROWS = [
    ("barnd1", "box", "k1", 12.5), ("barnd1", "bag", "k2", None), ("barnd1", None, "k3", 7.0),
    ("barnd2", "box", "k4", 99.0),
    ("barnd3", "box", "k1", 1.0), ("barnd3", "box", "k1", 1.0),
]
SCHEMA = "barnd string, type string, orderid string, price double"


def test_range_cluster_files_hold_disjoint_ranges(spark, scratch):
    from pyspark.sql import functions as F

    from tidewater.operators.ordering import range_partition

    df = spark.read.parquet(f"{table_dir('odd')}/order_lines.parquet")
    range_partition(df, 16, [F.col("orderid").asc_nulls_first()]).write.parquet(f"{scratch}/o")
    files = sorted(glob.glob(f"{scratch}/o/part-*.parquet"))
    assert 0 < len(files) <= 16
    ranges = []
    for f in files:
        ids = pq.read_table(f, columns=["orderid"]).column(0).to_pylist()
        if ids:
            non_null = [i for i in ids if i is not None]
            ranges.append((None in ids, min(non_null) if non_null else None, max(non_null) if non_null else None))
    assert sum(1 for r in ranges if r[0]) <= 1
    spans = sorted((lo, hi) for _, lo, hi in ranges if lo is not None)
    for (_, hi), (lo, _) in zip(spans, spans[1:]):
        assert hi < lo


def test_export_chunks_and_round_trip(spark, scratch):
    from pyspark.sql import functions as F

    # Made-up rows with CJK text, an emoji, commas, quotes and a line break.
    rows = [(i, f"名{i}", 'a,"b"' if i == 2 else ("l1\nl2" if i == 3 else "😀")) for i in range(7)]
    df = spark.createDataFrame(rows, "n int, name string, note string")
    manifest = export_zip_csv(df, f"{scratch}/x", "x", [F.col("n")], max_rows=3)
    got = sorted((r.entry, r.first_record, r.records) for r in manifest.collect())
    assert got == [("x.csv", 1, 3), ("x_2.csv", 4, 3), ("x_3.csv", 7, 1)]
    with zipfile.ZipFile(f"{scratch}/x/x_3.zip") as zf:
        assert zf.namelist() == ["x_3.csv"]
        assert zf.read("x_3.csv").decode("gbk") == "n,name,note\n6,名6,?\n"
    back = read_zip_csv(spark, f"{scratch}/x/*.zip", "n int, name string, note string")
    expected = [(i, f"名{i}", 'a,"b"' if i == 2 else ("l1\nl2" if i == 3 else "?")) for i in range(7)]
    assert sorted(map(tuple, back.collect())) == expected
    assert not [f for f in os.listdir(f"{scratch}/x") if f.endswith(".tmp")]
    empty = export_zip_csv(df.where("n < 0"), f"{scratch}/e", "e", [F.col("n")], max_rows=3)
    assert [(r.entry, r.records) for r in empty.collect()] == [("e.csv", 0)]
    with zipfile.ZipFile(f"{scratch}/e/e.zip") as zf:
        assert zf.read("e.csv").decode("gbk") == "n,name,note\n"


def test_export_holds_one_batch_of_a_chunk_at_a_time(scratch):
    held = []

    def batches():
        for i in range(5):
            pdf = pd.DataFrame({"_chunk": [1, 1], "_rec": [2 * i + 1, 2 * i + 2], "_line": [f"a{i}", f"b{i}"]})
            held.append(weakref.ref(pdf))
            yield pdf
            del pdf
            assert sum(x() is not None for x in held) <= 1

    (manifest,) = _zip_writer(scratch, "x", "n", "GBK")(batches())
    assert manifest.values.tolist() == [["x.csv", 1, 10]]
    with zipfile.ZipFile(f"{scratch}/x.zip") as zf:
        assert zf.read("x.csv").decode().split() == ["n", *(f"{c}{i}" for i in range(5) for c in "ab")]


def test_repack_merges_parts_in_name_order(spark, scratch):
    src = f"{scratch}/parts"
    os.makedirs(src)
    open(f"{src}/part-00002.csv", "w").write("c,3\n")
    open(f"{src}/part-00000.csv", "w").write("a,1\nb,2\n")
    open(f"{src}/part-00001.csv", "w").write("")
    open(f"{src}/_SUCCESS", "w").write("")
    manifest = repack_csv_parts(spark, src, f"{scratch}/out", "merged", ["k", "v"], "GBK")
    assert [(r.entry, r.records) for r in manifest.collect()] == [("merged.csv", 3)]
    with zipfile.ZipFile(f"{scratch}/out/merged.zip") as zf:
        assert zf.read("merged.csv").decode("gbk") == "k,v\na,1\nb,2\nc,3\n"
    assert sorted(os.listdir(src)) == ["_SUCCESS", "part-00000.csv", "part-00001.csv", "part-00002.csv"]


def test_repacking_keeps_records_that_span_lines(spark, scratch):
    os.makedirs(f"{scratch}/parts")
    parts = {"part-0.csv": 'a,"x\ny"\n', "part-1.csv": "", "part-2.csv": 'b,"c\r\nd"\ne,"f\rg"'}
    for name, text in parts.items():
        with open(f"{scratch}/parts/{name}", "w", newline="") as out:
            out.write(text)
    manifest = repack_csv_parts(spark, f"{scratch}/parts", f"file://{scratch}/out", "all", ["k", "v"]).collect()
    assert [tuple(r) for r in manifest] == [("all.csv", 1, 3)]
    with zipfile.ZipFile(f"{scratch}/out/all.zip") as archive:
        assert archive.read("all.csv").decode() == 'k,v\na,"x\ny"\nb,"c\r\nd"\ne,"f\rg"\n'
    with pytest.raises(ValueError):
        export_zip_csv(spark.range(1), "nosuchstore://bucket/out", "x", [])


def test_parts_are_cut_at_records_wherever_blocks_begin(spark, scratch, monkeypatch):
    from tidewater.sinks import archive
    from tidewater.sinks.csvfiles import write_csv_parts

    # Texts made up for the test: quotes, line ends, empty and null, and letters that GBK lacks.
    texts = ["a'b", "'", "''", "x,\n'y", "a\r\nb", "\r", "", None, " pad ", "back\\slash", "名字", "é😀", '"q"', "\n\n\n"]
    rows = [(i, texts[i % len(texts)], texts[i * 5 % 13]) for i in range(400)]
    write_csv_parts(spark.createDataFrame(rows, "i int, a string, b string").repartition(5), f"{scratch}/parts")
    in_order = [r.i for r in archive.read_zip_parts(spark, _repacked(spark, scratch, "whole", 10_000), "i int, a string, b string", quote="'").collect()]
    monkeypatch.setattr(archive, "BLOCK", 7)
    manifest = repack_csv_parts(spark, f"{scratch}/parts", f"{scratch}/cut", "m", ["i", "a", "b"], quote="'", max_rows=90).collect()
    assert sorted((r.first_record, r.records, r.entry) for r in manifest) == [
        (1, 90, "m.csv"), (91, 90, "m_2.csv"), (181, 90, "m_3.csv"), (271, 90, "m_4.csv"), (361, 40, "m_5.csv")
    ]
    monkeypatch.undo()
    as_gbk = lambda t: t if t is None else t.encode("gbk", "replace").decode("gbk")
    expected, seen = {i: (as_gbk(a), as_gbk(b)) for i, a, b in rows}, []
    for n in range(1, 6):
        back = archive.read_zip_parts(spark, f"{scratch}/cut/m{'' if n == 1 else f'_{n}'}.zip", "i int, a string, b string", quote="'").collect()
        assert all((r.a, r.b) == expected[r.i] for r in back)
        seen += [r.i for r in back]
    assert seen == in_order and sorted(seen) == list(range(400))


def _repacked(spark, scratch, name, max_rows):
    repack_csv_parts(spark, f"{scratch}/parts", f"{scratch}/{name}", "m", ["i", "a", "b"], quote="'", max_rows=max_rows)
    return f"{scratch}/{name}/*.zip"


def test_repacking_nothing_gives_a_header(spark, scratch):
    os.makedirs(f"{scratch}/parts")
    manifest = repack_csv_parts(spark, f"{scratch}/parts", f"{scratch}/out", "m", ["k", "v"]).collect()
    assert [tuple(r) for r in manifest] == [("m.csv", 1, 0)]
    with zipfile.ZipFile(f"{scratch}/out/m.zip") as archive:
        assert archive.read("m.csv") == b"k,v\n"
