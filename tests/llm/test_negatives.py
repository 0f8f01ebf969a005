"""Hard negatives compared with a plain version."""

import numpy as np
import pytest

from tests.conftest import table_dir
from tidewater.llm import jobs, negatives


def _plain(rows, anchors, positives=5, count=3):
    out = set()
    rows = [(i, label, v) for i, label, v in rows if None not in (i, label, v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for i, label, v in (r for r in rows if r[0] in anchors):
        scored = sorted((-score(v, w), j, other) for j, other, w in rows if j != i)
        for own, positive, _ in [x for x in scored if x[2] == label][:positives]:
            window = [(-n, j) for n, j, other in scored if other != label and 50 * -own <= 100 * -n <= 95 * -own]
            out |= {(i, positive, rank, j, -own, n) for rank, (n, j) in enumerate(window[:count], 1)}
    return out


@pytest.mark.parametrize("sides", [(1, 1, 1), (33, 70, 47), (64, 64, 64), (130, 65, 257)])
def test_product_is_exact(sides):
    m, k, n = sides
    rng = np.random.default_rng(m)
    a, b = rng.integers(-(1 << 28), 1 << 28, (m, k)), rng.integers(-(1 << 28), 1 << 28, (k, n))
    assert (negatives.multiply(a, b) == a @ b).all()


@pytest.mark.parametrize("shard", [40, 50_000])
def test_negatives_equal_a_plain_version(spark, monkeypatch, shard):
    # Made-up vectors: many ties, repeated rows, a label that holds most rows, one that stands alone, and odd rows.
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.choice([0, 0, 0, 1, 2])), rng.integers(-3, 6, 5).tolist()) for i in range(300)]
    rows += [(300 + i, 1, rows[i][2]) for i in range(20)]
    rows += [(400, 9, [5, 5, 5, 5, 5]), (401, 0, None), (402, None, [1, 1, 1, 1, 1]), (403, 1, []), (404, 1, [4, 4]), (405, 2, [0] * 5)]
    anchors = {*range(0, 300, 7), 400, 401, 402, 403, 404, 405}
    for name, value in (("SHARD", shard), ("TILE", 16), ("ANCHORS", 8)):
        monkeypatch.setattr(negatives, name, value)
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, vector array<long>, rank string").repartition(4)
    got = negatives.hard_negatives(df, df.where(df.vec_id.isin(list(anchors)))).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _plain(rows, anchors)


def test_job_on_stored_vectors(spark):
    folder = table_dir("sf0.01")
    rows = []
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        x = None if r.embedding is None or any(v is None or not np.isfinite(v) for v in r.embedding) else np.floor(np.array(r.embedding, np.float64) * 256).astype(int).tolist()
        rows.append((r.vec_id, r.label if r.label is None or r.vec_id % 7 else (r.label + 1) % 10, x))
    got = jobs.mined_negatives(spark, folder)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert set(map(tuple, got.collect())) == _plain(rows, {r[0] for r in rows if r[0] % 50 == 0})


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert negatives.hard_negatives(df, df).collect() == []
