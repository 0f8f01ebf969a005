"""Every corpus job on empty tables and on rows with nulls, repeats, long texts and extra columns."""

import pytest

import corpus_pipeline
from tidewater.llm import jobs

CLASH = ", ".join(f"{c} string" for c in ("perplexity", "spans", "cut_spans", "component", "node", "at", "hash", "key", "first", "score", "ids"))
DOCS = f"doc_id long, text string, lang string, source string, n_chars long, {CLASH}"
TABLES = {
    "documents": DOCS,
    "pages": f"page_id long, url string, html string, {CLASH}",
    "embeddings": f"vec_id long, embedding array<float>, label int, {CLASH}",
    "benchmark": f"item_id long, text string, {CLASH}",
    "labels": f"doc_id long, quality int, toxic int, {CLASH}",
}
LONG = " ".join(f"w{i * 7919 % 10007}" for i in range(60_000))
EXTRA = ("x",) * len(CLASH.split(", "))
# Texts made up for the test.
ROWS = {
    "documents": [
        (i, text, lang, source, None, *EXTRA)
        for i, text, lang, source in [
            (1, "a quiet river runs past the old mill and the boats wait for the wind " * 3, "en", "s"),
            (2, "a quiet river runs past the old mill and the boats wait for the wind " * 3, "en", "s"),
            (2, "a quiet river runs past the old mill and the boats wait for the wind " * 3, "en", "s"),
            (3, None, "en", None), (4, "", None, "t"), (5, " \n\t ", "xx", "t"), (6, "one two", "en", "t"),
            (None, "no id here but a text all the same", "en", "s"), (7, LONG, "en", "s"), (8, "ß" * 70, "de", "s"), (9, "é" + "ß" * 70, "de", "s"),
        ]
    ],
    "pages": [(1, "http://A.org", "x", *EXTRA), (1, "http://A.org", "x", *EXTRA), (2, None, None, *EXTRA), (None, "no scheme", "", *EXTRA), (3, "http://b.com/de/1", LONG, *EXTRA)],
    "embeddings": [(20, [0.5, 0.1], 1, *EXTRA), (1, [0.5, 0.1], 1, *EXTRA), (2, [0.5, 0.1], 1, *EXTRA), (3, None, 1, *EXTRA), (4, [float("nan"), 0.0], 1, *EXTRA), (5, [None, 0.0], 1, *EXTRA), (None, [1.0, 1.0], 1, *EXTRA)],
    "benchmark": [(1, "Name 12 boats that the Wind moved past the old mill", *EXTRA), (2, None, *EXTRA), (3, "short", *EXTRA)],
    "labels": [(1, 1, 0, *EXTRA), (7, 1, None, *EXTRA), (None, 0, 1, *EXTRA), (6, 0, 1, *EXTRA), (6, 0, 1, *EXTRA)],
}
RESULTS = {
    jobs.url_verdicts: 5, jobs.archived_captures: 5, jobs.nearest_vectors: 2, jobs.packed_sequences: None, jobs.near_duplicates: 11,
    jobs.repeated_bytes: 11, jobs.repeated_passages: None, jobs.contaminated_documents: 0, jobs.toxicity_scores: 11, jobs.kept_by_quality: None,
    corpus_pipeline.run: None,
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    out = {}
    for name, rows in (("empty", {}), ("odd", ROWS)):
        out[name] = str(tmp_path_factory.mktemp(name))
        for table, schema in TABLES.items():
            spark.createDataFrame(rows.get(table, []), schema).coalesce(1).write.parquet(f"{out[name]}/{table}.parquet")
    return out


@pytest.mark.parametrize("job", RESULTS, ids=lambda job: job.__name__)
def test_empty_and_odd_tables(spark, folders, job):
    assert job(spark, folders["empty"]).count() == 0
    rows = job(spark, folders["odd"]).collect()
    assert RESULTS[job] is None or len(rows) == RESULTS[job]
