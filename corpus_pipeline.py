"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, as stored Parquet,
and returns those it keeps; the last one returns the pieces of the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import jobs
from tidewater.session import read_table, stage_table

STAGES = [
    ("quality classifier", jobs.keep_good_quality),
    ("near duplicates", jobs.keep_one_of_each_group),
    ("repeated strings", jobs.cut_repeated_strings),
    ("benchmark decontamination", jobs.drop_contaminated),
    ("packing", jobs.pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; benchmark and labels are read from there too."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
