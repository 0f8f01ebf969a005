"""The corpus jobs with their production parameters: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import alignment, captures, chains, licenses, nearest, negatives, overlap, packing, quality, repeats, templates, toxicity, urls
from tidewater.session import read_table, scratch_dir

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the url rules and its aliases."""
    return urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as WARC and read each capture back through the index."""
    pages = read_table(spark, folder, "pages")
    archives = captures.write_captures(pages, scratch_dir(spark, "warc"))
    keys = pages.select(captures.url_key(F.col("url"), F.col("page_id").cast("long")).alias("key"))
    return captures.read_captures(archives, keys)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products, over whole-number components, for every twentieth vector."""
    number = F.col("embedding")
    good = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(good)
    vectors = vectors.select(F.col("vec_id").cast("long"), F.transform(number, lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return nearest.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens with the corpus's mixture of sources."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_table(spark, folder, "documents"), tokenizer)


def kept_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that read like trusted text in their language, with their perplexity and its limit."""
    model = quality.QualityModel(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return model.verdicts().where("kept").drop("kept")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other parameters."""
    return templates.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    scores = toxicity.score_toxicity(docs, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return overlap.jaccard_join(read_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    rows = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share nearly word for word with an earlier one."""
    return chains.repeated_passages(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's tokens in a byte-level vocabulary line up with those of a piece vocabulary."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align_tokens(read_table(spark, folder, "documents"), *files)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, rows of other labels that score a little less than its best rows of its own.

    Every seventh label is moved on by one, so that rows of one kind stand on both sides.
    """
    x, vec_id, label = F.col("embedding"), F.col("vec_id"), F.col("label")
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    moved = F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label)
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * 256))
    vectors = read_table(spark, folder, "embeddings").where(good).select(vec_id, moved.alias("label"), whole.alias("vector"))
    return negatives.hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Stage: drop documents that do not read like trusted text."""
    return quality.QualityModel(docs, read_table(spark, folder, "labels")).keep(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Stage: keep the document with the smallest id of each group of near duplicates, once.

    Documents without an id stay.
    """
    groups = overlap.jaccard_join(docs)
    later = groups.where("doc_id != component_id").select("doc_id")
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    single = docs.join(later.unionByName(repeated).distinct(), "doc_id", "left_anti")
    first = docs.join(repeated.join(later, "doc_id", "left_anti"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(first)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Stage: cut strings of 50 bytes that an earlier document has; documents left empty go.

    A character of which only some bytes repeat is kept whole.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))  # its columns may have any name
    spans = repeats.repeated_spans(docs)
    joined = whole.join(spans, F.col("doc.doc_id").cast("long") == spans["doc_id"], "left")
    return repeats.cut_texts(joined.select("doc", "spans"), docs.schema)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Stage: drop documents that hold a benchmark item."""
    found = templates.contaminated(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Last stage: pack what is left into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
