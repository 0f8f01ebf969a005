"""Toxicity scores from gradient-boosted trees over a few dense features.

The lexicon is learned too: word stems that labelled toxic documents use far
more often than others, in whatever language.  Each document gets densities of
such words, how often they stand near a second person, and rates of capitals,
exclamation marks and disguised words.  Trees turn these into a probability and
an isotonic fit on rows unseen by the trees calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import blocks, hash_between, running_hash, words
from tidewater.session import session_conf, stage_table

SURE = 3.0  # standard errors
STEM = 5  # bytes at the start of a word
#: Second-person pronouns in English, German, French and Spanish.
YOU = "you your yours yourself u du dich dir dein deine ihr euch sie tu te toi ton ta vous votre tú ti tu tus usted ustedes vosotros".split()
FEATURES = ["density", "weight", "strongest", "distinct", "near_you", "capitals", "marks", "disguised", "length"]
BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}


def _stems(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, hash and stem hash of each word."""
    at, end, whole = words(data)
    return at, end, whole, hash_between(running_hash(data), at, np.minimum(at + STEM, end)) if len(at) else whole


def learn_lexicon(texts: DataFrame, most: int = 2000, support: int = 3) -> dict[int, float]:
    """Stems with their log-odds in toxic documents (``text, toxic``), the surest ``most`` of them.

    A stem counts if its log-odds are more than ``SURE`` standard errors above 0.  So
    the words of a language with few toxic documents are found too, though other
    languages' documents, which never have them, keep their log-odds low.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_pylist()
            for first, _, joined, starts in blocks(batch["text"].cast(pa.binary()).to_pylist()):
                at, _, _, stems = _stems(np.frombuffer(joined.lower(), np.uint8))
                bounds = np.searchsorted(at, starts)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), first):
                    own = np.unique(stems[a:b]).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), toxic[i], np.int64))], names=["stem", "toxic"])

    sizes = texts.groupBy("toxic").count().collect()
    bad, good = (sum(r["count"] for r in sizes if r["toxic"] == x) for x in (1, 0))
    stems = texts.select("text", "toxic").mapInArrow(run, "stem bigint, toxic bigint").groupBy("stem").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("all") - F.col("bad") + 0.5) / (good + 1))
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("all") - F.col("bad") + 0.5))
    sure = stems.where(F.col("bad") >= support).withColumn("odds", odds).withColumn("sure", odds / error)
    strong = sure.where(F.col("sure") > SURE).orderBy(F.desc("sure"), "stem").limit(most)
    return {r["stem"]: r["odds"] for r in strong.collect()}


def features(docs: DataFrame, lexicon: dict[int, float]) -> DataFrame:
    """One row of dense features for each row of ``docs`` (``doc_id, text``), over the whole text."""
    known = np.array(sorted(lexicon), np.int64).view(np.uint64)
    known = np.concatenate([np.sort(known), [np.uint64(2**64 - 1)]])
    weights = np.array([lexicon.get(int(x), 0.0) for x in known.view(np.int64)])

    def measured(joined: bytes, starts: np.ndarray, you: np.ndarray) -> np.ndarray:
        raw, lower = np.frombuffer(joined, np.uint8), np.frombuffer(joined.lower(), np.uint8)
        at, end, whole, stems = _stems(lower)
        bounds = np.searchsorted(at, starts)

        def total(values: np.ndarray, edges: np.ndarray = bounds) -> np.ndarray:
            return np.diff(np.concatenate([[0.0], np.cumsum(values)])[edges])

        place = np.searchsorted(known, stems)
        odds = np.where(known[np.minimum(place, len(known) - 1)] == stems, weights[np.minimum(place, len(known) - 1)], 0.0)
        hit = odds > 0
        address = np.concatenate([[0], np.cumsum(np.isin(whole, you))])
        span = np.arange(len(at))
        near = hit & (address[np.minimum(span + 6, len(at))] > address[np.maximum(span - 5, 0)])
        letter = (lower >= 97) & (lower <= 122)
        odd = ((lower >= 48) & (lower <= 57)) | np.isin(lower, np.frombuffer(b"@$*!", np.uint8))
        inside = np.zeros(len(lower) + 1)
        inside[2:-1] = np.cumsum(letter[:-2] & odd[1:-1] & letter[2:])
        inside[-1] = inside[-2]
        disguised = inside[end] - inside[at] > 0
        count, size = np.diff(bounds), np.maximum(np.diff(starts) - 1, 1)
        strongest = np.zeros(len(count))
        for i in np.flatnonzero(total(hit)):
            strongest[i] = odds[bounds[i] : bounds[i + 1]].max()
        each = np.maximum(count, 1)
        capitals, marks = (total(x, starts) / size for x in ((raw >= 65) & (raw <= 90), (raw == 33) | (raw == 63)))
        return np.stack([total(hit) / each, total(odds) / each, strongest, np.log1p(total(hit)), total(near) / each, capitals, marks, total(disguised) / each, np.log1p(count)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        you = words(np.frombuffer(" ".join(YOU).encode(), np.uint8))[2]
        for batch in batches:
            parts = [measured(joined, starts, you) for _, _, joined, starts in blocks(batch["text"].cast(pa.binary()).to_pylist())]
            columns = np.concatenate(parts, axis=1) if parts else np.zeros((len(FEATURES), 0))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], names=["doc_id", *FEATURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{f} double" for f in FEATURES))


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = 20_000, seed: int = 7) -> DataFrame:
    """Probability that each document is toxic: ``doc_id, score``.

    Learns from at most ``most`` rows of ``labels`` (``doc_id, toxic``), chosen
    by a hash of their ids: two fifths give the lexicon, two fifths train the
    trees and one fifth calibrates them.  The labels are no input of a score.
    Null and empty texts are scored like texts without any sign of toxicity.
    If the labels that are left hold one class only, every score is its share.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    turn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40))
    sample = known.withColumn("turn", turn).orderBy("turn", "doc_id").limit(most)
    with session_conf(spark, BATCH):
        # The limit above bounds what is broadcast.
        texts = stage_table(docs.join(F.broadcast(sample), "doc_id").withColumn("fold", F.col("turn") % 5), "labelled")
        lexicon = learn_lexicon(texts.where("fold < 2"))
        vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
        labelled = texts.select("doc_id", "toxic", "fold").dropDuplicates(["doc_id"])
        train = stage_table(features(texts.where("fold >= 2").dropDuplicates(["doc_id"]), lexicon).join(labelled, "doc_id"), "toxicity-train")
        rows = stage_table(features(docs, lexicon), "toxicity-features")
    shares = {r["toxic"]: r["count"] for r in train.where("fold < 4").groupBy("toxic").count().collect()}
    if len(shares) < 2:
        return rows.select("doc_id", F.lit(float(max(shares, default=0))).alias("score"))
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.2, seed=seed).fit(vector.transform(train.where("fold < 4")))

    def chance(df: DataFrame) -> DataFrame:
        return trees.transform(vector.transform(df)).withColumn("chance", vector_to_array("probability")[1])

    check = chance(train.where("fold = 4")).select("chance", F.col("toxic").cast("double").alias("toxic"))
    scored = chance(rows)
    if check.select("toxic").distinct().count() < 2:
        return scored.select("doc_id", F.col("chance").alias("score"))
    steps = IsotonicRegression(featuresCol="chance", labelCol="toxic", predictionCol="step").fit(check)
    # Within a step of the isotonic fit, the trees' own probability keeps the order.
    return steps.transform(scored.select("doc_id", "chance")).select("doc_id", (F.col("step") * 0.95 + F.col("chance") * 0.05).alias("score"))
