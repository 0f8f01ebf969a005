"""Benchmark decontamination by question templates.

Numbers, names and units become typed placeholders, so a question keeps its
template when its parameters are changed.  Windows of eight template words are
hash-joined with the benchmark's.  A match counts only if its slots agree: each
value of the question must stand for one value in the document throughout.
Windows of the literal words, in lower case, find copies in any letter case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import session_conf, stage_table

#: Lets Spark drop documents without a match before it shuffles their texts.
ID_FILTER = {"spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}
UNITS = "mm|cm|m|km|mg|g|kg|t|ml|l|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|inch|inches|feet|foot|miles?|meters?|metres?|grams?|liters?|litres?|dollars?|euros?|cents?|percent|degrees?|mph|kmh"
WINDOW = 8
#: Words that a copy may have more or fewer than the item, up to any place in it.
SLACK = 5
#: Items of fewer words are found only where they are a whole line or sentence.
LEAST_INSIDE = 4


def plain_words(text: Column) -> Column:
    """Words without punctuation; a point or comma stays inside a number."""
    return F.trim(F.regexp_replace(text, r"(?:[^\p{L}\p{M}\p{N}.,]|[.,](?!\p{N})|(?<!\p{N})[.,])+", " "))


def joined_values(words: Column) -> Column:
    """The same words with neighbouring names, and neighbouring numbers, joined to one: ``New_York``."""
    return F.regexp_replace(words, r"(?<![^ ])(?:(\p{Lu}[^ ]*) (?=\p{Lu})|(\p{N}[^ ]*) (?=\p{N}))", "$1$2_")


def template_words(words: Column) -> Column:
    """The same words with ``<number>``, ``<name>`` (capitalised words) and ``<unit>`` (after a number) in place of values."""
    typed = F.regexp_replace(words, r"(?<![^ ])\p{N}[^ ]*", "<number>")
    typed = F.regexp_replace(typed, rf"(?<=<number> )(?i:{UNITS})(?![^ ])", "<unit>")
    return F.lower(F.regexp_replace(typed, r"(?<![^ ])\p{Lu}[^ ]*", "<name>"))


def _windows(rows: DataFrame, forms: dict[str, tuple[Column, list[int]]]) -> DataFrame:
    """Replace ``words`` by one row for each window: its first word ``at`` and its ``hash``, which depends on its form too.

    ``forms`` gives the words of each form of a text and the widths of its windows.
    Only numbers are exploded, which name the kind of window and its place; hashing
    after that stays in compiled code, unlike in a function over an array.
    """
    kept = [c for c in rows.columns if c != "words"]
    rows = rows.select(*kept, *[F.transform(F.split(words, " "), lambda w: F.xxhash64(w)).alias(form) for form, (words, _) in forms.items()])
    kinds, places, hashes = [(form, width) for form, (_, widths) in forms.items() for width in widths], [], []
    at = F.col("code").bitwiseAND((1 << 32) - 1).cast("int")
    for i, (form, width) in enumerate(kinds):
        first = F.lit(i << 32).cast("bigint")
        places.append(F.when(F.size(form) >= width, F.sequence(first, first + F.size(form) - width)).otherwise(F.array().cast("array<bigint>")))
        hashes.append(F.when(F.shiftright("code", 32) == i, F.xxhash64(*[F.get(form, at + j) for j in range(width)], F.lit(form))))
    rows = rows.select(*kept, *forms, F.explode(F.concat(*places)).alias("code"))
    return rows.select(*kept, at.alias("at"), F.coalesce(*hashes).alias("hash"))


def _matches(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """``form, doc_id, item_id, shift, places, windows``: the item's windows found at one distance, and how many it has."""
    sizes = listed.groupBy("form", "item_id").agg(F.count_distinct("place").alias("windows"))
    shift = (F.col("at") - F.col("place")).alias("shift")
    matches = docs.join(listed, "hash").groupBy("form", "doc_id", "item_id", shift).agg(F.collect_set("place").alias("places"))
    return matches.join(sizes, ["form", "item_id"])


def _with_neighbours(matches: DataFrame) -> DataFrame:
    """Replace ``places`` by ``found``, pairs of place and shift; add rows that take in up to ``SLACK`` larger shifts."""
    pairs = F.transform("places", lambda p: F.struct(p.alias("place"), F.col("shift").alias("shift")))
    near = Window.partitionBy("doc_id", "item_id").orderBy("shift").rangeBetween(0, SLACK)
    rows = matches.withColumn("found", pairs).drop("places").withColumn("near", F.flatten(F.collect_list("found").over(near)))
    # A place found at several shifts keeps the smallest.
    ordered = F.array_sort("near")
    once = F.filter(ordered, lambda x, i: (i == 0) | (F.get(ordered, i - 1)["place"] != x["place"]))
    more = F.size("near") > F.size("found")
    rows = rows.withColumn("each", F.when(more, F.array("found", once)).otherwise(F.array("found")))
    return rows.select("doc_id", "item_id", "shift", "windows", F.explode("each").alias("found"))


def _standing_alone(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents of which a whole line or sentence has the words of an item."""
    parts = F.array_union(F.split("text", r"[\r\n]+"), F.split("text", r"[\r\n!?:;\"]+|[.](?!\p{N})"))
    parts = docs.select("doc_id", F.explode(parts).alias("part")).select("doc_id", F.lower(plain_words(F.col("part"))).alias("words"))
    return parts.join(items.select("item_id", F.lower("plain").alias("words")), "words").select("doc_id", "item_id", F.lit(1.0).alias("share")).distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, conflicts: float = 0.2) -> DataFrame:
    """Documents that hold a benchmark item or a re-parameterised copy of it.

    ``docs`` has ``doc_id, text`` and ``benchmark`` ``item_id, text``.  An item
    is found if at least the share ``least`` of its windows stands in a document
    at nearly one distance from the item's own places and at most the share
    ``conflicts`` of the slot values contradict each other.  Template windows
    with fewer than four words outside slots say too little and are not used.
    Windows of literal words, in any letter case, need no such test.  An item of
    fewer than eight words is one window, so it is found only word for word; one of
    fewer than four, such as "Yes", must be a whole line or sentence of the document.
    Rows without an id or text take no part.

    Returns ``doc_id, item_id, share`` with the largest share of each pair.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", plain_words(F.col("text")).alias("plain")).where("plain != ''").distinct()
    items = stage_table(items.withColumn("words", joined_values(F.col("plain"))), "benchmark-words")
    own = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    plain = own.select("doc_id", plain_words(F.col("text")).alias("words"))

    template = template_words(F.col("words"))
    literal = F.posexplode(F.split(template, " ")).alias("place", "word")
    literal = items.select("item_id", literal).where("word not like '<%'").select("item_id", F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - WINDOW + 1), "place")).alias("at"))
    telling = literal.groupBy("item_id", "at").count().where("count >= 4").select("item_id", "at")
    listed = _windows(items.select("item_id", "words"), {"template": (template, [WINDOW])}).join(telling, ["item_id", "at"]).withColumn("form", F.lit("template"))

    # Copies of the literal words; an item shorter than a window is a window of its own width.
    size = F.least(F.size(F.split("plain", " ")), F.lit(WINDOW)).alias("width")
    sizes = sorted(r["width"] for r in items.select(size).distinct().collect())
    widths = [w for w in sizes if w >= LEAST_INSIDE] or [WINDOW]
    lower = F.lower("words")
    exact = [_windows(items.where(size == w).select("item_id", F.col("plain").alias("words")), {"literal": (lower, [w])}).withColumn("form", F.lit("literal")) for w in widths]
    listed = stage_table(reduce(DataFrame.unionByName, exact, listed).withColumnRenamed("at", "place"), "benchmark-windows")

    placed = _windows(plain, {"template": (template_words(joined_values(F.col("words"))), [WINDOW]), "literal": (lower, widths)})
    matches = stage_table(_matches(placed, listed), "window-matches")
    share = F.size("found") / F.col("windows")
    enough = lambda form: _with_neighbours(matches.where(F.col("form") == form).drop("form")).withColumn("share", share).where(F.col("share") >= least).drop("windows")
    found = stage_table(enough("template"), "template-matches")
    copies = enough("literal").select("doc_id", "item_id", "share")
    if sizes and sizes[0] < LEAST_INSIDE:
        copies = copies.unionByName(_standing_alone(own, items.where(F.size(F.split("plain", " ")) < LEAST_INSIDE)))

    # The words of the item and those that stand in their places in the document.
    first = F.greatest(F.col("shift"), F.lit(0))
    theirs, ours = F.split("words", " "), F.split(joined_values(plain_words(F.col("text"))), " ")
    with session_conf(docs.sparkSession, ID_FILTER):
        both = found.where(F.col("share") >= least).join(own, "doc_id").join(items, "item_id")
        both = both.select("doc_id", "item_id", "share", "found", first.alias("first"), theirs.alias("theirs"), F.split(template, " ").alias("slots"), F.slice(ours, first + 1, F.size(theirs) + SLACK).alias("ours"))
        both = stage_table(both, "template-slots")
    used = F.flatten(F.transform("found", lambda x: F.transform(F.sequence(x["place"], x["place"] + WINDOW - 1), lambda i: F.struct(i.alias("i"), (i + x["shift"] - F.col("first")).alias("j")))))
    slots = F.filter(F.array_distinct(used), lambda x: F.get("slots", x["i"]).startswith("<"))
    # Joined values of the same number of words stand for each other word by word.
    values = F.transform(slots, lambda x: F.struct(F.split(F.get("theirs", x["i"]), "_").alias("a"), F.split(F.get("ours", x["j"]), "_").alias("b")))
    pairs = F.array_distinct(F.flatten(F.transform(values, lambda x: F.when(F.size(x["a"]) == F.size(x["b"]), F.arrays_zip(x["a"].alias("a"), x["b"].alias("b"))).otherwise(F.array(F.struct(F.array_join(x["a"], "_").alias("a"), F.array_join(x["b"], "_").alias("b")))))))
    checked = both.select("doc_id", "item_id", "share", F.size(pairs).alias("pairs"), F.size(F.array_distinct(F.transform(pairs, lambda p: p["a"]))).alias("values"))
    agreed = checked.where(F.col("pairs") - F.col("values") <= conflicts * F.col("pairs")).select("doc_id", "item_id", "share")
    return agreed.unionByName(copies).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))
