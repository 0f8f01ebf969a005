"""Quality filter: perplexity under a word-pair model of trusted text, and repetition.

The model is interpolated modified Kneser-Ney over pairs of words; its counts grow
with the trusted text.  Texts fall into two halves by their hash, and each is scored
by the trusted text of the other half: otherwise trusted texts would find all their
pairs in the model, and the limits taken from them would be too low.  The halves are
scored one after the other, so that only one of them is on its way at a time.

A pair that the model doesn't know costs a part for its first word and a part for
its second.  So the bits of a text are a sum over its words, and for each pair that
the model knows a correction.  Both stand in one table of keys and values, and the
texts need a single join with it.  Keys travel as packed arrays, one row for each
shard and group of texts: a common pair is one entry of a group, and no shard or
task grows with the texts that hold it.

A text that repeats a common word has a low perplexity, so the share of its pairs
that it has had before is limited too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import blocks, mixed, words
from tidewater.session import passing_tables, session_conf, stage_table

#: Words of average text that are added to each document, so that a few rare words do not condemn a short one.
PRIOR = 10
#: Words whose pairs are put together before they leave a task.
GROUP = 1_000_000
#: Bytes of text for each shard.
SHARD = 24 << 20
#: Lets Spark drop documents that no label names before it shuffles their texts.
ID_FILTER = {f"spark.sql.optimizer.runtime.bloomFilter.{side}Threshold": size for side, size in (("applicationSideScanSize", "0"), ("creationSide", "1g"))}
#: Arrays on their way to a shard; ``origin`` is the shard or group of texts that they come from.
PACKED = "shard bigint, kind int, origin bigint, sizes array<int>, data binary, tally array<bigint>"
TEXTS = "key bigint, bits double, words bigint, again bigint"
#: Kinds of packed arrays, in the order in which a shard reads them, with their columns.
PAIRS, WORDS, CHANCES, VALUES, USES, OWNERS, SUMS = range(7)
COLUMNS = {
    PAIRS: "u8 u8 u4",  # second word, first word, times
    WORDS: "u8 u4 u4 u4 u4 u4",  # word, different words before it, times as first word, its pairs seen once, twice, more often
    CHANCES: "u8 u4 u4 f4",  # word, different words before it, times as first word, discounts of its pairs
    VALUES: "u8 i4",  # key, value
    USES: "u8 u4 u4 u4",  # key, its texts; then a text and its times for each of them
    OWNERS: "u8 u4 u4",  # key of a text, pairs, repeated pairs
    SUMS: "u4 i8",  # text, sum of values
}
#: Values are whole numbers of this part of a bit, so that their sums do not depend on the order.
UNIT = 1024
_START, _END = np.uint64(0), np.uint64(1)
_LOW = np.uint64((1 << 40) - 1)


def _text_key(text: Column) -> Column:
    return F.xxhash64(text.cast("string"))


def _row(shard: int, kind: int, origin: int, columns: list[np.ndarray], tally: list[int] | None = None) -> pa.RecordBatch:
    """Pack arrays: the first, which is sorted, as differences, and equal bytes of all numbers side by side."""
    planes = []
    for i, (column, code) in enumerate(zip(columns, COLUMNS[kind].split())):
        column = column.astype(code)
        if i == 0 and kind != OWNERS:
            column = np.diff(column, prepend=column.dtype.type(0))
        planes.append(column.view(np.uint8).reshape(len(column), column.itemsize).T.tobytes())
    data = pa.compress(b"".join(planes), codec="zstd", asbytes=True)
    values = [[shard], [kind], [origin], [[len(c) for c in columns]], [data], [tally]]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=[c.split()[0] for c in PACKED.split(", ")])


def _unpacked(kind: int, sizes: list[int], data: bytes) -> list[np.ndarray]:
    types = [np.dtype(code) for code in COLUMNS[kind].split()]
    raw = np.frombuffer(pa.decompress(data, sum(n * t.itemsize for n, t in zip(sizes, types)), codec="zstd", asbytes=True), np.uint8)
    columns, at = [], 0
    for i, (n, t) in enumerate(zip(sizes, types)):
        column = np.ascontiguousarray(raw[at : at + n * t.itemsize].reshape(t.itemsize, n).T).view(t).reshape(n)
        columns.append(np.cumsum(column, dtype=t) if i == 0 and kind != OWNERS else column)
        at += n * t.itemsize
    return columns


def _in_shards(rows: DataFrame, solve: Callable, schema: str = PACKED) -> DataFrame:
    """Solve each shard of ``rows``, which stand together; ``solve(shard, rows)`` reads ``(kind, origin, columns)`` by kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("shard", "kind", "origin", "sizes", "data"))))
        row = next(rows, None)
        while row:
            shard, later = row[0], []

            def own() -> Iterator[tuple[int, int, list[np.ndarray]]]:
                now = row
                while now and now[0] == shard:
                    yield now[1], now[2], _unpacked(now[1], now[3], now[4])
                    now = next(rows, None)
                later.append(now)

            yield from solve(shard, own())
            row = later[0]

    return rows.sortWithinPartitions("shard", "kind").mapInArrow(run, schema)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(mixed(before) + word)


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % shards


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of whole texts: their keys, and for each word, start and end the text and the hash."""
    keys, parts, seen, held = [], [], 0, 0
    for batch in batches:
        own = batch["key"].to_numpy()
        for first, last, joined, starts in blocks(batch["text"].cast(pa.binary()).to_pylist()):
            at, _, word = words(np.frombuffer(joined.lower(), np.uint8), marks=True)
            bounds = np.searchsorted(at, starts)
            some = np.flatnonzero(np.diff(bounds))  # texts without a word have no pairs
            edges = np.concatenate([bounds[:-1][some], bounds[1:][some]])
            marks = np.repeat([_START, _END], len(some))
            order = np.lexsort((np.repeat([1, 0], len(some)), edges))
            text = np.insert(np.repeat(np.arange(last - first), np.diff(bounds)), edges[order], np.concatenate([some, some])[order])
            keys.append(own[first:last])
            parts.append((seen + text, np.insert(word >> np.uint64(16) | np.uint64(2), edges[order], marks[order])))
            seen, held = seen + last - first, held + len(word)
            if held >= GROUP:
                yield np.concatenate(keys), *(np.concatenate(x) for x in zip(*parts))
                keys, parts, seen, held = [], [], 0, 0
    if held:
        yield np.concatenate(keys), *(np.concatenate(x) for x in zip(*parts))


def _count_pairs(shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of trusted texts."""
    for _, _, word in _groups(batches):
        inner = np.flatnonzero(word[1:] != _START)
        before, after = word[inner], word[inner + 1]
        shard = _shard(_pair(before, after), shards)
        order = np.lexsort((before, after, shard))
        before, after, shard = before[order], after[order], shard[order]
        first = _starts(shard, after, before)
        times = np.diff(np.append(first, len(order)))
        before, after, shard = before[first], after[first], shard[first]
        edges = np.append(_starts(shard), len(shard))
        for a, b in zip(edges[:-1], edges[1:]):
            yield _row(int(shard[a]), PAIRS, 0, [after[a:b], before[a:b], times[a:b]])


def _merge_pairs(shards: int, shard: int, rows: Iterator) -> Iterator[pa.RecordBatch]:
    """Add up a shard's pairs, and tell the shards of their words about them."""
    after, before, times = (np.concatenate(x) for x in zip(*(columns for _, _, columns in rows)))
    order = np.lexsort((before, after))
    after, before, times = after[order], before[order], times[order]
    first = _starts(after, before)
    after, before, times = after[first], before[first], np.add.reduceat(times.astype(np.int64), first)
    yield _row(shard, PAIRS, 0, [after, before, times], [len(times), *(int((times == i).sum()) for i in (1, 2, 3, 4))])
    word, place = np.unique(np.concatenate([after, before]), return_inverse=True)
    as_second, as_first = place[: len(after)], place[len(after) :]
    count = lambda at, weights=None: np.bincount(at, weights, len(word)).astype(np.int64)
    columns = [word, count(as_second), count(as_first, times), *(count(as_first[seen]) for seen in (times == 1, times == 2, times > 2))]
    target = _shard(mixed(word), shards)
    for t in np.unique(target).tolist():
        yield _row(t, WORDS, shard, [c[target == t] for c in columns])


def _merge_words(cuts: list[float], shard: int, rows: Iterator) -> Iterator[pa.RecordBatch]:
    """Values of single words, and what the shards with their pairs need to know of them."""
    found = [(origin, columns) for _, origin, columns in rows]
    word, place = np.unique(np.concatenate([c[0] for _, c in found]), return_inverse=True)
    kinds, times, once, twice, more = (np.bincount(place, np.concatenate([c[i] for _, c in found]), len(word)) for i in range(1, 6))
    left = cuts[0] * once + cuts[1] * twice + cuts[2] * more
    # In bits: a word against an unknown one, which counts as half a pair, and what is left for unknown pairs after it.
    value = -np.log2(np.where(kinds > 0, 2 * kinds, 1)) - np.log2(np.where(times > 0, left / np.maximum(times, 1), 1))
    yield _row(shard, VALUES, 0, [word, np.rint(value * UNIT)])
    for origin, columns in found:
        at = np.searchsorted(word, columns[0])
        yield _row(origin, CHANCES, shard, [columns[0], kinds[at], times[at], left[at]])


def _pair_values(pairs: int, cuts: list[float], shard: int, rows: Iterator) -> Iterator[pa.RecordBatch]:
    """What a known pair costs more, or mostly less, than its words alone."""
    _, _, (after, before, n) = next(rows)
    word, kinds, times, left = (np.concatenate(x) for x in zip(*(columns for _, _, columns in rows)))
    order = np.argsort(word)
    second, first = (order[np.searchsorted(word, x, sorter=order)] for x in (after, before))
    alone = left[first].astype(float) / times[first] * kinds[second] / (pairs + 0.5)
    share = (n - np.array(cuts)[np.minimum(n, 3).astype(int) - 1]) / times[first]
    key = _pair(before, after) & _LOW
    order = np.argsort(key)
    yield _row(shard, VALUES, 1, [key[order], np.rint((np.log2(alone) - np.log2(share + alone)) * UNIT)[order]])


def _uses(shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and pairs of all texts, sent to the shards with their values."""
    part = TaskContext.get().partitionId()
    for i, (keys, text, word) in enumerate(_groups(batches)):
        group = (part << 24) + i
        inner = np.flatnonzero(word[1:] != _START)
        pair = _pair(word[inner], word[inner + 1])
        for kind, (key, shard_hash, own) in enumerate(((word, mixed(word), text), (pair & _LOW, pair, text[inner]))):
            shard = _shard(shard_hash, shards)
            order = np.lexsort((own, key, shard))
            key, shard, own = key[order], shard[order], own[order]
            first = _starts(shard, key, own)
            times = np.diff(np.append(first, len(order)))
            key, shard, own = key[first], shard[first], own[first]
            different = np.bincount(own, minlength=len(keys))
            edges = np.append(_starts(shard), len(shard))
            for a, b in zip(edges[:-1], edges[1:]):
                new = _starts(key[a:b])
                yield _row(int(shard[a]), USES, group * 2 + kind, [key[a:b][new], np.diff(np.append(new, b - a)), own[a:b], times[a:b]])
        total = np.bincount(text[inner], minlength=len(keys))
        yield _row((part + i) % shards, OWNERS, group, [keys.view(np.uint64), total, total - different])


def _add_values(shard: int, rows: Iterator) -> Iterator[pa.RecordBatch]:
    """Sum the values of what each text uses; a word or pair without a value adds nothing."""
    known = {kind: (np.zeros(1, np.uint64), np.zeros(1, np.int64)) for kind in (0, 1)}
    for kind, origin, columns in rows:
        if kind == VALUES:
            known[origin] = columns
        elif kind == OWNERS:
            yield _row(origin, OWNERS, origin, columns)
        else:
            keys, values = known[origin & 1]
            at = np.minimum(np.searchsorted(keys, columns[0]), len(keys) - 1)
            value = np.where(keys[at] == columns[0], values[at], 0)
            sums = np.bincount(columns[2], np.repeat(value, columns[1]) * columns[3].astype(np.int64))
            text = np.flatnonzero(sums)
            yield _row(origin >> 1, SUMS, shard, [text, sums[text]])


def _text_bits(unknown: float, group: int, rows: Iterator) -> Iterator[pa.RecordBatch]:
    """The bits of each text of a group."""
    rows = iter(rows)
    _, _, (keys, total, again) = next(rows)
    sums = np.zeros(len(keys), np.int64)
    for _, _, (text, part) in rows:
        sums[text] += part
    some = total > 0
    bits = sums / UNIT + total * unknown
    columns = keys.view(np.int64), bits, total.astype(np.int64), again.astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(c[some]) for c in columns], names=[c.split()[0] for c in TEXTS.split(", ")])


def _values(trusted: DataFrame, shards: int, stage: Callable) -> tuple[DataFrame, int]:
    """Values of the words and pairs of ``trusted`` texts, and how many different pairs there are."""
    place = lambda rows: rows.repartitionById(shards, F.col("shard").cast("int"))
    of_kind = lambda rows, kind: rows.where(F.col("kind") == kind)
    with passing_tables(trusted.sparkSession, "pair-counts") as passing:
        counted = trusted.mapInArrow(partial(_count_pairs, shards), PACKED)
        merged = passing(_in_shards(place(counted), partial(_merge_pairs, shards)), "pairs")
        pairs, *n = (x or 0 for x in of_kind(merged, PAIRS).agg(*[F.sum(F.col("tally")[i]) for i in range(5)]).first())
        cuts = [0.5, 1.0, 1.5]
        if all(n):
            y = n[0] / (n[0] + 2 * n[1])
            cuts = [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.1) for i in (1, 2, 3)]
        of_words = passing(_in_shards(place(of_kind(merged, WORDS)), partial(_merge_words, cuts)), "words")
        needed = of_kind(merged, PAIRS).unionByName(of_kind(of_words, CHANCES))
        of_pairs = _in_shards(place(needed), partial(_pair_values, pairs, cuts))
        return stage(of_kind(of_words, VALUES).unionByName(of_pairs), "values"), pairs


def _half_bits(texts: DataFrame, trusted: DataFrame, shards: int) -> DataFrame:
    """The bits of ``texts`` by the model of all ``trusted`` ones."""
    with passing_tables(texts.sparkSession, "word-values") as passing:
        values, pairs = _values(trusted, shards, passing)
        needed = values.unionByName(texts.mapInArrow(partial(_uses, shards), PACKED))
        sums = _in_shards(needed.repartitionById(shards, F.col("shard").cast("int")), _add_values)
        unknown = float(np.log2(2 * pairs + 1))
        return stage_table(_in_shards(sums.repartition(shards, "shard"), partial(_text_bits, unknown), TEXTS), "half-bits")


def text_bits(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """``key, bits, words, again`` of each of ``texts`` with a word, by the model of the ``trusted`` ones; both have ``key, text``.

    ``words`` counts the end of the text as one, and ``again`` the pairs that the text had before.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    half = F.col("key").bitwiseAND(1)
    first, second = (_half_bits(texts.where(half == i), trusted.where(half != i), 1 + size // (2 * SHARD)) for i in (0, 1))
    return first.unionByName(second)


def _by_language(values: dict[str, float], default: float) -> Column:
    if not values:
        return F.lit(default)
    table = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.coalesce(F.try_element_at(table, F.coalesce("lang", F.lit(""))), F.lit(default))


class QualityModel:
    """A word-pair model of trusted texts and the limits that it sets in each language.

    ``labels`` names trusted documents by ``quality = 1``; all of them are
    counted.  The limits of a language are the ``share`` quantiles of its trusted
    documents: of the perplexity, and of the share of repeated pairs.  Languages
    without any, null among them, get the limits of all trusted documents
    together.  Without trusted documents every text with a word passes.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, share: float = 0.999) -> None:
        docs = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"), _text_key(F.col("text")).alias("key"))
        named = labels.where("quality = 1").select("doc_id")
        trusted = named.distinct()
        with session_conf(docs.sparkSession, ID_FILTER | {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
            bits = text_bits(docs.select("key", "text"), docs.join(named, "doc_id", "left_semi").select("key", "text"))
            # Copies of a text share its key and their measures.
            texts = bits.groupBy("key").agg(*[F.first(c).alias(c) for c in ("bits", "words", "again")])
            rows = stage_table(docs.select("doc_id", "lang", "key").join(texts, "key", "left"), "text-bits")

        known = stage_table(rows.join(trusted, "doc_id").where("words > 0"), "trusted-bits")
        usual = self._quantiles(known, {"usual": F.col("bits") / F.col("words")}, 0.5)["usual"]
        size = F.col("words") + PRIOR
        measures = {"perplexity": F.pow(F.lit(2.0), (F.col("bits") + PRIOR * _by_language(*usual)) / size), "repeated": F.col("again") / size}
        limits = self._quantiles(known, measures, share)
        rows = rows.select("doc_id", "lang", "key", *[m.alias(name) for name, m in measures.items()])
        self.scores = rows.withColumn("highest", _by_language(*limits["perplexity"])).withColumn("most_repeated", _by_language(*limits["repeated"]))

    @staticmethod
    def _quantiles(known: DataFrame, measures: dict[str, Column], share: float) -> dict[str, tuple[dict[str, float], float]]:
        """The quantile of each measure by language, and of all languages together."""
        found = [F.percentile_approx(m, share, 100_000).alias(name) for name, m in measures.items()]
        each, together = known.where("lang is not null").groupBy("lang").agg(*found).collect(), known.agg(*found).first()
        return {name: ({r["lang"]: r[name] for r in each}, float("inf") if together[name] is None else together[name]) for name in measures}

    def _judged(self) -> DataFrame:
        good = (F.col("perplexity") <= F.col("highest")) & (F.col("repeated") <= F.col("most_repeated"))
        return self.scores.withColumn("kept", F.coalesce(good, F.lit(False)))

    def verdicts(self) -> DataFrame:
        """``doc_id, lang``, both measures with their limits, and ``kept`` for each document; texts without a word are not kept."""
        return self._judged().drop("key")

    def keep(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` that pass, with all their columns."""
        lang = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("its_lang")
        dropped = stage_table(self._judged().where("not kept").select("key", lang).distinct(), "dropped-texts")
        whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), _text_key(F.col("text")).alias("key"), lang)
        return whole.join(dropped, ["key", "its_lang"], "left_anti").select("doc.*")
