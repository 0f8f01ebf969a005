"""Mixture-controlled packing of documents into training sequences.

Each source is a queue of tokens.  Deficit round-robin serves all queues once a
round: a source's allowance grows by its share of one sequence, it sends the
whole tokens it has saved up, and the rest is carried to the next round.  After
``r`` rounds source ``s`` has therefore sent ``min(its tokens, floor(r * share))``
tokens, so a task can tell where any token goes from the tokens ahead of it in
its queue; no task has to walk through the rounds before its own, and what one
partition leaves over is exactly what the next one starts with.

Documents are tokenised once into a staged table.  The queue totals of each
partition are the only thing that partitions exchange; texts and tokens are
never shuffled, so a source that holds most of the corpus costs nothing extra.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.text import blocks, words
from tidewater.session import session_conf, stage_table

TOKENS = "doc_id bigint, part int, source string, ahead bigint, doc_tokens bigint, ids binary"
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
CACHED_WORDS = 3_000_000


class WordTokenizer:
    """Token ids of whole texts, with every distinct word tokenised once.

    For tokenizers that drop white space and never join what it separates.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        vocabulary = self.model.get_vocab()
        self.kind = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known, self.at = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64)
        self.ids, self.size = [], 0

    def _encode(self, found: list[str]) -> list[np.ndarray]:
        """Ids of each word; those of letters only are encoded as one text and parted at their ends."""
        plain = [i for i, word in enumerate(found) if word.isalpha()]
        out: list = [None] * len(found)
        ids = np.array(self.model.encode_batch_fast([" ".join(found[i] for i in plain)], add_special_tokens=False)[0].ids, self.kind)
        cuts = np.flatnonzero(self.ends[ids]) + 1
        if len(cuts) == len(plain):
            for i, a, b in zip(plain, np.concatenate([[0], cuts[:-1]]), cuts):
                out[i] = ids[a:b]
        rest = [i for i, x in enumerate(out) if x is None]
        for i, x in zip(rest, self.model.encode_batch_fast([found[i] for i in rest], add_special_tokens=False)):
            out[i] = np.array(x.ids, self.kind)
        return out

    def __call__(self, texts: Sequence[bytes | None]) -> Iterator[np.ndarray]:
        for _, _, joined, starts in blocks(texts, 4 << 20):
            joined = joined.lower()
            at, end, hashes = words(np.frombuffer(joined, np.uint8), marks=True)
            distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.known) > CACHED_WORDS:
                self.forget()
            place = np.searchsorted(self.known, distinct)
            new = np.flatnonzero(np.append(self.known, ~distinct[-1:])[place] != distinct)
            if len(new):
                encoded = self._encode([joined[at[i] : end[i]].decode() for i in first[new]])
                sizes = np.array([len(x) for x in encoded])
                spans = np.stack([self.size + np.cumsum(sizes) - sizes, sizes], 1)
                self.ids, self.size = [np.concatenate([*self.ids, *encoded])], self.size + int(sizes.sum())
                self.known, self.at = np.insert(self.known, place[new], distinct[new]), np.insert(self.at, place[new], spans, axis=0)
            spans = self.at[np.searchsorted(self.known, distinct)][which] if len(which) else self.at[:0]
            after = np.concatenate([[0], np.cumsum(spans[:, 1])])
            ids = self.ids[0][np.repeat(spans[:, 0] - after[:-1], spans[:, 1]) + np.arange(after[-1])] if len(spans) else np.zeros(0, self.kind)
            bounds = after[np.searchsorted(at, starts)]
            for a, b in zip(bounds[:-1], bounds[1:]):
                yield ids[a:b]


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, so that its words serve later tasks too."""
    return WordTokenizer(path)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Staged token ids of every document, with its queue and the tokens ahead of it in its partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, queued = word_tokenizer(tokenizer), TaskContext.get().partitionId(), {}
        end = np.array([end_id], encode.kind)
        for batch in batches:
            sources, ahead, sizes, ids = batch["source"].to_pylist(), [], [], []
            for source, own in zip(sources, encode(batch["text"].to_pylist())):
                ahead.append(queued.get(source, 0))
                sizes.append(len(own) + 1)
                ids.append(np.concatenate([own, end]).tobytes())
                queued[source] = ahead[-1] + sizes[-1]
            columns = {
                "doc_id": batch["doc_id"],
                "part": pa.array([part] * len(ids), pa.int32()),
                "source": batch["source"],
                "ahead": pa.array(ahead, pa.int64()),
                "doc_tokens": pa.array(sizes, pa.int64()),
                "ids": pa.array(ids, pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("binary").alias("text"))
    with session_conf(docs.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000", "spark.sql.parquet.compression.codec": "zstd"}):
        return stage_table(rows.mapInArrow(run, TOKENS), "tokens")


class Rounds:
    """Where deficit round-robin puts the tokens of each queue."""

    def __init__(self, totals: Sequence[int], weights: Sequence[int], window: int) -> None:
        self.totals, self.window, self.all = totals, window, sum(totals)
        self.quanta, self.unit = [w * window for w in weights], sum(weights)
        rest, self.cuts = self.all % window, [self.all - self.all % window]
        while rest:  # the last tokens form sequences of a power of two, which need no padding
            self.cuts.append(self.cuts[-1] + (1 << rest.bit_length() - 1))
            rest = self.all - self.cuts[-1]
        self.sent = functools.lru_cache(1 << 16)(lambda r: [min(t, r * q // self.unit) for t, q in zip(totals, self.quanta)])

        @functools.lru_cache(1 << 16)
        def begins(r: int) -> list[int]:
            before, after = self.sent(r), self.sent(r + 1)
            out = [sum(before)]
            for a, b in zip(before, after):
                out.append(out[-1] + b - a)
            return out

        self.begins = begins

    def pieces(self, queue: int, first: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """Start, length, sequence and offset of each piece of a document whose first token is ``first`` in its queue."""
        at, end = first, first + length
        while at < end:
            r = ((at + 1) * self.unit - 1) // self.quanta[queue]
            stop = min(end, self.sent(r + 1)[queue])
            place = self.begins(r)[queue] + at - self.sent(r)[queue]
            while at < stop:
                if place < self.cuts[0]:
                    sequence, offset = divmod(place, self.window)
                    room = self.window - offset
                else:
                    k = next(i for i, cut in enumerate(self.cuts) if place < cut)
                    sequence, offset, room = self.cuts[0] // self.window + k - 1, place - self.cuts[k - 1], self.cuts[k] - place
                size = min(stop - at, room)
                yield at - first, size, sequence, offset
                at, place = at + size, place + size


def pack(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2, mixture: Mapping[str, int] | None = None) -> DataFrame:
    """Pack every document into sequences of ``window`` tokens with the wanted mixture of sources.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    ``mixture`` gives whole-number weights of sources (1 where it names none);
    by default every sequence has the proportions of the corpus.  A source that
    runs out leaves its share to the others.  Each document is its token ids and
    ``end_id``.  Null and empty texts are documents of that one token, a null
    source is a queue of its own, and repeated rows are packed as often as they
    occur.  All sequences are full; the last tokens, too few for another, form
    sequences whose lengths are powers of two.

    One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``, where ``start`` counts tokens in the document and
    ``offset`` in the sequence.  The number of sources should be small: their
    totals are read by every task.
    """
    tokens = tokenize(docs, tokenizer, end_id)
    by_part = tokens.groupBy("part", "source").agg(F.sum("doc_tokens").alias("sent"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    queues = stage_table(by_part.withColumn("base", F.coalesce(F.sum("sent").over(earlier), F.lit(0))), "queues")
    totals = {r["source"]: r["n"] for r in queues.groupBy("source").agg(F.sum("sent").alias("n")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s))
    weights = [totals[s] if mixture is None else max(1, mixture.get(s, 1)) for s in names]
    number = {s: i for i, s in enumerate(names)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rounds = Rounds([totals[s] for s in names], weights, window)
        for batch in batches:
            out = []
            for doc, source, ahead, base, size, ids in zip(*(batch[c].to_pylist() for c in ("doc_id", "source", "ahead", "base", "doc_tokens", "ids"))):
                ids = memoryview(np.frombuffer(ids, f"<u{len(ids) // size}").astype("<u4").tobytes())
                for start, length, sequence, offset in rounds.pieces(number[source], base + ahead, size):
                    out.append((doc, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), size, sequence, offset))
            columns = zip(*out) if out else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[x.split()[0] for x in PIECES.split(", ")])

    queues = queues.select("part", F.col("source").alias("queue"), "base")
    placed = tokens.join(queues, (tokens["part"] == queues["part"]) & tokens["source"].eqNullSafe(queues["queue"])).drop(queues["part"])
    return placed.select("doc_id", "source", "ahead", "base", "doc_tokens", "ids").mapInArrow(run, PIECES)
