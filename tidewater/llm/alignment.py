"""Alignment of the tokens that two tokenizers make of the same text.

Token borders that both tokenizers share cut a text into groups; every token of the
first one in a group is linked with every token of the second one there.  A link
between two ids counts once for each document that holds it.

Most groups are one token on either side with the same bytes.  An array gives for
each id of the first vocabulary the id with the same bytes in the second, so such
links are counted in a vector as long as the vocabulary.  Only other pairs of ids
are shuffled, added up by chunk of text before.

Neither tokenizer joins what a single space parts, so a text is a row of words that
are encoded and aligned on their own, each distinct one once.  A chunk of text keeps
which words its documents use; a second step hands it the counts of its own pairs.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import session_conf, stage_table

#: Characters of text that are kept together.
CHUNK = 8_000_000
#: Words that are encoded as one text, and such texts at a time.
JOINED, ENCODED = 200, 50
#: Stands for the second id of a link between tokens of the same bytes.
SAME = -1

DOC_COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "words"]
CHUNKS = pa.schema(
    [("chunk", pa.int64()), ("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int64())]
    + [(c, pa.list_(pa.int64())) for c in DOC_COLUMNS]
    + [("groups_sha256", pa.list_(pa.string()))]
    + [(c, pa.list_(pa.int32())) for c in ("word", "times", "same_ends", "same", "pair_ends", "pair_a", "pair_b")]
)
CHUNKS_DDL = (
    "chunk bigint, a int, b int, docs bigint, "
    + ", ".join(f"{c} array<bigint>" for c in DOC_COLUMNS)
    + ", groups_sha256 array<string>, word array<int>, times array<int>, "
    + "same_ends array<int>, same array<int>, pair_ends array<int>, pair_a array<int>, pair_b array<int>"
)
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
#: A single space between two words; longer runs of white space belong to the word after or before them.
_BORDER = re.compile(r"(?<=[^ ]) (?=\S)")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligned(NamedTuple):
    """Groups and links of a list of words, for each word or one word after another."""

    good: np.ndarray  #: false where the tokens don't give back the bytes of a word, which then has none
    totals: np.ndarray  #: first tokens, second tokens, groups and links, in a row each
    texts: list[str]  #: the groups, with a semicolon after each
    same_ends: np.ndarray  #: where the word's links end in ``same``
    same: np.ndarray  #: first ids of links between tokens of the same bytes
    pair_ends: np.ndarray
    pairs: np.ndarray  #: both ids of the other links


class Aligner:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.first.encode_special_tokens = True
        letters = _byte_letters()
        vocabulary = self.first.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else b""
        model = self.second
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(model.id_to_piece(i) for i in range(model.get_piece_size()))
        ]
        # Pieces come after the single bytes and win over them.
        by_bytes = {token: i for i, token in enumerate(self.second_bytes) if not (model.is_control(i) or model.is_unknown(i))}
        self.same = np.array([by_bytes.get(token, SAME) if token else SAME for token in self.first_bytes], np.int64)
        self.first_sizes, self.second_sizes = (np.array([len(t) for t in tokens], np.int64) for tokens in (self.first_bytes, self.second_bytes))
        # Parts of the text of groups: ids of either side with the sign after them, and whole groups of two tokens with the same bytes.
        sides = (",|", len(self.first_bytes)), (",;", len(self.second_bytes))
        self.parts = [f"{i}{sign}" for signs, n in sides for sign in signs for i in range(n)] + [f"{x}|{y};" for x, y in enumerate(self.same.tolist())]
        self.part_sizes = np.array([len(p) for p in self.parts], np.int64)

    def _encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Both rows of ids of each text, which stands after a space; None where they don't give back its bytes."""
        for at in range(0, len(texts), ENCODED):
            part = texts[at : at + ENCODED]
            first = self.first.encode_batch_fast([" " + t for t in part], add_special_tokens=False)
            for text, a, b in zip(part, first, self.second.encode(part, num_threads=1)):
                a, whole = a.ids, b" " + text.encode()
                good = b"".join(map(self.first_bytes.__getitem__, a)) == whole == b"".join(map(self.second_bytes.__getitem__, b))
                yield (a, b) if good else None

    def _tokens(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both rows of ids of all words one after another, and which words have any.

        Words are encoded in rows with single spaces between them, and one by one only
        where the bytes of a row change, or where a word begins or ends with white space.
        """
        rows: list[list[str]] = []
        for spaced, own in groupby(words, lambda w: w[0].isspace() or w[-1].isspace()):
            own, step = list(own), 1 if spaced else JOINED
            rows += [own[i : i + step] for i in range(0, len(own), step)]
        first, second, good = [], [], []
        for row, found in zip(rows, self._encode([" ".join(row) for row in rows])):
            single = found is None and len(row) > 1
            for n, ids in ((1, x) for x in self._encode(row)) if single else [(len(row), found)]:
                good += [ids is not None] * n
                if ids:
                    first.append(np.array(ids[0], np.int64))
                    second.append(np.array(ids[1], np.int64))
        none = [np.zeros(0, np.int64)]
        return np.concatenate(first or none), np.concatenate(second or none), np.array(good, bool)

    def __call__(self, words: Sequence[str]) -> Aligned:
        """Align words, each of which stands after a space."""
        a, b, good = self._tokens(words)
        ends_a, ends_b = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words] * good)

        # A group ends where a token of either side does.
        other = np.searchsorted(ends_b, ends_a)
        both = ends_b[other] == ends_a
        stop_a, stop_b = np.flatnonzero(both) + 1, other[both] + 1
        n_a, n_b = np.diff(stop_a, prepend=0), np.diff(stop_b, prepend=0)
        start_a, start_b = stop_a - n_a, stop_b - n_b

        links = n_a * n_b
        group = np.repeat(np.arange(len(links)), links)
        at = np.arange(len(group)) - (np.cumsum(links) - links)[group]
        x, y = a[start_a[group] + at // n_b[group]], b[start_b[group] + at % n_b[group]]
        alike = self.same[x] == y

        before = lambda sizes: np.concatenate([[0], np.cumsum(sizes)])
        counts = [np.searchsorted(ends, word_ends, side="right") for ends in (ends_a, ends_b, ends_a[both])]
        counts.append(before(links)[counts[2]])
        same_ends = before(alike)[counts[3]]

        # Parts stand in the order of groups; of two tokens with the same bytes, the first one's part is that of the group.
        twins = (links == 1) & (self.same[a[start_a]] == b[start_b])
        part_a, part_b = a.copy(), b + 2 * len(self.first_bytes)
        part_a[stop_a - 1] += len(self.first_bytes)
        part_b[stop_b - 1] += len(self.second_bytes)
        part_a[start_a[twins]] = a[start_a[twins]] + 2 * (len(self.first_bytes) + len(self.second_bytes))
        part_b[start_b[twins]] = -1
        parts = np.empty(len(a) + len(b), np.int64)
        parts[np.arange(len(a)) + np.repeat(start_b, n_a)] = part_a
        parts[np.arange(len(b)) + np.repeat(stop_a, n_b)] = part_b
        text = "".join(map(self.parts.__getitem__, parts[parts >= 0].tolist()))
        text_ends = before(np.where(parts >= 0, self.part_sizes[parts], 0))[counts[0] + counts[1]].tolist()
        texts = [text[i:j] for i, j in zip([0, *text_ends], text_ends)]
        return Aligned(good, np.diff(counts, prepend=0), texts, same_ends, x[alike], counts[3] - same_ends, x[~alike] << 32 | y[~alike])


@functools.cache
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner for each worker process."""
    return Aligner(byte_level, pieces)


def _spread(ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the list items of each list in ``which``, and for each item the row of ``which`` that it is for."""
    starts = np.concatenate([[0], ends[:-1]])[which]
    sizes = ends[which] - starts
    rows = np.repeat(np.arange(len(which)), sizes)
    return np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[rows], rows


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _chunk(align: Aligner, chunk: int, doc_ids: list, texts: list[str | None], seen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The links of a chunk's documents, and a row with all that is needed to sum up their counts.

    ``seen`` counts the documents that hold each link between tokens of the same bytes.
    """
    index: dict[str, int] = defaultdict()
    index.default_factory = index.__len__
    rows = [[*map(index.__getitem__, _BORDER.split(text))] if text else [] for text in texts]
    found = align([*index])
    bad = set(np.flatnonzero(~found.good).tolist())
    rows = [[] if bad and not bad.isdisjoint(row) else row for row in rows]
    hashes = [hashlib.sha256("".join(map(found.texts.__getitem__, row))[:-1].encode()).hexdigest() if row else "" for row in rows]

    # The distinct words of each document, and how often it has them.
    sizes = np.array([len(row) for row in rows], np.int64)
    doc = np.repeat(np.arange(len(rows)), sizes)
    used, times = np.unique(doc << 32 | np.fromiter(chain.from_iterable(rows), np.int64, int(sizes.sum())), return_counts=True)
    doc, word = used >> 32, used & 0xFFFFFFFF
    per_doc = [np.bincount(doc, total[word] * times, len(rows)).astype(np.int64) for total in found.totals]

    same_ends, same, pair_ends, pairs = found[3:]
    at, row = _spread(same_ends, word)
    seen += np.bincount(_distinct(doc[row] << 32 | same[at]) & 0xFFFFFFFF, minlength=len(seen))
    distinct, which = np.unique(pairs, return_inverse=True)
    at, row = _spread(pair_ends, word)
    docs = np.bincount(_distinct(doc[row] << 32 | which[at]) & 0xFFFFFFFF, minlength=len(distinct))

    held = docs > 0
    yield _rows(chunk=np.full(held.sum(), chunk), a=distinct[held] >> 32, b=distinct[held] & 0xFFFFFFFF, docs=docs[held])
    columns = dict(zip(DOC_COLUMNS, [doc_ids, *per_doc, np.bincount(doc, minlength=len(rows))]))
    columns |= {"groups_sha256": hashes, "word": word, "times": times, "same_ends": same_ends, "same": same}
    columns |= {"pair_ends": pair_ends, "pair_a": pairs >> 32, "pair_b": pairs & 0xFFFFFFFF}
    whole = lambda c, x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, CHUNKS.field(c).type.value_type))
    yield _rows(chunk=[chunk], **{c: whole(c, x) for c, x in columns.items()})


def _rows(**columns) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in CHUNKS], schema=CHUNKS)


def _aligned_chunks(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Links with the number of documents that hold them, by chunk, and a row for each chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, part = aligner(byte_level, pieces), TaskContext.get().partitionId()
        seen, number, ids, texts, size = np.zeros(len(align.first_bytes), np.int64), 0, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                ids.append(doc_id)
                texts.append(text)
                size += len(text or "") + 1
                if size >= CHUNK:
                    yield from _chunk(align, part << 32 | number, ids, texts, seen)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield from _chunk(align, part << 32 | number, ids, texts, seen)
        a = np.flatnonzero(seen)
        yield _rows(a=a, b=np.full(len(a), SAME), docs=seen[a])

    return docs.mapInArrow(run, CHUNKS_DDL)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of each document (``doc_id, text``) in two vocabularies.

    ``byte_level`` is the file of a byte-level BPE tokenizer, which gets the text after
    a space, and ``pieces`` that of a SentencePiece model, which adds the space itself;
    neither may have tokens that go on after a single space.  Returns for each document
    its tokens, groups and links, how many links are the most frequent ones of their
    first id (``n_best``, ties included), the sum of the links' counts, and a hash of its
    groups.  Documents without text, and those that a tokenizer changes, have no tokens.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with session_conf(docs.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        chunks = stage_table(_aligned_chunks(docs, byte_level, pieces), "aligned-chunks")
    links = chunks.where("a is not null")
    counts = stage_table(links.groupBy("a", "b").agg(F.sum("docs").alias("n")), "link-counts")
    # Both have at most one entry for each id of the first vocabulary.
    vocabulary = len(aligner(byte_level, pieces).first_bytes)
    highest, alike = np.zeros(vocabulary, np.int64), np.zeros(vocabulary, np.int64)
    for r in counts.groupBy("a").agg(F.max("n").alias("n"), F.max(F.when(F.col("b") == SAME, F.col("n"))).alias("same")).toLocalIterator():
        highest[r["a"]], alike[r["a"]] = r["n"], r["same"] or 0

    def sums(ends: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])

    def add_up(_, chunk: pa.Table, counted: pa.Table) -> pa.Table:
        get = lambda c: chunk[c].combine_chunks().values.to_numpy(zero_copy_only=False)
        code = lambda a, b: a.astype(np.int64) << 32 | b
        known, n = code(*(counted[c].to_numpy() for c in ("a", "b"))), counted["n"].to_numpy()
        order = np.argsort(known)
        same, pair_a = get("same"), get("pair_a")
        of_pair = n[order[np.searchsorted(known, code(pair_a, get("pair_b")), sorter=order)]] if len(known) else np.zeros(0, np.int64)
        word, times, ends = get("word"), get("times"), np.cumsum(get("words"))
        total = sums(get("same_ends"), alike[same]) + sums(get("pair_ends"), of_pair)
        best = sums(get("same_ends"), alike[same] == highest[same]) + sums(get("pair_ends"), of_pair == highest[pair_a])
        columns = {c: chunk[c].combine_chunks().values for c in [*DOC_COLUMNS[:-1], "groups_sha256"]}
        columns |= {"n_best": sums(ends, best[word] * times), "count_sum": sums(ends, total[word] * times)}
        return pa.table({c.split()[0]: columns[c.split()[0]] for c in ALIGNED.split(", ")})

    own = links.where("chunk is not null").select(F.col("chunk").alias("of_chunk"), "a", "b").join(counts, ["a", "b"])
    bodies = chunks.where("doc_id is not null").drop("a", "b", "docs")
    return bodies.groupBy("chunk").cogroup(own.groupBy("of_chunk")).applyInArrow(add_up, ALIGNED)
