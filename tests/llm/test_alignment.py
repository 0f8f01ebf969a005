"""Token alignment compared with a plain version over whole texts."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.conftest import table_dir
from tidewater.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Texts made up for the test: spaces of all kinds, marks of special tokens, letters that stand for bytes or spaces.
ODD = [
    None, "", " ", "a", "  two  spaces ", "line\nbreak \n next\r\n\tx", "<|endoftext|> and <s> </s>", "under▁score", " hard  space 　x",
    "emoji 😀😀 é", "word " * 3000, "x" * 5000, "Ġ Ċ", "a\x1cb \x1c c", "don't we'll 12345 3.14", "汉字 汉字汉字", "word word", "word word", "﻿ bom", "<0x41> A",
]


def _plain(docs):
    """The same columns, from one encoding of each whole text and every pair of its groups."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = alignment._byte_letters()
    rows, holders = {}, Counter()
    for doc_id, text in docs:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        size_a = [bytes(letters[c] for c in t) if all(c in letters for c in t) else b"" for t in a.tokens] if a else []
        size_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(size_a) != b"".join(size_b) or b"".join(size_a) != (" " + text).encode():
            rows[doc_id] = [0, 0, []]
            continue
        ends_a, ends_b, total = {}, {}, 0
        for i, t in enumerate(size_a):
            ends_a[total := total + len(t)] = i + 1
        total = 0
        for j, t in enumerate(size_b):
            ends_b[total := total + len(t)] = j + 1
        cuts = [(0, 0)] + [(ends_a[e], ends_b[e]) for e in sorted(ends_a.keys() & ends_b.keys())]
        groups = [(a.ids[i:k], b[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:])]
        rows[doc_id] = [len(a.ids), len(b), groups]
        holders.update({(x, y) for g, h in groups for x in g for y in h})
    highest = defaultdict(int)
    for (x, _), n in holders.items():
        highest[x] = max(highest[x], n)
    out = {}
    for doc_id, (n_a, n_b, groups) in rows.items():
        links = [(x, y) for g, h in groups for x in g for y in h]
        text = ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups)
        best = sum(holders[link] == highest[link[0]] for link in links)
        out[doc_id] = (n_a, n_b, len(groups), len(links), best, sum(holders[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if groups else "")
    return out


@pytest.mark.parametrize("chunk", [3000, alignment.CHUNK], ids=["many chunks", "one chunk"])
def test_alignment_equals_a_plain_version(spark, monkeypatch, chunk):
    texts = [r.text for r in spark.read.parquet(f"{table_dir('sf0.001')}/documents.parquet").where("length(text) < 3000").limit(150).collect()]
    docs = list(enumerate(ODD + texts))
    df = spark.createDataFrame([(i, text, "x", 1, 2.0) for i, text in docs], "doc_id long, text string, chunk string, a int, `n.best` double")
    monkeypatch.setattr(alignment, "CHUNK", chunk)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(df.repartition(3), *FILES).collect()}
    assert got == _plain(docs)


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(df, *FILES).collect() == []
    only_empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, alignment.align_tokens(only_empty, *FILES).collect())) == [(1, *[0] * 6, ""), (2, *[0] * 6, "")]


def test_words_are_encoded_in_rows():
    align, encoded = alignment.Aligner(*FILES), []

    class Pieces:
        def encode(self, texts, **options):
            encoded.extend(texts)
            return pieces.encode(texts, **options)

    pieces, align.second = align.second, Pieces()
    plain = [f"word{i}" for i in range(1000)]
    # The full-width letter and the spaces at the ends are made up to break a row.
    words = [*plain[:500], "Ａ", "a ", *plain[500:]]
    got = align(words)
    assert len(encoded) < 300
    alone = [align([w]) for w in words]
    assert got.texts == [x.texts[0] for x in alone] and got.good.tolist() == [bool(x.good[0]) for x in alone]
    assert got.totals.tolist() == [[int(x.totals[i][0]) for x in alone] for i in range(4)]
    assert got.pairs.tolist() == [p for x in alone for p in x.pairs.tolist()]
