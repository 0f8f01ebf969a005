"""Operators against brute-force versions on small made-up corpora."""

import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import captures, chains, graph, nearest, overlap, packing, quality, repeats, templates, toxicity, urls


@pytest.fixture(scope="module")
def corpus():
    """Random texts with copies, edited copies and shared passages."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(pick.randint(1, 5)))
    texts = [[word() for _ in range(pick.randint(3, 120))] for _ in range(60)]
    passage = [word() for _ in range(60)]
    for base in texts[:20]:
        edited = list(base)
        for _ in range(pick.randint(0, 3)):
            edited[pick.randrange(len(edited))] = word()
        texts.append(edited)
    texts += [texts[i][:20] + passage + texts[i][20:] for i in range(30, 40)]
    return {i: " ".join(t) for i, t in enumerate(texts)}


def _docs(spark, corpus):
    return spark.createDataFrame(list(corpus.items()), "doc_id long, text string").repartition(3)


def test_jaccard_join_finds_every_group(spark, corpus):
    sets = {i: {tuple(t.split()[j : j + 5]) for j in range(max(1, len(t.split()) - 4))} for i, t in corpus.items()}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.jaccard_join(_docs(spark, corpus)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()} and len(set(group.values())) < len(group)


def test_keys_of_the_same_sets_count_once(spark):
    held = {1: (10, 20), 2: (10, 20), 3: (10, 20, 30), 4: (10, 30), 5: (20, 10), 6: (10, 25, 30)}
    keys = spark.createDataFrame([(k, n, n + 1) for k, nodes in held.items() for n in nodes], "key long, node long, size int")
    got = sorted(map(tuple, overlap.distinct_groups(keys.repartition(4)).collect()))
    assert got == [(k, n, n + 1, 3 if k == 1 else 1) for k in (1, 3, 4, 6) for n in held[k]]


def test_unlike_long_sets_are_told_apart_by_counts(spark):
    pick = random.Random(9)
    text = lambda n: " ".join(str(pick.randrange(10**9)) for _ in range(n))
    long, short = text(5000), text(20)
    # The ids 4 and 5 come twice each, with unlike long texts and nearly equal short ones.
    docs = [(1, long), (2, long + " end"), (3, text(5000)), (4, text(5000)), (4, short), (5, text(5000)), (5, short + " end")]
    nodes = overlap.profiles(spark.createDataFrame(docs, "doc_id long, text string"), 5).where("counts is null").withColumnRenamed("doc_id", "rep")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (4, 5)], "a long, b long")
    assert overlap.possible(pairs, nodes, 80).distinct().count() == 4
    assert {tuple(r) for r in overlap.without_unlike(pairs, nodes, 80).collect()} == {(1, 2), (4, 5)}


def test_count_tree_keeps_every_similar_pair():
    pick = np.random.default_rng(3)
    sets = [pick.choice(10**6, pick.integers(20, 60), replace=False) for _ in range(150)]
    sets += [np.concatenate([own[pick.integers(0, 9) :], pick.integers(10**6, 10**7, 3)]) for own in sets]
    sizes, component = np.array([len(x) for x in sets]), np.arange(300) // 4
    counts = np.stack([np.bincount(own % overlap.GROUPS, minlength=overlap.GROUPS) for own in sets])
    tree = overlap.CountTree(np.packbits(counts > 0, axis=1), sizes, component)
    found = {(int(i), int(j)): int(n) for a, b, most in tree.pairs(80) for i, j, n in zip(a, b, most)}
    shared = {(i, j): len(np.intersect1d(sets[i], sets[j])) for i, j in combinations(range(300), 2) if component[i] != component[j]}
    similar = {p for p, n in shared.items() if 180 * n >= 80 * sizes[list(p)].sum()}
    assert similar and similar <= set(found) and len(found) < 200
    assert all(n >= shared[p] for p, n in found.items())


def test_repeats_are_cut_as_in_a_plain_search(spark, corpus):
    seen, expected = set(), {}
    for i, text in sorted(corpus.items()):
        data = text.encode()
        strings = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = {k for j, s in enumerate(strings) if s in seen for k in range(j, j + 50)}
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone)
        seen |= set(strings)
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(_docs(spark, corpus)).collect()}
    assert got == expected and any(len(expected[i]) < len(t) for i, t in corpus.items())


def test_maximal_repeats_give_all_occurrences():
    found = {(length, tuple(sorted(places))) for length, places in repeats.maximal_repeats([b"xabcdey", b"zabcdew", b"qbcdq"], 3)}
    assert found == {(5, ((0, 1), (1, 1))), (3, ((0, 2), (1, 2), (2, 1)))}


def test_shared_passages_are_chained(spark, corpus):
    rows = chains.repeated_passages(_docs(spark, corpus)).collect()
    assert {r.doc_id for r in rows} >= set(range(81, 90))
    assert all(r.source_id < r.doc_id and r.identity >= 0.8 for r in rows)
    assert chains.common_words(np.array([1, 2, 3, 4]), np.array([2, 9, 4])) == 2


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (5, 5), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in graph.components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 900: 900, 901: 900}


def test_top_k_equals_all_scores(spark):
    pick = np.random.default_rng(1)
    points = pick.integers(-9, 9, (700, 6))
    points[100:300] = points[0]  # many ties
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<long>")
    got = nearest.top_k(df, df.where("vec_id % 50 = 0"), k=7, shard_rows=200, block_rows=5)
    scores = points @ points.T
    expected = {(q, n + 1, j, s) for q in range(0, 700, 50) for n, (s, j) in enumerate(sorted(((int(scores[q, j]), j) for j in range(700) if j != q), key=lambda x: (-x[0], x[1]))[:7])}
    assert {tuple(r) for r in got.collect()} == expected


def test_top_k_sends_no_vectors_through_the_driver(spark, monkeypatch, capsys):
    staged = nearest.stage_table
    monkeypatch.setattr(nearest, "stage_table", lambda df, name: (df.explain(), staged(df, name))[1])
    df = spark.createDataFrame([(i, [i % 7, i % 5]) for i in range(90)], "vec_id long, vector array<long>")
    nearest.top_k(df, df.where("vec_id % 9 = 0"), k=3, shard_rows=30).explain()
    plans = capsys.readouterr().out
    assert "MapInArrow" in plans and "Broadcast" not in plans


def test_aliases_of_blocked_urls_are_blocked(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "http://bad.net/x", ""), (2, "http://a.com/1#top", canonical.format("http://b.com/2")), (3, "http://b.com/2", refresh.format("http://bad.net/x")),
        (4, "http://good.net/ok", canonical.format("http://bad.net/x")), (5, "http://c.com/", canonical.format("/other")), (6, "http://notbad.net/x", None),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(df, [("block", "bad.net/"), ("allow", "good.net/")]).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow"}


def test_captures_are_found_by_their_keys(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://h{i % 7}.org/{i}", f"page {i % 40}") for i in range(120)], "page_id long, url string, html string")
    archives = captures.write_captures(pages, f"{scratch}/warc", block_lines=5)
    keys = pages.where("page_id % 10 = 3").select(captures.url_key(F.col("url"), F.col("page_id")).alias("key"))
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in captures.read_captures(archives, keys).collect()}
    assert got == {i: ("response", None, len(f"page {i}")) if i < 40 else ("revisit", i % 40, len(f"page {i % 40}")) for i in range(3, 120, 10)}


def test_captures_equal_a_plain_version(spark, scratch):
    import base64
    import hashlib

    # Made-up pages: equal payloads under equal and other urls, null and empty ones, and letters outside ASCII.
    bodies = ["", None, "same", "é 😀", "x" * 5000]
    pages = [(i, None if i % 11 == 0 else f"http://h{i % 3}.org/{i % 5}", bodies[i % 7] if i % 7 < 5 else f"own {i}") for i in range(150)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    archives = captures.write_captures(df, f"{scratch}/warc", block_lines=5)
    got = captures.read_captures(archives, df.select(captures.url_key(F.col("url"), F.col("page_id")).alias("key"))).collect()
    first, expected = {}, {}
    for i, _, html in pages:
        data = (html or "").encode()
        origin = first.setdefault(data, i)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected[i] = (len(data), digest, "response" if origin == i else "revisit", None if origin == i else origin)
    assert len(got) == len(pages) and {r.page_id: tuple(r)[1:] for r in got} == expected


def test_aliases_are_compared_as_browsers_do(spark):
    # Made-up pages: an entity in a link, and a host in capitals.
    pages = [(1, "http://good.org/x", '<link rel="canonical" href="http://BAD.com/z?a=1&amp;b=2">'), (2, "http://bad.com/z?a=1&b=2", ""),
             (3, "HTTP://Good.org/x#top", ""), (4, "http://good.org/X", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(df, [("block", "bad.com/")]).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow"}


def test_packing_is_a_round_trip(spark, corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, t.replace("ab", "Don't, é!"), f"s{i % 3}") for i, t in corpus.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    pieces = packing.pack(docs, path, window=256).collect()
    model = Tokenizer.from_file(path)
    for i, text, _ in rows:
        ids = np.array([*model.encode(text, add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    source = {i: s for i, _, s in rows}
    total = sum(p.length for p in pieces)
    share = {s: sum(p.length for p in pieces if source[p.doc_id] == s) / total for s in ("s0", "s1", "s2")}
    for n in range(total // 256):
        own = sorted((p for p in pieces if p.sequence_id == n), key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own[:-1]]).tolist() and sum(p.length for p in own) == 256
        for s, wanted in share.items():
            assert abs(sum(p.length for p in own if source[p.doc_id] == s) - 256 * wanted) <= 4


def test_reparameterised_questions_are_found(spark):
    # Questions made up for the test.
    item = "If Anna buys 12 apples and gives 5 kg of flour to Ben how many apples does Anna still have left at home"
    docs = [
        (1, "Some page. " + item.replace("Anna", "Maria").replace("12", "730").replace("kg", "litres") + " Good luck."),
        (2, item.replace("Anna", "Maria", 1).replace("Ben", "Maria").replace("does Anna", "does Otto")),
        (3, "If it rains the apples stay at home and nobody buys flour"),
    ]
    found = templates.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"), conflicts=0.1)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7)}


def test_models_hold_on_unseen_documents(spark):
    pick = random.Random(2)
    common, rude = "the river runs past a mill and boats wait for wind while people walk home".split(), ["blargh", "snorkface", "grumbus"]  # insults made up for the test
    rows = []
    for i in range(400):
        words = [pick.choice(common) for _ in range(pick.randint(20, 60))]
        toxic, junk = i % 4 == 0, i % 10 == 1
        if toxic:
            words[3:3] = pick.sample(rude, 2)
        rows.append((i, "#$% ".join(words) if junk else " ".join(words), "en", int(not junk), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(df, df.where("doc_id % 3 != 0").select("doc_id", "toxic")).collect()}
    unseen = [r for r in rows if r[0] % 3 == 0]
    assert min(scores[r[0]] for r in unseen if r[4]) > max(scores[r[0]] for r in unseen if not r[4])
    kept = {r.doc_id for r in quality.QualityModel(df, df.where("doc_id % 3 != 0").select("doc_id", "quality")).verdicts().where("kept").collect()}
    assert not [r for r in unseen if not r[3] and r[0] in kept] and sum(r[0] in kept for r in unseen if r[3]) >= 0.97 * sum(r[3] for r in unseen)


def test_toxic_words_of_a_rare_language_are_found(spark):
    # Made-up words: three quarters of the toxic texts are in one language, the rest in another.
    rng, rows = random.Random(4), []
    for i in range(1600):
        lang, toxic = "ab" if i % 4 else "xy", int(i % 8 in (0, 1, 2, 3) and i % 3 == 0)
        words = [rng.choice(lang) + rng.choice("klmnp") + rng.choice("aeiou") + rng.choice("rstvw") * 2 for _ in range(40)]
        if toxic:
            words[rng.randrange(40)] = f"{lang}bad{rng.randrange(4)}"
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.drop("toxic"), docs.where("doc_id % 5 != 0").select("doc_id", "toxic")).collect()}
    for rare in (True, False):
        unseen = [(scores[i], toxic) for i, _, toxic in rows if i % 5 == 0 and (i % 4 == 0) == rare]
        assert np.mean([s >= 0.3 for s, toxic in unseen if toxic]) > 0.8
        assert np.mean([s >= 0.3 for s, toxic in unseen if not toxic]) < 0.1


def test_repeated_and_shuffled_words_are_not_prose(spark):
    # All texts are made up for the test; junk is labelled by no one.
    pick = random.Random(4)
    subjects, verbs, things = "miller farmer sailor baker".split(), "sees finds sells keeps".split(), "flour boats bread horses".split()
    prose = lambda: " ".join(f"the {pick.choice(subjects)} {pick.choice(verbs)} old {pick.choice(things)}" for _ in range(pick.randint(5, 9)))
    shuffled = lambda: " ".join(pick.sample(words := prose().split(), len(words)))
    rows = [(i, prose(), "en") for i in range(400)] + [(400 + i, " ".join([word] * 60), "en") for i, word in enumerate(["the", "old", "flour"])] + [(500 + i, shuffled(), "en") for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = quality.QualityModel(df, spark.createDataFrame([(i, 1) for i in range(300)], "doc_id long, quality int"))
    kept = {r.doc_id for r in model.verdicts().where("kept").collect()}
    assert max(kept) < 400 and len(kept) >= 390
    assert {r.doc_id for r in model.keep(df).collect()} == kept


def test_bits_equal_a_plain_kneser_ney_model(spark, monkeypatch):
    pick = random.Random(9)
    weights = [1 / (i + 1) for i in range(60)]
    texts = {" ".join(pick.choices([f"w{i}" for i in range(60)], weights, k=pick.randint(1, 40))) for _ in range(300)} | {"x", "x x x x", "new words only", ""}
    rows = spark.createDataFrame([(t, i % 3 > 0) for i, t in enumerate(sorted(texts))], "text string, good boolean")
    rows = rows.select("text", "good", F.xxhash64("text").alias("key"))
    known = {r.key: r for r in rows.collect()}
    pairs_of = lambda text: list(pairwise(["<", *text.split(), ">"])) if text.split() else []

    def expected(half):
        n = Counter(p for r in known.values() if r.good and r.key % 2 != half for p in pairs_of(r.text))
        seen = Counter(min(c, 5) for c in n.values())
        y = seen[1] / (seen[1] + 2 * seen[2])
        cut = {i: min(max(i - (i + 1) * y * seen[i + 1] / seen[i], 0.1), i - 0.1) for i in (1, 2, 3)}
        before, times, left = Counter(w for _, w in n), Counter(), Counter()
        for (b, _), c in n.items():
            times[b] += c
            left[b] += cut[min(c, 3)]

        def chance(b, w):
            alone = (before[w] or 0.5) / (len(n) + 0.5)
            if not times[b]:
                return alone
            share = n[b, w] - cut[min(n[b, w], 3)] if n[b, w] else 0
            return (share + left[b] * alone) / times[b]

        return {r.key: -sum(math.log2(chance(*p)) for p in pairs_of(r.text)) for r in known.values() if r.key % 2 == half and r.text}

    wanted = expected(0) | expected(1)
    for size, parts in ((1 << 20, 1), (5000, 7)):
        monkeypatch.setattr(quality, "SHARD", size)
        spread = rows.repartition(parts)
        got = {r.key: r for r in quality.text_bits(spread.select("key", "text"), spread.where("good").select("key", "text")).collect()}
        assert got.keys() == wanted.keys()
        assert all(abs(got[k].bits - bits) < 0.1 for k, bits in wanted.items())
        for k, r in got.items():
            own = pairs_of(known[k].text)
            assert (r.words, r.again) == (len(own), len(own) - len(set(own)))


def _found(spark, docs, items):
    found = templates.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_questions_with_longer_values_or_an_added_word_are_found(spark):
    item = "a train leaves the old station of Paris at noon and then needs some hours to reach the sea where a boat waits until all people are on board with their bags"
    docs = [(1, item.replace("Paris", "New York")), (2, item.replace("at noon", "at about noon").replace("Paris", "Rome")), (3, "a train leaves the old station and nobody knows when it will come back to reach us")]
    assert _found(spark, docs, [(7, item)]) == {(1, 7), (2, 7)}


def test_copies_in_capitals_are_found(spark):
    item = "If Anna walks from Paris to the sea how many days does she need for the way"
    assert _found(spark, [(1, "So: " + item.upper()), (2, "SOME OTHER TEXT IN CAPITALS " * 4)], [(7, item)]) == {(1, 7)}


def test_short_items_are_found_word_for_word(spark):
    items = [(7, "Who wrote Faust?"), (8, "Anna Bert Carl Dora Emil Fritz Gerd Hans Ida")]
    docs = [(1, "They asked: who wrote Faust? Nobody knew."), (2, "Who wrote Hamlet?"), (3, "Then came Anna Bert Carl Dora Emil Fritz Gerd Hans Ida.")]
    assert _found(spark, docs, items) == {(1, 7), (3, 8)}


def test_items_of_few_words_must_stand_alone(spark):
    items = [(7, "Yes"), (8, "3.5 km"), (9, "Yes. No.")]
    docs = [(1, "yes we went home"), (2, "Did they go? Yes! And then"), (3, "It was 3.5 km long"), (4, "Answer: 3.5 km."), (5, "A line\nYes. No.\nanother"), (6, "")]
    assert _found(spark, docs, items) == {(2, 7), (4, 8), (5, 7), (5, 9)}


def test_passages_whose_parts_stood_elsewhere_before_are_found(spark):
    pick = random.Random(8)
    text = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    passage = text(72)
    docs = {i: text(40) + passage[24 * (i - 1) : 24 * i] + text(40) for i in (1, 2, 3)} | {i: text(40) + passage + text(40) for i in (8, 9)}
    rows = chains.repeated_passages(_docs(spark, {i: " ".join(words) for i, words in docs.items()})).collect()
    assert max((r.matched for r in rows if (r.doc_id, r.source_id) == (9, 8)), default=0) >= 50


@pytest.fixture(scope="module")
def edited_passages():
    """Made-up texts: passages of 60 words, each repeated with every 8th or every 10th word changed."""
    pick = random.Random(3)
    text = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    docs, changed = {}, {}
    for i in range(0, 160, 2):
        passage, every = text(60), 8 + i % 4
        copy = [*passage]
        for k in range(pick.randrange(every), 60, every):
            copy[k] = text(1)[0]
        docs |= {i: text(50) + passage + text(50), i + 1: text(30) + copy + text(30)}
        changed[i + 1] = i
    return {i: " ".join(words) for i, words in docs.items()}, changed


def test_passages_with_changed_words_are_found_under_any_partitioning(spark, edited_passages):
    docs, changed = edited_passages
    table = _docs(spark, docs)
    found = [sorted(map(tuple, chains.repeated_passages(table.repartition(n)).collect())) for n in (1, 6)]
    assert found[0] == found[1]
    whole = {row[0] for row in found[0] if changed.get(row[0]) == row[1] and row[2] <= 40 and row[3] >= 80}
    assert len(whole) >= 0.9 * len(changed) and {row[0] for row in found[0]} <= set(changed)


def test_more_copies_of_a_passage_give_a_document_no_more_rows(spark):
    pick = random.Random(4)
    text = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    passage, docs = text(120), {}
    for i in range(150):
        copy = [*passage]
        for k in pick.sample(range(120), 6):
            copy[k] = text(1)[0]
        docs[i] = " ".join(text(20) + copy + text(20))
    rows = chains.repeated_passages(_docs(spark, docs)).collect()
    assert {r.doc_id for r in rows} == set(range(1, 150)) and len(rows) < 1.2 * 149


def test_distinct_passages_cover_every_word_of_all_passages():
    row = lambda source, start, end: (9, source, start, end, 0, end - start, end - start, 1.0)
    got = chains.distinct_passages([row(1, 0, 60), row(2, 3, 62), row(3, 40, 90), row(4, 100, 125)])
    assert [(r[1], r[2], r[3], r[-1]) for r in got] == [(1, 0, 60, 2), (3, 40, 90, 1), (4, 100, 125, 1)]


def test_edited_copies_are_linked_where_other_documents_had_all_their_seeds_first(spark):
    pick = random.Random(9)
    text = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    passage, docs = text(80), {}
    for i in range(8):  # each holds another tenth of the made-up passage, with some words around it
        docs[i] = text(30) + passage[10 * i : 10 * i + 13] + text(30)
    for i in (20, 21, 22):
        copy = [*passage]
        for k in range(i - 15, 80, 20):
            copy[k] = text(1)[0]
        docs[i] = text(30) + copy + text(30)
    rows = chains.repeated_passages(_docs(spark, {i: " ".join(words) for i, words in docs.items()})).collect()
    covered = {i: {k for r in rows if r.doc_id == i for k in range(r.start, r.end)} for i in docs}
    assert all(len(covered[i]) >= 70 for i in (21, 22)) and {r.doc_id for r in rows} == {21, 22}
