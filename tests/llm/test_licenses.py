"""License scans compared with a plain version, and templates on texts with changed regions."""

import re

import pytest

from tests.conftest import table_dir
from tidewater.llm.license_templates import TEMPLATES
from tidewater.llm.licenses import PHRASES, Automaton, plain_words, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _plain(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in at]
    return len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at}))


# Texts made up for the test.
ODD = [None, "", "...", "MIT", "mit license", "MIT\x00License mit-license MITlicense", "cc", "by nc", "CC BY CC by", "Kİmit license É mit licenseé",
       "x " * 400_000 + "apache license", "GNU General\nPublic license mit license apache license cc by", "license apache"]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_phrases_equal_a_plain_version(spark, data):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{table_dir(data)}/documents.parquet").collect()] if data != "odd" else []
    docs += [(-i - 1, text) for i, text in enumerate(ODD)]
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id long, text string, labels string, `a.b` int")
    rows = scan_licenses(df.repartition(3)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: _plain(text) for i, text in docs}
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in rows)
    assert all((r.score > 0) == (r.labels != "") for r in rows)


def _filled(template, optional, words):
    """A text of the template, with or without what is optional."""
    while (text := re.sub(r"<<optional>>((?:(?!<<optional>>).)*?)<<end>>", r"\1" if optional else " ", template, flags=re.S)) != template:
        template = text
    return re.sub(r"<<words:\d+>>", words, template)


def test_templates_accept_their_wording_and_nothing_else(spark):
    texts = []
    for label, template in TEMPLATES:
        for optional, words in ((True, "2."), (False, "")):
            text = _filled(template, optional, words)
            own = Automaton(template)
            joined = b" " + b" ".join(plain_words(text.encode())) + b" "
            found = joined[joined.find(own.anchor) :].split()
            assert own.longest(found) == len(found), (label, text)
            assert optional or own.longest(found[:-1]) == 0
            texts.append((len(texts), f"Some words before. {text.upper()} And after.", label))
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(texts, "doc_id long, text string, label string")).collect()}
    assert all(label in found[i].labels.split(",") for i, _, label in texts)

    mit = _filled(dict(TEMPLATES[:1])["mit"], False, "the authors")
    changed = [mit, mit.replace("without restriction", "with restriction"), mit.replace("the authors", "one two three four " * 4), mit.replace("free of charge,", "")]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(changed)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in rows} == {0: "mit", 1: "", 2: "", 3: ""}
    assert {r.score for r in rows} == {0.0, 1.0}


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
