"""Licenses that texts name or quote.

Templates hold the wording of a license with optional and replaceable regions.  Each
is compiled into an automaton over words, which accepts a stretch of text only where
all mandatory words stand in their order.  It is started where the template's first
mandatory words stand together, so most texts never reach it.  Plain phrases are found
in the same way.

Words are runs of letters and digits, A-Z lower-cased; every character outside ASCII
counts as a letter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.license_templates import TEMPLATES
from tidewater.llm.text import blocks

#: Phrases that name a license, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
NOTICES = "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
_LETTER = np.zeros(256, bool)
_LETTER[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
_MARKUP = re.compile(r"<<(optional|end|words:\d+)>>")
#: Stands for any word.
ANY = None


def plain_words(text: bytes) -> list[bytes]:
    """The words of a short text."""
    data = np.frombuffer(text.lower(), np.uint8)
    return np.where(_LETTER[data], data, 32).astype(np.uint8).tobytes().split()


class Automaton:
    """A template as states with steps: ``steps[state]`` lists the word to take, or any, and the state after it.

    ``jumps`` lead on without a word, past what may be left out.  The last state accepts.
    """

    def __init__(self, template: str) -> None:
        self.steps: list[list[tuple[bytes | None, int]]] = [[]]
        self.jumps: list[list[int]] = [[]]
        open_regions, lead, leading = [], [], True
        for i, part in enumerate(_MARKUP.split(template)):
            if i % 2 == 0:
                found = plain_words(part.encode())
                for word in found:
                    self._step(word)
                # The first mandatory words that stand together are what is searched for.
                if leading and not open_regions and found:
                    self.start, lead, leading = len(self.steps) - 1 - len(found), found, False
            elif part == "optional":
                open_regions.append(len(self.steps) - 1)
            elif part == "end":
                self.jumps[open_regions.pop()].append(len(self.steps) - 1)
            else:
                first = len(self.steps) - 1
                for _ in range(int(part.split(":")[1])):
                    self._step(ANY)
                for state in range(first, len(self.steps) - 1):
                    self.jumps[state].append(len(self.steps) - 1)
        if open_regions or not lead:
            raise ValueError("a template needs mandatory words, and an end for each optional region")
        self.anchor = b" " + b" ".join(lead) + b" "

    def _step(self, word: bytes | None) -> None:
        self.steps[-1].append((word, len(self.steps)))
        self.steps.append([])
        self.jumps.append([])

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.jumps[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def longest(self, words: Sequence[bytes]) -> int:
        """Number of words, from the first mandatory one on, in the longest stretch that is accepted; 0 if none is."""
        states, accepted = self._reach({self.start}), 0
        for i, word in enumerate(words):
            states = self._reach({after for s in states for wanted, after in self.steps[s] if wanted is ANY or wanted == word})
            if not states:
                break
            if len(self.steps) - 1 in states:
                accepted = i + 1
        return accepted


def _places(text: bytes, phrase: bytes) -> Iterator[int]:
    at = text.find(phrase)
    while at >= 0:
        yield at
        at = text.find(phrase, at + 1)


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licenses in each document (``doc_id, text``).

    ``n_words`` counts its words and ``n_base`` the places where the words of a phrase
    stand consecutively; ``first_word`` and ``last_word`` are the first and last of
    these places, in words from 0.  ``base_labels`` names the phrases' licenses, and
    ``labels`` those of accepted templates too.  ``score`` is the share of the text's
    words that belong to either, so it is 1 for a bare license text and 0 without any.
    A null text is empty.
    """
    automata = [(label, Automaton(template)) for label, template in templates]
    wanted = [(b" " + b" ".join(words := plain_words(p.encode())) + b" ", len(words), label) for p, label in phrases.items()]

    def found_in(joined: bytes, starts: np.ndarray) -> list[tuple]:
        data = np.frombuffer(joined.lower(), np.uint8)
        letter = _LETTER[data]
        # Words with one space between them, in the same order; each text ends with a line break.
        kept = letter.copy()
        kept[1:] |= letter[:-1]
        places = np.flatnonzero(kept)
        text = np.where(letter, data, 32).astype(np.uint8)[places].tobytes()
        after = np.flatnonzero(~letter[places])  # the space after each word
        begins = np.concatenate([[0], after[:-1] + 1]) if len(after) else after
        doc = np.searchsorted(starts, places[begins], side="right") - 1
        n_docs = len(starts) - 1
        first_word = np.searchsorted(doc, np.arange(n_docs + 1))
        text = b" " + text  # so that the first word can be found like any other

        base = [[] for _ in range(n_docs)]
        labels, spans = [set() for _ in range(n_docs)], [[] for _ in range(n_docs)]
        for phrase, size, label in wanted:
            for at in _places(text, phrase):
                word = int(np.searchsorted(begins, at))
                if doc[word] == doc[word + size - 1]:
                    own = doc[word]
                    base[own].append((word - first_word[own], label))
                    spans[own].append((word, word + size))
        for label, automaton in automata:
            for at in _places(text, automaton.anchor):
                word = int(np.searchsorted(begins, at))
                own = doc[word]
                last = min(first_word[own + 1], word + len(automaton.steps))
                size = automaton.longest(text[at + 1 : after[last - 1] + 1].split(b" "))
                if size:
                    labels[own].add(label)
                    spans[own].append((word, word + size))

        rows = []
        for i in range(n_docs):
            words, covered, end = int(first_word[i + 1] - first_word[i]), 0, 0
            for a, b in sorted(spans[i]):
                covered, end = covered + max(0, b - max(a, end)), max(end, b)
            at, named = [int(a) for a, _ in base[i]], {label for _, label in base[i]}
            both = ",".join(sorted(named)), ",".join(sorted(named | labels[i]))
            rows.append((words, len(at), min(at, default=None), max(at, default=None), *both, covered / words if words else 0.0))
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in NOTICES.split(", ")]
        types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            rows = [row for _, _, joined, starts in blocks(batch["text"].to_pylist()) for row in found_in(joined, starts)]
            columns = [batch["doc_id"], *(pa.array(x, t) for x, t in zip(zip(*rows), types[1:]))] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(run, NOTICES)
