"""Vectorised hashing of words, shingles and byte strings inside a task.

Every hash is a polynomial over the bytes, taken from running sums, so a whole
block of texts is hashed by a few array operations and equal strings have equal
64-bit hashes wherever they stand.  Words are what stands between ASCII white
space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?")] = True
_PLAIN = np.zeros(256, bool)
_PLAIN[list(b"abcdefghijklmnopqrstuvwxyz0123456789")] = True
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
_PLACE = mixed(np.arange(1001, 1065, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for later blocks."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK + 1)
        factors = (np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        _powers = tuple(np.concatenate([[np.uint64(1)], np.cumprod(f[1:])]) for f in factors)
    return _powers


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which ``hash_between`` takes the hash of any substring."""
    power = _powers_to(len(data) + 1)[0]
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=out[1:])
    return out


def hash_between(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the substrings ``starts[i]:ends[i]``."""
    return mixed((running[ends] - running[starts]) * _powers_to(len(running))[1][starts])


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a text at white space, so that long ones are hashed in bounded memory."""
    start = 0
    while start < len(data):
        end = min(start + BLOCK, len(data))
        while end < len(data):
            spaces = np.flatnonzero(_SPACE[data[max(start, end - BLOCK) : end]])
            if len(spaces):
                end = max(start, end - BLOCK) + int(spaces[-1]) + 1
                break
            end = min(end + BLOCK, len(data))
        yield start, end
        start = end


def words(data: np.ndarray, marks: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word of lower-cased bytes.

    With ``marks``, one punctuation mark after a letter or digit at the end of
    a word counts as a word of its own.
    """
    found = []
    for start, stop in _pieces(data):
        piece = data[start:stop]
        space = np.ones(len(piece) + 2, bool)
        space[1:-1] = _SPACE[piece]
        edges = np.flatnonzero(space[1:] != space[:-1])
        begin, end = edges[::2], edges[1::2]
        if marks:
            last = end[end - begin > 1] - 1
            last = last[_MARK[piece[last]] & _PLAIN[piece[last - 1]]]
            begin, end = np.sort(np.concatenate([begin, last])), np.sort(np.concatenate([end, last]))
        found.append((begin + start, end + start, hash_between(running_hash(piece), begin, end)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def blocks(texts: Sequence[bytes | None], limit: int = BLOCK) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Join texts to blocks of about ``limit`` bytes, with a line break after each.

    Gives the first and last row of a block, its bytes, and where each text
    starts in it.  A longer text is a block of its own; null counts as empty.
    """
    first, size = 0, 0
    for i in range(len(texts) + 1):
        if i == len(texts) or size and size + len(texts[i] or b"") > limit:
            if i > first:
                part = [t or b"" for t in texts[first:i]]
                starts = np.cumsum([0] + [len(t) + 1 for t in part])
                yield first, i, b"\n".join(part) + b"\n", starts
            first, size = i, 0
        if i < len(texts):
            size += len(texts[i] or b"") + 1


def word_blocks(texts: Sequence[bytes | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row of each block, the hashes of its words, and each text's first word."""
    for first, last, joined, starts in blocks(texts):
        at, _, hashes = words(np.frombuffer(joined.lower(), np.uint8))
        yield first, last, hashes, np.searchsorted(at, starts)


def runs_of(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words."""
    n = len(hashes) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total += hashes[j : n + j] * _PLACE[j]
    return mixed(total)


def shingle_sets(texts: Sequence[bytes | None], width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct ``width``-word shingles of each text.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    for first, last, hashes, bounds in word_blocks(texts):
        runs = runs_of(hashes, width)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= width:
                own = np.sort(runs[a : b - width + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif b > a:
                yield mixed((hashes[a:b] * _PLACE[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
