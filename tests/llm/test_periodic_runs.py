"""Runs against a check of every stretch, on made-up texts."""

from __future__ import annotations

import random
import re
import time

import numpy as np

from marklake.llm.periodic_runs import common_length, find_runs, periodic_runs, recompress
from marklake.llm.words import mix


def runs_of(words):
    """Every maximal stretch by its smallest period, by comparing all words p apart."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            end = i
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            length = end - i + p
            if end > i and length >= max(6, 4 * p):
                found.setdefault((i, length), p)
            i = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng):
    words = [rng.choice("abAB") for _ in range(rng.randint(0, 30))]
    for _ in range(rng.randint(0, 4)):
        unit = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
        words += unit * rng.randint(1, 9) + unit[: rng.randint(0, len(unit))] + [rng.choice("abx")] * rng.randint(0, 7)
    return words


def test_against_every_stretch(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "É " * 8, "a  b\ta b\x0ba b a b", "x x " * 6, "A a " * 9]
    texts += [rng.choice([" ", "\n", "  "]).join(made_up(rng)) for _ in range(600)]
    rows = [(i % 50 or None, t, "other") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = sorted(((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(frame).collect()), key=str)
    want = []
    for i, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        want.append((str(i), len(words), runs_of(words), collapsed(words, runs_of(words))))
    assert got == sorted(want, key=str)
    assert periodic_runs(frame.limit(0)).count() == 0


def test_common_length():
    rng = np.random.default_rng(1)
    for letters, size in ((1, 300), (2, 2000), (30, 3000)):
        words = mix(np.append(np.tile(rng.integers(0, letters, size // 3), 3), 99).astype(np.uint64))
        places = rng.integers(0, len(words) - 1, (2, 500))
        a, b = places[:, places[0] != places[1]]
        want = [next(n for n in range(len(words)) if words[i + n] != words[j + n]) for i, j in zip(a, b)]
        assert common_length(recompress(words), a, b).tolist() == want


def test_long_texts():
    """A million words that repeat, in few steps."""
    unit = mix(np.arange(250_001, dtype=np.uint64))
    for words, want in ((np.tile(unit, 4), (0, 1_000_004, 250_001)), (np.full(1_000_000, unit[0]), (0, 1_000_000, 1))):
        began = time.monotonic()
        assert find_runs(words, np.zeros(len(words), np.int64)).tolist() == [list(want)]
        assert time.monotonic() - began < 60
