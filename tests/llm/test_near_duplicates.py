"""The near-duplicate join against an all-pairs comparison."""

from __future__ import annotations

import random
import re

import pytest

from marklake.llm.near_duplicates import near_duplicate_groups


def shingle_set(text, size):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_force(docs, size, percent):
    sets = {i: shingle_set(t, size) for i, t in docs}
    group = {i: i for i in sets}
    ids = sorted(sets)

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            a, b = sets[i], sets[j]
            if a and b and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)):
                both = len(a & b)
                if 100 * both >= percent * (len(a) + len(b) - both):
                    ri, rj = root(i), root(j)
                    group[max(ri, rj)] = min(ri, rj)
    return {i: (len(sets[i]), root(i)) for i in ids}


def made_up_documents():
    """Texts of invented words: copies edited at random, short texts, a shared passage."""
    draw = random.Random(7)
    word = lambda: f"w{draw.randrange(5000)}"
    docs, i = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "ONE"), (5, "one two"), (6, "two one")], 10
    passage = [word() for _ in range(40)]
    for _ in range(25):
        base = [word() for _ in range(draw.choice([6, 30, 90, 300]))]
        for _ in range(draw.choice([1, 2, 9])):
            copy = [w if draw.random() > 0.02 else word() for w in base]
            docs.append((i, " ".join(copy if draw.random() < 0.5 else copy + passage)))
            i += 3
    hot = [word() for _ in range(150)]
    for _ in range(60):
        docs.append((i, "  ".join(w if draw.random() > 0.02 else word() for w in hot)))
        i += 1
    return docs


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, size, percent):
    docs = made_up_documents()
    frame = spark.createDataFrame([(i, t, "x", i) for i, t in docs], "doc_id long, text string, n long, id long".replace("n long", "n string"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(frame, size, percent).collect()}
    assert got == brute_force(docs, size, percent)


def test_pages_of_one_template(spark):
    """Much of each page is the same; only pages with few words of their own are near duplicates."""
    draw = random.Random(8)
    template = [f"t{i}" for i in range(200)]
    pages = [(i, " ".join(template + [f"own{i}x{k}" for k in range(draw.randrange(5, 70))])) for i in range(80)]
    got = near_duplicate_groups(spark.createDataFrame(pages, "doc_id long, text string")).collect()
    want = brute_force(pages, 5, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert 20 < len({group for _, group in want.values()}) < 80


def test_sample_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, 4, 85).collect()}
    assert got == brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 4, 85)


def test_missing_and_repeated_rows(spark):
    text = "a b c d e f g h"
    rows = [(1, text), (1, text), (None, text), (7, text + " i j k l m n o p q r"), (9, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, near_duplicate_groups(frame).collect()), key=str)
    assert got == [(1, 4, 1), (1, 4, 1), (7, 14, 7), (9, 0, 9), (None, 4, None)]
    assert near_duplicate_groups(frame.limit(0)).count() == 0
