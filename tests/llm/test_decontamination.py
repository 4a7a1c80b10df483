"""Benchmark decontamination against a plain search for every window."""

from __future__ import annotations

import re

from marklake.llm.decontamination import find_contamination


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size=13):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i : i + n])) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[w]
        ids = sorted(str(i) for i in found if i is not None)
        out.append((doc, len(words), len(hit), ids, len(hit) > 0 and 20 * len(hit) >= len(words)))
    return sorted(out, key=str)


def result(docs, items):
    return sorted(map(tuple, find_contamination(docs, items).collect()), key=str)


def test_sample_documents(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    want = brute_force(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert any(row[4] for row in want)
    assert result(docs, items) == want


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(40))
    items = [(1, long), (2, "Lone"), (2, "Lone"), (3, None), (4, " .. "), (None, "no name"), (5, "ÉTÉ chaud"), (6, long + " w1")]
    docs = [
        (1, "x " + long.upper() + " y"), (2, None), (3, ""), (4, "lone, LONE"), (5, "No-Name."), (6, "été chaud ÉTÉ Chaud"),
        (7, "a " * 500 + long), (8, " ".join(f"w{i}" for i in range(12))), (9, "!!"), (9, "lone"), (None, "lone"), (None, None),
    ]
    d = spark.createDataFrame([(*r, "w", 1) for r in docs], "doc_id long, text string, window string, row int")
    i = spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, n int")
    assert result(d, i) == brute_force(docs, items)
    assert {r[2] for r in result(d, i.limit(0))} == {0}
    assert result(d.limit(0), i) == []
