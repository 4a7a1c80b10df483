"""The licence scan against plain searches for phrases and word sets."""

from __future__ import annotations

import re

from marklake.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from marklake.llm.licenses import find_licenses


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, threshold=0.8):
    words = words_of(text)
    places, base, labels, score = [], set(), set(), 0.0
    for phrase, label in LICENSE_PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(p)] == p]
        places += at
        if at:
            base.add(label)
            score = 1.0
    for label, notice in LICENSE_TEMPLATES.items():
        t = words_of(notice)
        for start in range(0, max(len(words), 1), len(t)):
            share = len(set(t) & set(words[start : start + 2 * len(t)])) / len(set(t))
            if share >= threshold:
                labels.add(label)
                score = max(score, share)
    ends = (min(places), max(places)) if places else (None, None)
    return (len(words), len(places), *ends, sorted(base), sorted(base | labels), score)


def check(spark, docs):
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, label string")
    got = sorted(((r[0], *r[1:]) for r in find_licenses(frame).collect()), key=str)
    assert got == sorted(((i, *brute_force(t)) for i, t in docs), key=str)
    return got


def test_sample_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert any(r[2] for r in check(spark, [tuple(r) for r in rows]))


def test_notices_and_odd_rows(spark):
    filler = " ".join(f"w{i}" for i in range(333))
    docs = [(i, f"{filler} {notice.upper()} {filler}") for i, notice in enumerate(LICENSE_TEMPLATES.values())]
    docs += [(10, None), (11, ""), (12, "MIT"), (13, "mit-License. The MIT\nLICENSE"), (None, "apache license"), (13, "gpl")]
    docs += [(14, "mit"), (15, "license"), (2**60 + 1, "general public  license " * 3), (16, LICENSE_TEMPLATES["isc"][:120])]
    got = {r[0]: r for r in check(spark, docs)}
    assert ["isc" in got[4][6], "bsd" in got[3][6]] == [True, True]
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
