"""Mark-text queries against plain-Python versions over whole tables."""

from __future__ import annotations

import re
import unicodedata

from conftest import bag, rows
from marklake.plans import jobs


def fold(t):
    return " ".join(unicodedata.normalize("NFKC", t).casefold().split())


def edit_one(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def app_rows(spark, folder):
    return spark.read.parquet(f"{folder}/application_main.parquet").select(
        "application_number", "filing_date", "mark_verbal_element_text"
    ).collect()


def test_similar_mark_pairs_match_brute_force(spark, odd):
    entries = {(r[0], fold(r[2])) for r in app_rows(spark, odd) if r[2] is not None}
    by_length = {}
    for app, text in sorted(e for e in entries if len(e[1]) >= 5):
        by_length.setdefault(len(text), []).append((app, text))
    want = set()
    for length, group in by_length.items():
        for i, (a, ta) in enumerate(group):
            for b, tb in group[i + 1:] + by_length.get(length + 1, []):
                if a != b and edit_one(ta, tb):
                    want.add((a, b, ta, tb) if a < b else (b, a, tb, ta))
    assert set(rows(jobs.similar_mark_pairs(spark, odd))) == want


def test_mark_text_conflicts_match_brute_force(spark, odd):
    groups = {}
    for app, filed, text in app_rows(spark, odd):
        if text is None or fold(text) == "":
            continue
        g = groups.setdefault(fold(text), {})
        first = g.get(app)
        g[app] = filed if first is None else (min(first, filed) if filed else first)
    want = []
    for t, apps in groups.items():
        if len(apps) >= 2:
            dates = [d for d in apps.values() if d is not None]
            want.append((t, len(apps), min(dates) if dates else None))
    assert bag(rows(jobs.mark_text_conflicts(spark, odd))) == bag(want)


def test_mark_word_frequency_match_brute_force(spark, odd):
    per = {}
    for app, filed, text in app_rows(spark, odd):
        if text is None or filed is None:
            continue
        decade = filed.year // 10 * 10
        for w in set(re.findall(r"[^\W_]+", fold(text))):
            per.setdefault((decade, w), set()).add(app)
    by_decade = {}
    for (d, w), apps in per.items():
        by_decade.setdefault(d, []).append((w, len(apps)))
    want = []
    for d, words in by_decade.items():
        ranked = sorted(words, key=lambda x: (-x[1], x[0].encode()))[:20]
        want += [(d, w, n, i) for i, (w, n) in enumerate(ranked, start=1)]
    assert bag(rows(jobs.mark_word_frequency(spark, odd))) == bag(want)
