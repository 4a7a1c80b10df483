"""Brute-force checks of queries not covered by expected-result SQL."""

from __future__ import annotations

import os
import tempfile
import unicodedata

from conftest import rows
from test_names import brute_rule

from marklake.functions.names import NAME_RULES
from marklake.plans import jobs
from marklake.schemas import DATASETS


def canon(raw):
    rule = brute_rule(raw)
    return raw if rule is None else NAME_RULES[rule - 1].canonical


def fold(t):
    return " ".join(unicodedata.normalize("NFKC", t).casefold().split())


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def test_owner_portfolio_by_class(spark, odd):
    active = {}
    for a in table(spark, odd, "application_main"):
        if a["wipo_status_code"] == 7 and a["cipo_status_code"] == 12:
            active[a["application_number"]] = active.get(a["application_number"], 0) + 1
    nice = {r[0]: r[1] for r in table(spark, odd, "nice_classification_codes")}
    classes = {}
    for c in table(spark, odd, "cipo_classification"):
        if c["nice_classification_code"] in nice:
            classes.setdefault(c["application_number"], []).append(nice[c["nice_classification_code"]])
    want = {}
    for p in table(spark, odd, "interested_party"):
        app = p["application_number"]
        if p["party_type_code"] == 2 and app in active:
            for desc in classes.get(app, []):
                key = (canon(p["party_name"]), desc)
                want[key] = want.get(key, 0) + active[app]
    got = {(r[0], r[1]): r[2] for r in rows(jobs.owner_portfolio_by_class(spark, odd))}
    assert got == want


def test_plaintiff_defendant_pairs(spark, odd):
    want = {}
    for o in table(spark, odd, "opposition_case"):
        p, d = canon(o["contact_name_of_plaintiff"]), canon(o["contact_name_of_defendant"])
        if p is not None and d is not None:
            want[(p, d)] = want.get((p, d), 0) + 1
    got = {(r[0], r[1]): r[2] for r in rows(jobs.plaintiff_defendant_pairs(spark, odd))}
    assert got == want


def test_column_null_profile(spark, odd):
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows(jobs.column_null_profile(spark, odd))}
    assert len(got) == 62 + 22 + 3 + 50
    for ds in DATASETS:
        data = table(spark, odd, ds.name)
        for col in ds.schema.names:
            assert got[(ds.name, col)] == (len(data), sum(1 for r in data if r[col] is None))


def test_party_entity_resolution(spark, odd):
    parties = table(spark, odd, "interested_party")
    nodes = {fold(p["party_name"]) for p in parties if p["party_name"] is not None and fold(p["party_name"])}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    places = {}
    for p in parties:
        if p["party_name"] is None or not fold(p["party_name"]):
            continue
        post, addr = p["party_postal_code"], p["party_address_line1"]
        if post is None or addr is None or not fold(post) or not fold(addr):
            continue
        places.setdefault((fold(post), fold(addr)), set()).add(fold(p["party_name"]))
    for names in places.values():
        names = sorted(names)
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {}
    for group in members.values():
        key = min(group, key=lambda s: s.encode())
        for n in group:
            want[n] = (key, len(group))
    got = {r[0]: (r[1], r[2]) for r in rows(jobs.party_entity_resolution(spark, odd))}
    assert got == want
