"""Company-name canonicalisation: rule hits, near misses, priority, Unicode and NULL."""

from __future__ import annotations

import re
import unicodedata

import pytest
from conftest import bag, rows
from pyspark.sql import functions as F

from marklake.functions.names import NAME_RULES, with_canonical_name
from marklake.plans import jobs

# Made-up company names for the test: the n-th name fires rule n.
HITS = [
    "911979 ALBERTA LTD.", "CANADA POST CORP", "Loblaw Companies", "MOLSON BREWERIES", "Canadian  Tire Corp.",
    "Anheuser-Busch, LLC", "Kellogg Canada", "Proctor and Gamble", "IMPERIAL TOBACCO LTD", "Rothmans Benson and Hedges",
    "Canadian Council of Professional Engineers", "LIDL STIFTUNG", "ROYAL BANK OF CANADA", "DUNDEE CORPORATION",
    "LG Electronics Inc.", "L'Oreal SA", "Unilever N.V.", "APPLE INC", "GlaxoSmithKline", "(IGT) Nevada",
    "Victoria's Secret Stores", "SPIN MASTER LTD", "Mercedes-Benz AG", "Sherwin-Williams Co", "Produits NESTLÉ",
    "NOVARTIS AG", "BANK OF NOVA SCOTIA", "Target Brands Inc", "TELUS Mobility", "Nintendo of America",
    "WAL-MART CANADA", "Canadian Imperial Bank", "Maple Leaf Foods",
]
MISSES = ["Procter & Gamble", "L'ORÉAL", "L’OREAL", "Pineapple Inc.", " Apple Inc.", "VOIGT GmbH", "Walmart", "", None]
SURPRISES = [("Unilever and Molson", 4), ("Stelusa Ltd", 29), ("nestl|", 25), ("Canadian Retirement Fund", 5)]
UNICODE = [("ＭＯＬＳＯＮ", 4), ("Canada Post", 2), ("molſon", 4), ("canadian\rtire", 5), ("lidl ﬆiftung", 12)]


def brute_rule(name):
    """Rule number by plain Python: NFKC + casefold for substrings, case-insensitive search for regexes."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    for i, rule in enumerate(NAME_RULES, start=1):
        if rule.kind == "substring":
            if rule.pattern in folded:
                return i
        else:
            pattern = rule.pattern.replace("\\W", "[^0-9A-Za-z_]")
            if re.search(pattern, name, re.IGNORECASE):
                return i
    return None


def canonicalise(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    out = with_canonical_name(df, "name", "canonical", rule_col="rule")
    return {r["name"]: (r["canonical"], r["rule"]) for r in out.collect()}


def test_each_rule_hits(spark):
    got = canonicalise(spark, HITS)
    for i, name in enumerate(HITS, start=1):
        assert got[name] == (NAME_RULES[i - 1].canonical, i), name


def test_misses_pass_through(spark):
    got = canonicalise(spark, MISSES)
    for name in MISSES:
        assert got[name] == (name, None), name


@pytest.mark.parametrize("name,rule", SURPRISES + UNICODE)
def test_priority_and_unicode(spark, name, rule):
    got = canonicalise(spark, [name])
    assert got[name] == (NAME_RULES[rule - 1].canonical, rule)
    assert brute_rule(name) == rule


def test_canonical_party_names_match_brute_force(spark, odd):
    out = rows(jobs.canonical_party_names(spark, odd))
    assert len({r[0] for r in out}) == len(out)
    for raw, canonical, rule in out:
        want = brute_rule(raw)
        assert rule == want, raw
        assert canonical == (raw if want is None else NAME_RULES[want - 1].canonical)


def test_marts_by_name_match_brute_force(spark, odd):
    parties = spark.read.parquet(f"{odd}/interested_party.parquet").select(
        "application_number", "party_type_code", "party_name"
    ).collect()
    apps = spark.read.parquet(f"{odd}/application_main.parquet").select(
        "application_number", "wipo_status_code", "cipo_status_code"
    ).collect()
    active = {}
    for a in apps:
        if a["wipo_status_code"] == 7 and a["cipo_status_code"] == 12:
            active[a["application_number"]] = active.get(a["application_number"], 0) + 1
    want = {}
    for p in parties:
        if p["party_type_code"] == 2 and p["application_number"] in active:
            rule = brute_rule(p["party_name"])
            name = p["party_name"] if rule is None else NAME_RULES[rule - 1].canonical
            want[name] = want.get(name, 0) + active[p["application_number"]]
    got = dict(rows(jobs.trademark_owners(spark, odd)))
    assert got == want

    opps = spark.read.parquet(f"{odd}/opposition_case.parquet").select("contact_name_of_plaintiff").collect()
    want_p = {}
    for o in opps:
        raw = o[0]
        rule = brute_rule(raw)
        name = raw if rule is None else NAME_RULES[rule - 1].canonical
        want_p[name] = want_p.get(name, 0) + 1
    assert dict(rows(jobs.plaintiffs(spark, odd))) == want_p


def test_sql_functions(spark, odd):
    got = dict(rows(jobs.sql_functions(spark, odd)))
    for raw, canonical in got.items():
        rule = brute_rule(raw)
        assert canonical == (raw if rule is None else NAME_RULES[rule - 1].canonical)
    assert spark.sql("SELECT decade_of(1869), decade_of(1870), decade_of(NULL)").first() == (1860, 1870, None)


def test_name_rule_hits_lists_all_rules(spark, odd):
    out = rows(jobs.name_rule_hits(spark, odd))
    assert [r[0] for r in sorted(out)] == list(range(1, 34))
    names = [r["party_name"] for r in spark.read.parquet(f"{odd}/interested_party.parquet").collect()]
    counts = {}
    for n in names:
        rule = brute_rule(n)
        if rule is not None:
            counts[rule] = counts.get(rule, 0) + 1
    assert {r[0]: r[2] for r in out if r[2]} == counts


def test_stg_parties_drops_unknown_roles(spark, odd):
    staged = jobs.stg_parties(spark, odd)
    known = spark.read.parquet(f"{odd}/party_type_codes.parquet")
    raw = spark.read.parquet(f"{odd}/interested_party.parquet")
    assert staged.count() == raw.join(known, "party_type_code").count()
    assert bag(rows(staged.select("party_name_original").where(F.col("party_type_code") == 2))) == bag(
        rows(jobs.registrants(spark, odd).select("party_name_original"))
    )
