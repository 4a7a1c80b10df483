"""Rule tables, families, transfers, survival and dossiers, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import pytest
from conftest import bag, rows
from test_graphs import union_find
from test_releases import rank, records

from marklake.operators.dossiers import application_dossiers
from marklake.operators.rule_table import match_rules
from marklake.plans import jobs


def fold(text):
    return " ".join(unicodedata.normalize("NFKC", text or "").casefold().split())


def best_rule(name, rules):
    found = min((r for r in rules if r[0] and r[0] in name), key=lambda r: (-len(r[0]), r[0].encode()), default=(None, None))
    return found


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_names_by_rule_table(spark, which, request):
    folder = request.getfixturevalue(which)
    parties = records(spark, folder, "interested_party")
    companies = defaultdict(set)
    for legal in {p["current_owner_legal_name"] for p in parties} - {None}:
        if fold(legal):
            companies[" ".join(fold(legal).split(" ")[:2])].add(legal)
    rules = [(needle, min(found, key=str.encode)) for needle, found in companies.items()]
    counts = Counter(fold(p["party_name"]) for p in parties)
    want = [(name, *best_rule(name, rules), n) for name, n in counts.items() if name]
    assert bag(rows(jobs.canonical_names_by_rule_table(spark, folder))) == bag(want)


def test_thousands_of_rules(spark):
    """Made-up needles of one to thirty characters, many of them within each other."""
    words = [f"{a}{b}{a * (i % 4)}" for i, (a, b) in enumerate((a, b) for a in "abcdé" for b in "xyz")]
    needles = {" ".join(words[(i * k) % len(words)] for k in range(1, 2 + i % 5)) for i in range(5000)} | {"a", "", "dx"}
    rules = [(needle, needle.upper()) for needle in needles] + [(None, "nobody")]
    names = [" ".join(words[(i * k + 3) % len(words)] for k in range(1, 9)) for i in range(300)] + ["q", "a"]
    frame = spark.createDataFrame([(n,) for n in set(names)], "name_key string")
    table = spark.createDataFrame(rules, "needle string, company string")
    assert bag(rows(match_rules(frame, table))) == bag((n, *best_rule(n, rules)) for n in set(names))
    assert rows(match_rules(frame.where("name_key = 'q'"), table.limit(0))) == [("q", None, None)]


def test_application_families(spark, odd):
    apps = records(spark, odd, "application_main")
    own = {a["application_number"] for a in apps}
    links = [(a["application_number"], a[c]) for a in apps for c in ("associated_application_number", "divisional_application_number") if a[c]]
    roots = union_find(own | {b for _, b in links}, links)
    members = defaultdict(set)
    for number in own:
        members[roots[number]].add(number)
    want = [(n, min(members[roots[n]]), len(members[roots[n]])) for n in own]
    assert bag(rows(jobs.application_families(spark, odd))) == bag(want)


def test_ownership_transfers(spark, odd):
    canonical = dict(rows(jobs.canonical_party_names(spark, odd).select("raw_name", "canonical_name")))
    sides = defaultdict(lambda: {2: set(), 10: set()})
    for p in records(spark, odd, "interested_party"):
        name = fold(canonical.get(p["party_name"]))
        if p["party_type_code"] in (2, 10) and p["application_number"] is not None and name:
            sides[p["application_number"]][p["party_type_code"]].add(name)
    want = Counter((a, b) for s in sides.values() for a in s[2] - s[10] for b in s[10] - s[2])
    assert bag(rows(jobs.ownership_transfers(spark, odd))) == bag((*pair, n) for pair, n in want.items())


def test_registration_survival(spark, odd):
    snapshot, ages = dt.date(2024, 3, 6), defaultdict(list)
    found = {(a["application_number"], a["registration_date"], a["termination_date"]) for a in records(spark, odd, "application_main")}
    for _, start, end in found:
        if start and dt.date(1865, 1, 1) <= start <= snapshot and not (end and end < start):
            ended = end is not None and end <= snapshot
            last = end if ended else snapshot
            age = last.year - start.year - ((last.month, last.day) < (start.month, start.day))
            ages[start.year // 10 * 10].append((age, ended))
    want = []
    for decade, known in ages.items():
        survival = 1.0
        for age in range(max(known)[0] + 1):
            at_risk, ended = sum(a >= age for a, _ in known), known.count((age, True))
            survival *= 1 - ended / at_risk
            want.append((decade, age, at_risk, ended, survival))
    assert bag(rows(jobs.registration_survival(spark, odd))) == bag(want)


def test_application_dossiers(spark, odd):
    names = dict(rows(jobs.canonical_party_names(spark, odd).select("raw_name", "canonical_name")))
    codes = {t: dict(rows(spark.read.parquet(f"{odd}/{t}.parquet"))) for t in ("cipo_status_codes", "nice_classification_codes", "party_type_codes")}
    tables = ("application_main", "cipo_classification", "interested_party", "opposition_case")
    found = {t: defaultdict(list) for t in tables}
    for t in tables:
        for r in records(spark, odd, t):
            found[t][r["application_number"]].append(r)
    order = lambda entries: sorted(entries, key=lambda e: [(v is not None, str(v).encode()) for v in e])
    got = {r.application_number: r for r in jobs.application_dossiers(spark, odd).collect()}
    assert got.keys() == found["application_main"].keys()
    for number, r in got.items():
        apps = found["application_main"][number]
        latest = max(apps, key=rank)
        assert (r.current_status_date, r.cipo_status) == (latest["current_status_date"], codes["cipo_status_codes"].get(latest["cipo_status_code"]))
        assert r.mark_texts == sorted({a["mark_verbal_element_text"] for a in apps} - {None}, key=str.encode)
        classes = {c["nice_classification_code"] for c in found["cipo_classification"][number]} & codes["nice_classification_codes"].keys()
        assert [tuple(c) for c in r.classes] == [(c, codes["nice_classification_codes"][c]) for c in sorted(classes)]
        roles = codes["party_type_codes"]
        parties = {(roles[p["party_type_code"]], names[p["party_name"]], p["party_country_code"]) for p in found["interested_party"][number] if p["party_type_code"] in roles}
        assert [tuple(p) for p in r.parties] == order(parties)
        disputes = {(o["opposition_date"], names[o["contact_name_of_plaintiff"]]) for o in found["opposition_case"][number]}
        assert {tuple(o)[:2] for o in r.oppositions} == disputes
        assert [tuple(o) for o in r.oppositions] == order({tuple(o) for o in r.oppositions})


def test_dossiers_list_repeated_rows_once(spark):
    """Repeats lie in several partitions, and some differ only in spellings of one company."""
    n = 600
    copies = spark.range(3 * n, numPartitions=3).selectExpr(f"nullif(id % {n}, 0) AS application_number", f"id DIV {n} AS copy")
    sources = {
        "application_main": copies.selectExpr("application_number", "date'2020-01-01' AS current_status_date", "1Y AS cipo_status_code", "if(copy = 0, NULL, 'A') AS mark_verbal_element_text"),
        "cipo_classification": copies.selectExpr("application_number", "explode(array(9Y, 3Y, 99Y, NULL)) AS nice_classification_code"),
        "interested_party": copies.selectExpr(
            "application_number", "2Y AS party_type_code", "explode(array('MOLSON ' || copy, 'Other', NULL)) AS party_name", "string(NULL) AS party_country_code"
        ),
        "opposition_case": copies.where("application_number % 2 = 0").selectExpr(
            "application_number", "date(NULL) AS opposition_date", "'Molson ' || copy AS contact_name_of_plaintiff", "string(NULL) AS contact_name_of_defendant"
        ),
    }
    codes = {
        "cipo_status_codes": spark.sql("SELECT 1Y AS cipo_status_code, 'Filed' AS cipo_status_description"),
        "nice_classification_codes": spark.sql("SELECT explode(map(3Y, 'Soaps', 9Y, 'Devices')) AS (nice_classification_code, nice_classification_description)"),
        "party_type_codes": spark.sql("SELECT 2Y AS party_type_code, 'Registrant' AS party_type_description"),
    }
    got = {r.application_number: r for r in application_dossiers(sources, codes).collect()}
    assert got.keys() == {None, *range(1, n)}
    for number, r in got.items():
        classes, parties, oppositions = ([*map(tuple, entries)] for entries in (r.classes, r.parties, r.oppositions))
        if number is None:
            assert r.mark_texts == classes == parties == oppositions == []
            continue
        assert r.mark_texts == ["A"] and classes == [(3, "Soaps"), (9, "Devices")]
        assert parties == [("Registrant", None, None), ("Registrant", "Molson Canada", None), ("Registrant", "Other", None)]
        assert oppositions == ([(None, "Molson Canada", None)] if number % 2 == 0 else [])
