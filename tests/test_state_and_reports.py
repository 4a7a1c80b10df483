"""Keyed state, ranks, top lists and the owner analytics against pandas versions."""

from __future__ import annotations

import math

import pandas as pd
from conftest import bag, rows
from pyspark.sql import functions as F

from marklake.operators.reports import competition_rank
from marklake.plans import jobs


def test_latest_state_rules(spark, odd):
    state = jobs.latest_application_state(spark, odd).toPandas()
    src = spark.read.parquet(f"{odd}/application_main.parquet").toPandas()
    assert state["application_number"].is_unique
    assert set(state["application_number"]) == set(src["application_number"])
    for num, grp in src.groupby("application_number"):
        dates = [d for d in grp["current_status_date"] if d is not None and not pd.isna(d)]
        want_date = max(dates) if dates else None
        cands = grp if want_date is None else grp[grp["current_status_date"] == want_date]
        codes = [c for c in cands["cipo_status_code"] if not pd.isna(c)]
        row = state[state["application_number"] == num].iloc[0]
        got_date = None if pd.isna(row["current_status_date"]) else row["current_status_date"]
        assert got_date == want_date
        got_code = None if pd.isna(row["cipo_status_code"]) else int(row["cipo_status_code"])
        assert got_code == (int(max(codes)) if codes else None)


def test_competition_rank(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 0), ("e", 3)], "name string, v long")
    got = dict((r[0], r[2]) for r in rows(competition_rank(df, "v", "rank")))
    assert got == {"a": 1, "b": 1, "c": 3, "e": 3, "d": 5}


def test_top_and_ranked_reports(spark, odd):
    owners = rows(jobs.trademark_owners(spark, odd))
    ranked = sorted([o for o in owners if o[0] is not None], key=lambda o: (-o[1], o[0].encode()))[:10]
    top = rows(jobs.top_owners(spark, odd))
    assert top == ranked
    rank = {r[0]: r[2] for r in rows(jobs.rank_owners(spark, odd))}
    for name, count in ranked:
        assert rank[name] == 1 + sum(1 for _, c in ranked if c > count)
    report = rows(jobs.registered_vs_disputed_ranked(spark, odd))
    for name, reg, dis, reg_rank, dis_rank in report:
        assert reg_rank == 1 + sum(1 for r in report if r[1] > reg)
        assert dis_rank == 1 + sum(1 for r in report if r[2] > dis)


def owner_rows(spark, folder):
    """Joined (canonical registrant, registration year) rows, computed without pre-aggregation."""
    apps = spark.read.parquet(f"{folder}/application_main.parquet").where("registration_date is not null")
    parties = jobs.registrants(spark, folder).select("application_id", "party_name")
    return apps.select(F.col("application_number").alias("application_id"), F.year("registration_date").alias("year")).join(
        parties, "application_id"
    ).toPandas()


def test_owner_growth_and_decades(spark, odd):
    joined = owner_rows(spark, odd)
    joined = joined[joined["party_name"].notna()]
    counts = joined.groupby(["party_name", "year"]).size().to_dict()
    want = [
        (n, y, c, counts.get((n, y - 1), 0), c - counts.get((n, y - 1), 0)) for (n, y), c in counts.items()
    ]
    assert bag(rows(jobs.owner_growth_yoy(spark, odd))) == bag(want)
    joined["decade"] = joined["year"] // 10 * 10
    by_dec = joined.groupby(["decade", "party_name"]).size().reset_index(name="n")
    want_top = []
    for d, grp in by_dec.groupby("decade"):
        ranked = sorted(zip(grp["party_name"], grp["n"]), key=lambda x: (-x[1], x[0].encode()))[:5]
        want_top += [(int(d), n, int(c), i) for i, (n, c) in enumerate(ranked, start=1)]
    assert bag(rows(jobs.top_owners_by_decade(spark, odd))) == bag(want_top)
    firsts = joined.groupby("party_name")["year"].agg(["min", "max", "size"]).reset_index()
    assert bag(rows(jobs.owner_first_last_year(spark, odd))) == bag(
        [(r[1], int(r[2]), int(r[3]), int(r[4])) for r in firsts.itertuples()]
    )
    approx = dict(rows(jobs.approx_distinct_owners_by_year(spark, odd)))
    exact = joined.groupby("year")["party_name"].nunique().to_dict()
    for y, n in exact.items():
        assert abs(approx[y] - n) <= 0.05 * n


def test_approximate_queries_within_bounds(spark, odd):
    parties = spark.read.parquet(f"{odd}/interested_party.parquet").where("agent_number is not null").toPandas()
    counts = parties.groupby("agent_number").size()
    total = counts.sum()
    got = dict(rows(jobs.approx_top_agents(spark, odd)))
    for agent, n in counts.items():
        if n > 0.005 * total:
            assert abs(got[agent] - n) <= 0.02 * n
        if n < 0.004 * total:
            assert agent not in got
    lags = rows(jobs.registration_lag_quantiles(spark, odd))
    apps = spark.read.parquet(f"{odd}/application_main.parquet").toPandas().dropna(
        subset=["filing_date", "registration_date"]
    )
    apps["lag"] = [(r - f).days for f, r in zip(apps["filing_date"], apps["registration_date"])]
    apps = apps[apps["lag"] >= 0]
    apps["decade"] = [d.year // 10 * 10 for d in apps["filing_date"]]
    for decade, n, p50, p90 in lags:
        values = sorted(apps[apps["decade"] == decade]["lag"])
        assert n == len(values)
        for q, v in ((0.5, p50), (0.9, p90)):
            exact = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1


def test_conflicting_records(spark, odd):
    apps = spark.read.parquet(f"{odd}/application_main.parquet")
    records = {}
    for r in apps.collect():
        records.setdefault(r.application_number, []).append(tuple(r))
    want = [(n, len(found), len(set(found))) for n, found in records.items() if len(set(found)) > 1]
    assert bag(rows(jobs.conflicting_application_records(spark, odd))) == bag(want)
