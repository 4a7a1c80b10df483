"""Connected components and PageRank against plain-Python versions."""

from __future__ import annotations

import numpy as np
from conftest import rows
from pyspark.sql import functions as F

from marklake.operators import graphs
from marklake.operators.graphs import connected_components, pagerank
from marklake.plans import jobs
from marklake.workspace import stored


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_on_a_path_and_isolated_nodes(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 12)], "node int")
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 9)] + [(11, 11)], "src int, dst int")
    got = dict(rows(connected_components(nodes, edges)))
    assert got == {**{i: 1 for i in range(1, 10)}, 10: 10, 11: 11}


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    ids = np.random.default_rng(4).permutation(10_000).tolist()
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    rounds = []
    monkeypatch.setattr(graphs, "stored", lambda df, job: rounds.append(job) or stored(df, job))
    got = graphs.connected_components(spark.range(10_000).withColumnRenamed("id", "node"), edges)
    assert got.where("component != 0").count() == 0 and got.count() == 10_000
    assert len(rounds) <= 30


def test_agent_components_match_union_find(spark, odd):
    parties = spark.read.parquet(f"{odd}/interested_party.parquet").where(F.col("agent_number").isNotNull())
    pairs = [(r[0], r[1]) for r in parties.select("application_number", "agent_number").collect()]
    nodes = {a for _, a in pairs}
    by_app = {}
    for app, agent in pairs:
        if app is not None:
            by_app.setdefault(app, []).append(agent)
    edges = [(agents[0], a) for agents in by_app.values() for a in agents[1:]]
    roots = union_find(nodes, edges)
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    got = {r[0]: (r[1], r[2]) for r in rows(jobs.agent_components(spark, odd))}
    assert got == {n: (roots[n], sizes[roots[n]]) for n in nodes}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "c", 3.0)]
    got = dict(rows(pagerank(spark.createDataFrame(edges, "src string, dst string, weight double"))))
    names = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = m @ np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    for name in names:
        assert abs(got[name] - r[idx[name]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_opposition_rank_matches_power_iteration(spark, odd):
    from test_more_queries import canon

    weights = {}
    for r in spark.read.parquet(f"{odd}/opposition_case.parquet").collect():
        p, d = canon(r["contact_name_of_plaintiff"]), canon(r["contact_name_of_defendant"])
        if p is not None and d is not None and p != d:
            weights[(p, d)] = weights.get((p, d), 0) + 1
    names = sorted({a for a, _ in weights} | {b for _, b in weights})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for (a, b), c in weights.items():
        m[idx[b], idx[a]] += c
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = m @ np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    got = dict(rows(jobs.opposition_influence_rank(spark, odd)))
    assert set(got) == set(names)
    assert max(abs(got[k] - r[idx[k]]) / r[idx[k]] for k in names) < 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_a_hub_with_many_links(spark):
    """Links of one node spread over salts give the same ranks; so do components around it."""
    links = spark.createDataFrame([("hub", f"n{i}", 1.0) for i in range(400)] + [("n1", "hub", 2.0), ("n2", "n3", 1.0)], "src string, dst string, weight double")
    plain, salted = (dict(rows(pagerank(links, salt_links=n))) for n in (1000, 50))
    assert plain.keys() == salted.keys()
    assert all(abs(plain[k] - salted[k]) < 1e-9 for k in plain)
    nodes = links.select(F.col("dst").alias("node"))
    assert set(dict(rows(connected_components(nodes, links))).values()) == {"hub"}
