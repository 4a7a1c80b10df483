"""Source mixing: targets, budgets, order of selection and odd rows."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from marklake.llm.mixing import mix_sources, take_mix, with_draw_keys


def expected_targets(sizes, weights=(1, 2, 3)):
    """Raises the shared level step by step until no target is above three times its source."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        open_weight = sum(weight[s] for s in names if s not in capped)
        targets = {s: 3.0 * sizes[s] if s in capped else left * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in capped and targets[s] >= 3 * sizes[s]}
        if not over:
            return targets
        capped |= over


def check(rows, docs):
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    by_id = {i: (s, len(re.findall("[^\x20\x09-\x0d]+", t or ""))) for i, t, s in docs}
    assert len(rows) == len(docs)
    for r in rows:
        source, size = by_id[r.doc_id]
        assert r.size == size and 0 <= r.taken <= 3 * size
        if size:
            epochs = r.target // r.source_size
            assert epochs * size <= r.taken <= (epochs + 1) * size
        sizes[source] += size
        taken[source] += r.taken
        target[source] = r.target
    want = expected_targets(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert taken[s] == pytest.approx(target[s], abs=1)


def test_sample_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = mix_sources(docs).collect()
    check(rows, [(r.doc_id, r.text, r.source) for r in docs.collect()])
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())


def test_odd_rows(spark):
    docs = [(1, None, "b"), (2, "", "empty"), (3, "a b c", None), (4, "x " * 50, "b"), (5, "y", "a"), (6, " \t ", "c")]
    docs += [(10 + i, "w " * (i % 7), "big") for i in range(300)]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, source string, size int, draw int")
    check(mix_sources(frame).collect(), docs)
    assert mix_sources(frame.limit(0)).count() == 0
    want = sorted(tuple(r) for r in mix_sources(frame).where("taken > 0").collect())
    assert sorted(tuple(r) for r in take_mix(frame).select("doc_id", "size", "source_size", "target", "taken").collect()) == want


def test_better_documents_are_drawn_more_often(spark):
    docs = [(i, "plain words only" if i % 2 else "#1 $2 %3", "big") for i in range(2000)] + [(5000, "a b " * 200, "a")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    taken = {0: 0, 1: 0}
    for r in mix_sources(frame, weights=(1, 1)).where("doc_id < 5000").collect():
        taken[r.doc_id % 2] += r.taken
    assert taken[1] > 1.2 * taken[0]


def test_low_weights_do_not_tie(spark):
    keys = with_draw_keys(spark.range(100_000), "id", F.lit(0.05), 1)
    assert keys.select("draw").distinct().count() == 100_000 and keys.where("draw <= 0 or draw >= 1").count() == 0


def test_a_given_weight_decides(spark):
    docs = [(i, "some words", "big", 1.0 if i % 2 else 0.1) for i in range(2000)] + [(5000, "a b " * 2000, "a", 1.0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, rated double")
    taken = [r.doc_id % 2 for r in take_mix(frame, weights=(4, 1), quality=F.col("rated")).where("taken > 0 and doc_id < 5000").collect()]
    assert sum(taken) > 3 * (len(taken) - sum(taken)) > 0
