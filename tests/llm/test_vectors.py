"""Near-duplicate vectors against all-pairs cosines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from marklake.llm import vectors
from marklake.llm.vectors import encode, near_duplicate_vectors, upper_bounds


def all_pairs(rows):
    ids = np.array([i for i, _ in rows])
    units = np.array([v for _, v in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = units @ units.T >= 0.95
    group = ids
    for _ in range(len(ids)):
        group = np.array([group[row].min() for row in links])
    return {int(i): (int(n) - 1, int(g)) for i, n, g in zip(ids, links.sum(axis=1), group, strict=True)}


@pytest.mark.parametrize("cell_rows", [1000, 40])
def test_sample_embeddings(spark, sf001, monkeypatch, cell_rows):
    """With small cells, several sets of cells and blocks are at work."""
    monkeypatch.setattr(vectors, "CELL_ROWS", cell_rows)
    frame = spark.read.parquet(f"{sf001}/embeddings.parquet")
    want = all_pairs([(r.vec_id, r.embedding) for r in frame.collect()])
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(frame).collect()}
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in got)
    assert sum(n for n, _ in got.values()) >= 0.98 * sum(n for n, _ in want.values())
    if cell_rows == 1000:
        assert got == want


def test_all_pairs_in_blocks(spark, sf001, monkeypatch):
    """Full recall, whatever the number of rows."""
    monkeypatch.setattr(vectors, "CELL_ROWS", 100)
    frame = spark.read.parquet(f"{sf001}/embeddings.parquet")
    want = all_pairs([(r.vec_id, r.embedding) for r in frame.collect()])
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(frame, recall=1).collect()} == want


def test_recall_on_many_vectors(spark):
    """Vectors whose number is divisible by 50 against all 100,000, with near copies of a tenth."""
    draw = np.random.default_rng(6)
    units = draw.standard_normal((100_000, 48))
    units[90_000:] = units[:90_000:9] + draw.standard_normal((10_000, 48)) * 0.2
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    frame = spark.createDataFrame(pa.table({"vec_id": np.arange(len(units)), "embedding": pa.array(list(units))}))
    want = (units[::50] @ units.T >= 0.95).sum(axis=1) - 1
    got = near_duplicate_vectors(frame).where("vec_id % 50 = 0").orderBy("vec_id").toPandas()["n_links"].to_numpy()
    assert (got <= want).all() and got.sum() >= 0.97 * want.sum() > 100


def test_repeated_ids(spark):
    """Rows of one id with different vectors have links of their own."""
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (3, [0.01, 1.0]), (3, [0.02, 1.0])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, True), (1, 2, 1, True), (2, 1, 1, False), (3, 2, 1, False), (3, 2, 1, False)]


def test_bounds_hold():
    units = np.random.default_rng(1).standard_normal((400, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    codes, factors = encode(units)
    assert (upper_bounds(codes, factors, units) >= units @ units.T).mean() > 0.9999


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0])]
    rows += [(7, [None, 1.0]), (8, []), (9, [1e30, 1e29]), (10, [1.0]), (None, [1.0, 0.0]), (11, [-1.0, 0.0])]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, id int")
    got = sorted(map(tuple, near_duplicate_vectors(frame).collect()), key=str)
    linked = {1: 3, 2: 3, 9: 3}
    want = [(i, linked.get(i, 0), 1 if i in linked else i, i == 1 or i not in linked) for i, _ in rows]
    assert got == sorted(want, key=str)
    assert near_duplicate_vectors(frame.limit(0)).count() == 0
