"""Near-duplicate embeddings: links between vectors of a cosine similarity of 0.95 or more.

Every unit vector gets a binary code: the signs of its coordinates after a random rotation,
with the inner product between code and vector as a correction factor. Code and factor give
an unbiased estimate of the vector's inner product with any other, with a known error. Only
pairs whose estimate may reach the threshold within that error are computed exactly.

Vectors are compared within cells, the sign patterns of a few random directions. Several
independent sets of cells make up for similar vectors that a direction separates; how many
follows from the wanted recall. Cells hold about ``CELL_ROWS`` vectors at any table size,
and fuller ones are split into blocks that are compared block by block. Equal vectors count
as one, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.operators.graphs import connected_components
from marklake.sources.tables import read_table
from marklake.workspace import stored

JOB = "vectors"
CELL_ROWS = 1000
#: Half-width of the estimates' confidence interval in standard deviations.
CONFIDENCE = 4.0


def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def cell_plan(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """(bits per cell, sets of cells) for the wanted recall of pairs at the threshold.

    With no bits there is one cell, in which every vector meets every other.
    """
    bits = 0 if recall >= 1 else max(0, round(log2(max(rows, 1) / CELL_ROWS)))
    together = (1 - acos(threshold) / pi) ** bits
    return bits, 1 if bits == 0 else ceil(log(1 - recall) / log(1 - together))


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated unit vectors, and each vector's inner product with its code."""
    rotated = units @ rotation(units.shape[1])
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(units.shape[1])


def upper_bounds(codes: np.ndarray, factors: np.ndarray, units: np.ndarray) -> np.ndarray:
    """What the inner products of coded vectors (rows) with ``units`` (columns) can be at most."""
    dims = units.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=dims).astype(np.float32) * 2 - 1) / np.sqrt(dims)
    estimates = signs @ (units @ rotation(dims)).astype(np.float32).T / factors[:, None]
    error = np.sqrt(np.maximum(1 - factors**2, 0)) / factors / np.sqrt(max(dims - 1, 1))
    return estimates + CONFIDENCE * error[:, None] + 1e-5


def _coded(batches: Iterator[pd.DataFrame], bits: int, sets: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        lengths = batch["vector"].map(len)
        for dims, rows in batch.groupby(lengths):
            units = np.stack(rows["vector"].to_numpy()).astype(np.float64)
            units /= np.abs(units).max(axis=1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            codes, factors = encode(units)
            directions = np.random.default_rng([dims, 1]).standard_normal((dims, sets * bits))
            side = (units @ directions > 0).reshape(len(units), sets, bits)
            cells = side @ (1 << np.arange(bits, dtype=np.int64))
            yield rows.assign(code=[c.tobytes() for c in codes], factor=factors, cells=list(cells))


def _linked(first: pd.DataFrame, second: pd.DataFrame, threshold: float, cell_set: int) -> tuple[np.ndarray, np.ndarray]:
    """(linked, counted here): rows of ``first`` against rows of ``second``.

    A pair that met in an earlier set of cells is linked here too, but was counted there.
    """

    def exact(rows: pd.DataFrame) -> np.ndarray:
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    a, b = exact(first), exact(second)
    codes = np.stack([np.frombuffer(c, np.uint8) for c in first["code"]])
    i, j = np.nonzero(upper_bounds(codes, first["factor"].to_numpy(), b) >= threshold)
    links = np.zeros((len(a), len(b)), bool)
    for at in range(0, len(i), 100_000):
        part = slice(at, at + 100_000)
        links[i[part], j[part]] = np.einsum("ij,ij->i", a[i[part]], b[j[part]]) >= threshold
    fresh = links.copy()
    cells_a, cells_b = np.stack(first["cells"].to_numpy()), np.stack(second["cells"].to_numpy())
    for earlier in range(cell_set):
        fresh &= cells_a[:, earlier, None] != cells_b[None, :, earlier]
    return links, fresh


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within one block or between two: per vector their number, and one vector of its group."""
    s, t, cell_set = (int(rows[c].iloc[0]) for c in ("s", "t", "cell_set"))
    rows = rows.sort_values(["block", "id"], ignore_index=True)
    n, weight = len(rows), rows["copies"].to_numpy()
    links, fresh = np.zeros((n, n), bool), np.zeros((n, n), bool)
    cut = n if s == t else int((rows["block"] == s).sum())
    if s == t or 0 < cut < n:
        other = slice(0, n) if s == t else slice(cut, n)
        links[:cut, other], fresh[:cut, other] = _linked(rows[:cut], rows[other], threshold, cell_set)
    links, fresh = links | links.T, fresh | fresh.T
    np.fill_diagonal(fresh, False)
    np.fill_diagonal(links, True)
    ids = rows["id"].to_numpy()
    group, before = ids, None
    while before is None or (group != before).any():
        before = group
        group = np.array([group[row].min() for row in links])
    return pd.DataFrame({"id": ids, "n_links": fresh @ weight, "near": group})


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, recall: float = 0.995, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Links vectors whose cosine, in double precision, is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept``, whether that is the
    row's own. No pair below the threshold is linked; at least ``recall`` of the others are
    expected to be found. With a ``recall`` of 1 all pairs are compared by their codes, at a
    cost that grows with the square of the rows. Rows that repeat an id count one by one. Vectors that are NULL, empty or zero, or hold NULL or non-finite components, link
    with nothing, like rows without an id. Vectors of different lengths never link.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    keyed = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    keys = ["key", "key2"]
    keyed = keyed.withColumns({"key": F.xxhash64("vector"), "key2": F.xxhash64(F.lit(1), "vector")})
    distinct = keyed.where("usable").groupBy(*keys, "vector").agg(F.min("id").alias("name"), F.count(F.lit(1)).alias("copies"))
    # Ids may repeat, so distinct vectors are told apart by a number of their own.
    distinct = stored(distinct.withColumn("id", F.monotonically_increasing_id()), JOB)

    bits, sets = cell_plan(distinct.count(), threshold, recall)
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in distinct.schema)}, code binary, factor double, cells array<bigint>"
    coded = stored(distinct.mapInPandas(partial(_coded, bits=bits, sets=sets), schema).drop(*keys), JOB)
    placed = coded.select("id", F.size("vector").alias("dims"), F.posexplode("cells").alias("cell_set", "cell"))
    cell = ["dims", "cell_set", "cell"]
    blocks = stored(placed.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / (2 * CELL_ROWS)).alias("blocks")), JOB)
    block = F.pmod(F.xxhash64("id"), "blocks")
    members = coded.select("*", F.size("vector").alias("dims"), F.posexplode("cells").alias("cell_set", "cell"))
    members = members.join(blocks, cell).withColumn("block", block)
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    members = members.withColumns({"s": F.least("block", "other"), "t": F.greatest("block", "other")})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _compare(rows, threshold)

    found = members.groupBy(*cell, "s", "t").applyInPandas(compare, "id bigint, n_links bigint, near bigint")
    found = stored(found, JOB)

    edges = found.where("id != near").select(F.col("id").alias("src"), F.col("near").alias("dst"))
    groups = connected_components(distinct.select(F.col("id").alias("node")), edges)
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    labelled = distinct.join(groups.withColumnRenamed("node", "id"), "id").join(counts, "id")
    labelled = stored(labelled.select(*keys, "name", (F.col("n_links") + F.col("copies") - 1).alias("links"), "component"), JOB)
    names = stored(labelled.groupBy("component").agg(F.min("name").alias("smallest")), JOB)
    labelled = stored(labelled.join(names, "component").select(*keys, "links", F.col("smallest").alias("component")), JOB)
    out = keyed.select("id", "usable", *keys).join(labelled, keys, "left")
    component = F.when(F.col("usable"), F.col("component")).otherwise(F.col("id"))
    return out.select(
        F.col("id").alias("vec_id"),
        F.when(F.col("usable"), F.col("links")).otherwise(0).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all ``embeddings``, whatever their labels."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
